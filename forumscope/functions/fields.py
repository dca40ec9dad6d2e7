"""Column expressions that parse and validate a question's raw string fields.

Each parser returns null for malformed input, regardless of the session's ANSI mode and time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# The format of a valid score.
SCORE_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"

# Placeholder owner ids that exports use for deleted accounts.
MISSING_OWNERS = ("", "NA")


def parse_timestamp(column: str) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` prefix as ``timestamp_ntz``, ignoring any suffix.

    Spark's cast validates digits and dates, but also accepts formats like ``2014-3-9 1:02Z``.
    Requiring a four-digit year, a correctly placed ``T`` and 19 characters that accept a fractional
    suffix rules those out. These checks cost about half as much as a regex match.
    """
    quoted_column = f"`{column}`"
    has_iso_format = (
        f"{quoted_column} BETWEEN '0001-' AND '9999-99'"
        f" AND substr({quoted_column}, 5, 1) = '-' AND substr({quoted_column}, 11, 1) = 'T'"
    )
    timestamp_sql = (
        f"rpad({quoted_column}, 19, '?') || if({has_iso_format}, '.0', null)"
    )
    return expr(f"try_cast({timestamp_sql} AS timestamp_ntz)")


def parse_score(column: str) -> Column:
    """Parse a plain decimal number; exponents, ``NaN`` and trailing text yield null."""
    raw_score = col(column)
    return when(raw_score.rlike(SCORE_PATTERN), raw_score.try_cast("double"))


def asker(column: str) -> Column:
    """Return the owner id, or null if it is missing or a placeholder."""
    owner = col(column)
    return when(~owner.isin(*MISSING_OWNERS), owner)


def rejection_reason(created_at: Column, score: Column) -> Column:
    """Return the rejection reason for a parsed date and score, or null if both are valid."""
    return (
        when(created_at.isNull() & score.isNull(), "bad_date_and_score")
        .when(created_at.isNull(), "bad_date")
        .when(score.isNull(), "bad_score")
    )
