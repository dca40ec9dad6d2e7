"""Type casting for raw questions, and the base question and tag transforms most analyses use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    hour,
    lag,
    month,
    year,
)

from forumscope.functions.fields import (
    asker,
    parse_score,
    parse_timestamp,
    rejection_reason,
)

PUBLISHED_COLUMNS = ("id", "owner_user_id", "score", "title", "year", "month", "hour")


def with_date_parts(raw: DataFrame) -> DataFrame:
    """Replace the ``creation_date`` string with ``created_at``, ``year``, ``month`` and ``hour``."""
    date_parts = {
        "year": year("created_at"),
        "month": month("created_at"),
        "hour": hour("created_at"),
    }
    parsed = raw.withColumn("created_at", parse_timestamp("creation_date"))
    return parsed.withColumns(date_parts).drop("creation_date")


def with_numeric_score(raw: DataFrame) -> DataFrame:
    """Parse the ``score`` string as a number."""
    return raw.withColumn("score", parse_score("score"))


def type_questions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast raw questions, batch or streaming, preserving all rows and any other columns.

    Parses the score as a number, the creation date into ``created_at`` and its date parts, and the
    closed date into ``closed_at``. Unparseable values become null. With ``strict``, an unparseable
    creation date or score fails the job instead, with the question id in the error message.
    """
    typed = (
        with_date_parts(with_numeric_score(raw))
        .withColumn("closed_at", parse_timestamp("closed_date"))
        .drop("closed_date")
    )
    if not strict:
        return typed
    reason = rejection_reason(col("created_at"), col("score"))
    message = format_string("Question %s is unreadable: %s", "id", reason)
    # Assert in a filter so that column pruning cannot remove the check.
    return typed.filter(assert_true(reason.isNull(), message).isNull())


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column to raw questions, null for valid rows."""
    created_at = parse_timestamp("creation_date")
    score = parse_score("score")
    return raw.withColumn("reason", rejection_reason(created_at, score))


def filter_valid_dates(questions: DataFrame) -> DataFrame:
    """Return the questions with a valid creation date."""
    return questions.filter(col("year").isNotNull())


def filter_valid_scores(questions: DataFrame) -> DataFrame:
    """Return the questions with a valid score."""
    return questions.filter(col("score").isNotNull())


def with_asker(questions: DataFrame) -> DataFrame:
    """Add ``asker``: the owner's id, or null if the account is unknown."""
    return questions.withColumn("asker", asker("owner_user_id"))


def filter_known_askers(questions: DataFrame) -> DataFrame:
    """Add ``asker`` and drop the questions where it is null."""
    return with_asker(questions).filter(col("asker").isNotNull())


def drop_null_tags(tags: DataFrame) -> DataFrame:
    """Return the ``(id, tag)`` rows with a non-null tag, including duplicates."""
    return tags.filter(col("tag").isNotNull()).select("id", "tag")


def distinct_tags(tags: DataFrame, few_per_id: bool = False) -> DataFrame:
    """Return the distinct ``(id, tag)`` pairs, excluding null tags.

    Set ``few_per_id`` only if each id's rows fit in a single task. Deduplication then reuses the
    shuffle and sort that a join on id already requires.
    """
    non_null_tags = drop_null_tags(tags)
    if not few_per_id:
        return non_null_tags.distinct()
    previous_tag = lag("tag").over(Window.partitionBy("id").orderBy("tag"))
    flagged = non_null_tags.withColumn("is_repeat", previous_tag.eqNullSafe(col("tag")))
    return flagged.filter(~col("is_repeat")).drop("is_repeat")


def join_distinct_tags(
    questions: DataFrame, tags: DataFrame, few_per_id: bool = False
) -> DataFrame:
    """Join questions to their deduplicated tags, giving one row per question and ``tag``.

    With ``few_per_id`` (see :func:`distinct_tags`), the tags are shuffled once instead of twice.
    """
    return questions.join(distinct_tags(tags, few_per_id), "id")
