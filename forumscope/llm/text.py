"""Column expressions for splitting text into words and lines."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``. By default, this tokenizes on ASCII whitespace."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(coalesce(text, lit("")), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
