"""Title tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    greatest,
    lit,
    lower,
    regexp_replace,
    rtrim,
    size,
    split,
    when,
)

# Token delimiters other than space: tab, line feed, vertical tab, form feed and carriage return.
CONTROL_SPACES = r"\x09-\x0D"


def tokenize(column: str) -> Column:
    """Lowercase a title and split it on each whitespace character.

    Punctuation stays attached, which preserves ``c#`` and ``c++``. As in Spark ML's ``Tokenizer``,
    leading and repeated whitespace produce empty tokens and trailing whitespace does not.
    Unlike that transformer, this supports codegen and returns an empty array for a null title.
    """
    title = col(column)
    # Splitting on a literal space avoids compiling a regex for every row, and nearly all titles
    # have no other whitespace to normalize first.
    is_plain = title.rlike(rf"\A *+[^{CONTROL_SPACES}]++\z")
    is_blank = title.isNull() | title.rlike(rf"\A[ {CONTROL_SPACES}]++\z")
    normalized = regexp_replace(lower(title), f"[{CONTROL_SPACES}]", " ")
    return (
        when(is_plain, split(rtrim(lower(title)), " "))
        .when(is_blank, empty_string_array())
        .otherwise(split(rtrim(normalized), " "))
    )


def empty_string_array() -> Column:
    """Return an empty array of strings."""
    return array().cast("array<string>")


def adjacent_pairs(words: Column) -> Column:
    """Return the bigrams of ``words`` as ``(first_word, second_word)`` structs, in order."""
    n_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = arrays_zip(F.slice(words, 1, n_bigrams), F.slice(words, 2, n_bigrams))
    return bigrams.cast("array<struct<first_word: string, second_word: string>>")
