"""Title tokenization, stop word removal and word frequencies.

Leading or repeated whitespace in a title produces empty tokens. The frequency tables include them
so that the counts sum to the number of tokens; semantic analyses pass ``keep_empty=False``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, desc, explode, inline

from forumscope.functions.text import adjacent_pairs, tokenize
from forumscope.operators.joins import prepare_lookup_table
from forumscope.operators.lists import drop_listed, drop_listed_elements
from forumscope.operators.ranking import top_k
from forumscope.plans.normalize import filter_valid_dates
from forumscope.sources.workspace import checkpoint


def with_tokens(questions: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Add a ``words`` column with the title's tokens in order, including stop words."""
    tokens = tokenize("title")
    return questions.withColumn(
        "words", tokens if keep_empty else array_remove(tokens, "")
    )


def with_words(
    questions: DataFrame, stop_words: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Add a ``words`` column of title tokens without stop words, keeping order and duplicates."""
    return drop_listed_elements(with_tokens(questions, keep_empty), "words", stop_words)


def explode_title_words(
    questions: DataFrame, stop_words: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Explode titles into one row per ``word`` occurrence, excluding stop words.

    Supports both batch and streaming DataFrames.
    """
    tokens = questions.withColumn("word", explode(tokenize("title"))).drop("title")
    tokens = tokens if keep_empty else tokens.filter(col("word") != "")
    return drop_listed(tokens, "word", stop_words)


def extract_title_tokens(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return title tokens before and after stop word removal as ``(id, words, filtered)``."""
    tokenized = with_tokens(questions).select(
        "id", "words", col("words").alias("filtered")
    )
    return drop_listed_elements(tokenized, "filtered", stop_words)


def compute_word_frequency(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return word counts across all titles as ``(word, n)``."""
    return (
        explode_title_words(questions, stop_words)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def yearly_word_counts(
    questions: DataFrame, stop_words: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Return word counts per year as ``(year, word, n)``."""
    words = explode_title_words(filter_valid_dates(questions), stop_words, keep_empty)
    return words.groupBy("year", "word").agg(count("*").alias("n"))


def top_words(questions: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words."""
    return top_k(compute_word_frequency(questions, stop_words), [desc("n"), "word"], k)


def top_words_from_counts(word_counts: DataFrame, k: int = 20) -> DataFrame:
    """Compute :func:`top_words` from pre-aggregated ``(year, word, n)`` counts."""
    return top_k(
        word_counts.groupBy("word").agg(F.sum("n").alias("n")), [desc("n"), "word"], k
    )


def find_title_bigrams(
    questions: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return the title bigrams that occur at least ``min_count`` times.

    ``lift`` is the ratio of the observed count to the count expected if the words were independent.
    """
    titles = with_words(questions, stop_words, keep_empty=False)
    bigrams = titles.select(inline(adjacent_pairs(col("words"))))
    bigram_counts = checkpoint(bigrams.groupBy("first_word", "second_word").count())
    total = bigram_counts.agg(F.sum("count")).first()[0] or 0

    def compute_marginal_counts(word_col: str, count_col: str) -> DataFrame:
        totals = bigram_counts.groupBy(word_col).agg(F.sum("count").alias(count_col))
        return prepare_lookup_table(totals.filter(col(count_col) >= min_count))

    n = col("count")
    lift = n * float(total) / (col("starting").cast("double") * col("ending"))
    return (
        bigram_counts.filter(n >= min_count)
        .join(compute_marginal_counts("first_word", "starting"), "first_word")
        .join(compute_marginal_counts("second_word", "ending"), "second_word")
        .select("first_word", "second_word", n.alias("n"), lift.alias("lift"))
    )
