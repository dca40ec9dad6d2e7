"""Tokenization and word frequency queries over question titles."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import words
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def tokenize_titles(spark: SparkSession, data: str) -> DataFrame:
    """Split each title into lowercase tokens."""
    return words.with_tokens(Forum(spark, data).spread_questions).select("id", "words")


TOKENIZE_TITLES_SQL = f"{FORUM_CTES} SELECT id, tokens AS words FROM titles"


def remove_stop_words(spark: SparkSession, data: str) -> DataFrame:
    """Remove stop words from each title's tokens, preserving token order."""
    forum = Forum(spark, data)
    return words.with_words(forum.spread_questions, forum.stop_words).select(
        "id", "words"
    )


_FILTERED_WORDS_EXPR = (
    "coalesce((SELECT list(word ORDER BY place) FROM words WHERE id = titles.id), [])"
)

REMOVE_STOP_WORDS_SQL = (
    f"{FORUM_CTES} SELECT id, {_FILTERED_WORDS_EXPR} AS words FROM titles"
)


def title_tokens(spark: SparkSession, data: str) -> DataFrame:
    """Return each title's lowercase tokens, with and without stop words."""
    forum = Forum(spark, data)
    return words.extract_title_tokens(forum.spread_questions, forum.stop_words)


TITLE_TOKENS_SQL = f"{FORUM_CTES} SELECT id, tokens AS words, {_FILTERED_WORDS_EXPR} AS filtered FROM titles"


def explode_words(spark: SparkSession, data: str) -> DataFrame:
    """Explode titles into one ``(year, word)`` row per word occurrence."""
    forum = Forum(spark, data)
    return words.explode_title_words(forum.spread_questions, forum.stop_words).select(
        "year", "word"
    )


EXPLODE_WORDS_SQL = f"{FORUM_CTES} SELECT year, word FROM words"


def word_frequency(spark: SparkSession, data: str) -> DataFrame:
    """Count occurrences of each title word across all years."""
    forum = Forum(spark, data)
    return words.compute_word_frequency(forum.spread_questions, forum.stop_words)


WORD_FREQUENCY_SQL = f"{FORUM_CTES} SELECT word, count(*) AS n FROM words GROUP BY word"


def yearly_word_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count occurrences of each title word per year, for looking up any term's trend."""
    forum = Forum(spark, data)
    return words.yearly_word_counts(forum.spread_questions, forum.stop_words)


YEARLY_WORD_COUNTS_SQL = f"""{FORUM_CTES}
SELECT year, word, count(*) AS n FROM words WHERE year IS NOT NULL GROUP BY year, word"""


def top_words(spark: SparkSession, data: str) -> DataFrame:
    """Return the 20 most frequent title words across all years."""
    forum = Forum(spark, data)
    return words.top_words(forum.spread_questions, forum.stop_words)


TOP_WORDS_SQL = f"""{FORUM_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS n
FROM words GROUP BY word QUALIFY rank <= 20"""


def title_phrases(spark: SparkSession, data: str) -> DataFrame:
    """Return title bigrams with their counts and lift (strength of association)."""
    forum = Forum(spark, data)
    return words.find_title_bigrams(forum.spread_questions, forum.stop_words)


TITLE_PHRASES_SQL = f"""{FORUM_CTES},
pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY id ORDER BY place) AS second_word
    FROM real_words)
SELECT first_word, second_word, count(*) AS n,
       n * sum(n) OVER () / sum(n) OVER (PARTITION BY first_word)
                          / sum(n) OVER (PARTITION BY second_word) AS lift
FROM pairs WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY n >= 5"""
