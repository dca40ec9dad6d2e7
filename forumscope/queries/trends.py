"""Yearly trends in mentions of languages, editors and other words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from forumscope.plans import trends
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum

_TERM_COUNT_CTES = f"""{FORUM_CTES},
term_counts AS (
    SELECT range::INT AS year, term, list_name, list_pos,
           (SELECT count(*) FROM words WHERE word = term AND words.year = range) AS n
    FROM range(2008, 2017), tracked_terms)"""

_TERM_RANKS_SQL = f"""{_TERM_COUNT_CTES}
SELECT year, term, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, list_pos)::INT AS rank
FROM term_counts"""


def tokens_per_year(spark: SparkSession, data: str) -> DataFrame:
    """Count title words per year from 2008 to 2016, as the baseline for term trends."""
    forum = Forum(spark, data)
    return trends.tokens_per_year(forum.spread_questions, forum.stop_words)


TOKENS_PER_YEAR_SQL = f"""{FORUM_CTES}
SELECT range::INT AS year, count(word) AS n
FROM range(2008, 2017) LEFT JOIN words ON words.year = range GROUP BY range"""


def filter_year_word(
    spark: SparkSession, data: str, year: int = 2016, word: str = "python"
) -> DataFrame:
    """Return each occurrence of ``word`` in titles from ``year``, to drill down into a trend."""
    forum = Forum(spark, data)
    return trends.find_occurrences(forum.questions, forum.stop_words, year, word)


FILTER_YEAR_WORD_SQL = f"""{FORUM_CTES}
SELECT id, year, word FROM words WHERE year = 2016 AND word = 'python'"""


def term_count(
    spark: SparkSession, data: str, year: int = 2016, word: str = "python"
) -> DataFrame:
    """Count occurrences of ``word`` in titles from ``year`` (0 if there are none)."""
    return filter_year_word(spark, data, year, word).agg(count("*").alias("n"))


TERM_COUNT_SQL = f"SELECT count(*) AS n FROM ({FILTER_YEAR_WORD_SQL})"


def term_list_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count mentions of each tracked term per year from 2008 to 2016, including zero counts."""
    forum = Forum(spark, data)
    return trends.term_counts(forum.spread_questions, forum.stop_words, forum.terms)


TERM_LIST_COUNTS_SQL = f"{_TERM_COUNT_CTES} SELECT * FROM term_counts"


def language_trend(spark: SparkSession, data: str) -> DataFrame:
    """Rank the tracked languages by title mentions for each year from 2008 to 2016."""
    return _compute_list_trend(Forum(spark, data), trends.LANGUAGES)


LANGUAGE_TREND_SQL = f"{_TERM_RANKS_SQL} WHERE list_name = 'language'"


def editor_trend(spark: SparkSession, data: str) -> DataFrame:
    """Rank the tracked editors by title mentions for each year from 2008 to 2016."""
    return _compute_list_trend(Forum(spark, data), trends.EDITORS)


EDITOR_TREND_SQL = f"{_TERM_RANKS_SQL} WHERE list_name = 'editor'"


def term_share_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute each term's yearly mentions per 10,000 words and their year-over-year growth."""
    forum = Forum(spark, data)
    return trends.compute_term_share_trend(
        forum.spread_questions, forum.stop_words, forum.terms
    )


TERM_SHARE_TREND_SQL = f"""{FORUM_CTES},
totals AS (SELECT year, count(*) AS total FROM words WHERE year IS NOT NULL GROUP BY year),
counts AS (
    SELECT *, (SELECT count(*) FROM words WHERE word = term AND words.year = totals.year) AS n
    FROM totals, tracked_terms)
SELECT now.term, now.list_name, now.year, now.n, 10000 * now.n / now.total AS per_10k,
       per_10k / nullif(10000 * earlier.n / earlier.total, 0) AS growth
FROM counts now LEFT JOIN counts earlier ON earlier.term = now.term AND earlier.year = now.year - 1
"""


def rising_words(spark: SparkSession, data: str) -> DataFrame:
    """Return the 20 fastest-rising title words per year, not limited to tracked terms."""
    forum = Forum(spark, data)
    return trends.rising_words(forum.spread_questions, forum.stop_words)


RISING_WORDS_SQL = f"""{FORUM_CTES},
counts AS (SELECT year, word, count(*) AS n FROM real_words WHERE year IS NOT NULL GROUP BY ALL),
rises AS (
    SELECT now.*, coalesce(earlier.n, 0) AS previous_n, now.n / (previous_n + 1) AS rise
    FROM counts now
    LEFT JOIN counts earlier ON earlier.word = now.word AND earlier.year = now.year - 1
    WHERE now.year - 1 IN (SELECT year FROM counts))
SELECT year, row_number() OVER (PARTITION BY year ORDER BY rise DESC, n DESC, word)::INT AS rank,
       word, n, previous_n, rise
FROM rises QUALIFY rank <= 20"""


def language_editor_mentions(spark: SparkSession, data: str) -> DataFrame:
    """Count co-occurrences of each language and editor in titles."""
    forum = Forum(spark, data)
    return trends.count_language_editor_mentions(
        forum.spread_questions, forum.stop_words, forum.terms
    )


LANGUAGE_EDITOR_MENTIONS_SQL = f"""{FORUM_CTES},
naming AS (
    SELECT term, list_name, list_distinct(list(id)) AS ids
    FROM tracked_terms LEFT JOIN real_words ON word = term GROUP BY ALL)
SELECT l.term AS language, e.term AS editor, len(list_intersect(l.ids, e.ids)) AS n,
       n / nullif(len(l.ids), 0) AS share
FROM naming l, naming e WHERE l.list_name = 'language' AND e.list_name = 'editor'"""


def term_title_vs_tag(spark: SparkSession, data: str) -> DataFrame:
    """Measure the overlap between each tracked term's title mentions and its matching tag."""
    forum = Forum(spark, data)
    questions = forum.spread_questions
    return trends.compare_title_and_tag_mentions(
        questions, forum.tags, forum.stop_words, forum.terms
    )


TERM_TITLE_VS_TAG_SQL = f"""{FORUM_CTES},
sets AS (
    SELECT term, list_name,
           coalesce((SELECT list(DISTINCT id) FROM real_words WHERE word = term), []) AS naming,
           coalesce((SELECT list(id) FROM tagged WHERE tag = term), []) AS carrying
    FROM tracked_terms)
SELECT term, list_name, len(naming) AS in_title, len(carrying) AS in_tags,
       len(list_intersect(naming, carrying)) AS in_both,
       in_both / nullif(in_title, 0) AS tagged_share, in_both / nullif(in_tags, 0) AS named_share
FROM sets"""


def _compute_list_trend(forum: Forum, list_name: str) -> DataFrame:
    return trends.compute_term_trend(
        forum.spread_questions, forum.stop_words, forum.terms, list_name
    )
