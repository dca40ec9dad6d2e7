"""Queries for tag usage."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import tags
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def tag_frequency(spark: SparkSession, data: str) -> DataFrame:
    """Count the occurrences of each tag."""
    return tags.tag_frequency(Forum(spark, data).tags)


TAG_FREQUENCY_SQL = "SELECT tag, count(*) AS n FROM question_tags GROUP BY tag"


def top_tags(spark: SparkSession, data: str) -> DataFrame:
    """The 20 most used tags."""
    return tags.top_tags(Forum(spark, data).tags)


TOP_TAGS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, tag NULLS LAST)::INT AS rank, tag, count(*) AS n
FROM question_tags GROUP BY tag QUALIFY rank <= 20"""


def tag_baskets(spark: SparkSession, data: str) -> DataFrame:
    """Collect each question's tags into a sorted array."""
    return tags.tag_baskets(Forum(spark, data).tags)


TAG_BASKETS_SQL = """
SELECT id, coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS tags
FROM question_tags GROUP BY id"""


def tag_trend(spark: SparkSession, data: str) -> DataFrame:
    """Rank tags within each year by their share of that year's questions."""
    forum = Forum(spark, data)
    return tags.tag_trend(forum.questions, forum.tags)


TAG_TREND_SQL = f"""{FORUM_CTES},
totals AS (SELECT year, count(*) AS total FROM typed GROUP BY year)
SELECT year, tag, count(*) AS n, n / total AS share,
       row_number() OVER (PARTITION BY year ORDER BY n DESC, tag)::INT AS rank
FROM tagged JOIN totals USING (year) GROUP BY year, tag, total"""


def tag_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each tag's question count, distinct askers, scores and first and last years used."""
    forum = Forum(spark, data)
    return tags.tag_scorecard(forum.questions, forum.tags)


TAG_SCORECARD_SQL = f"""{FORUM_CTES}
SELECT tag, count(*) AS n, count(DISTINCT asker) AS askers, avg(score) AS mean_score,
       max(score) AS max_score,
       count(*) FILTER (score < 0) / nullif(count(score), 0) AS negative_share,
       min(year) AS first_year, max(year) AS last_year
FROM tagged GROUP BY tag"""


def tag_keywords(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten title keywords per tag, ranked by Jaccard similarity."""
    forum = Forum(spark, data)
    return tags.tag_keywords(forum.spread_questions, forum.tags, forum.stop_words)


TAG_KEYWORDS_SQL = f"""{FORUM_CTES},
naming AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS with_word
    FROM (SELECT DISTINCT id, word FROM real_words)),
carrying AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS with_tag FROM tagged),
pairs AS (
    SELECT tag, word, count(*) AS n, n / (with_tag + with_word - n) AS jaccard
    FROM naming JOIN carrying USING (id) GROUP BY tag, word, with_tag, with_word HAVING n >= 5)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, word)::INT AS rank,
       word, n, jaccard
FROM pairs QUALIFY rank <= 10"""
