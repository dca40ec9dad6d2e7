"""Queries for asker activity and retention."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import askers
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def asker_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each asker's question count, scores, first and last active years and top tag."""
    forum = Forum(spark, data)
    return askers.asker_summary(forum.questions, forum.tags)


ASKER_SUMMARY_SQL = f"""{FORUM_CTES},
favourites AS (
    SELECT DISTINCT ON (asker) asker, tag AS top_tag FROM tagged
    GROUP BY asker, tag ORDER BY asker, count(*) DESC, tag)
SELECT asker AS owner_user_id, count(*) AS n, sum(score) AS total_score,
       first(id ORDER BY score DESC, id) FILTER (score IS NOT NULL) AS best_id,
       min(year) AS first_year, max(year) AS last_year, top_tag
FROM typed LEFT JOIN favourites USING (asker) WHERE asker IS NOT NULL GROUP BY asker, top_tag"""


def asker_cohorts(spark: SparkSession, data: str) -> DataFrame:
    """Compute yearly asker retention, with cohorts defined by the year of the first question."""
    return askers.asker_cohorts(Forum(spark, data).questions)


ASKER_COHORTS_SQL = f"""{FORUM_CTES},
members AS (
    SELECT asker, year, min(year) OVER (PARTITION BY asker) AS cohort
    FROM typed WHERE asker IS NOT NULL AND year IS NOT NULL)
SELECT cohort, year, count(DISTINCT asker) AS askers, count(*) AS n,
       askers / max(askers) OVER (PARTITION BY cohort) AS retention
FROM members GROUP BY cohort, year"""


def asker_language_moves(spark: SparkSession, data: str) -> DataFrame:
    """Count language transitions between consecutive questions from the same asker."""
    forum = Forum(spark, data)
    return askers.asker_language_moves(forum.questions, forum.tags, forum.terms)


ASKER_LANGUAGE_MOVES_SQL = f"""{FORUM_CTES},
spoken AS (
    SELECT id, asker, created_at, arg_min(tag, list_pos) AS to_language
    FROM tagged JOIN tracked_terms ON tag = term
    WHERE list_name = 'language' AND asker IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(to_language) OVER (PARTITION BY asker ORDER BY created_at, id) AS from_language
    FROM spoken)
SELECT from_language, to_language, count(*) AS moves, count(DISTINCT asker) AS askers,
       moves / sum(moves) OVER (PARTITION BY from_language) AS share
FROM steps WHERE from_language IS NOT NULL GROUP BY from_language, to_language"""
