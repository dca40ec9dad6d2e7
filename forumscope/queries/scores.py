"""Queries for top-scoring questions and score distributions."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import scores
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def project_columns(spark: SparkSession, data: str) -> DataFrame:
    """Select the listing columns for each question: id, score, title and year."""
    return scores.select_listing_columns(Forum(spark, data).questions)


PROJECT_COLUMNS_SQL = f"{FORUM_CTES} SELECT id, score, title, year FROM typed"


def top_questions(spark: SparkSession, data: str) -> DataFrame:
    """Return the 20 highest-scoring questions of all time."""
    return scores.top_questions(Forum(spark, data).questions)


TOP_QUESTIONS_SQL = f"""{FORUM_CTES}
SELECT row_number() OVER (ORDER BY score DESC, id)::INT AS rank, id, score, title, year
FROM typed WHERE score IS NOT NULL QUALIFY rank <= 20"""


def max_score_per_year(spark: SparkSession, data: str) -> DataFrame:
    """Return the maximum score per year."""
    return scores.max_score_per_year(Forum(spark, data).questions)


MAX_SCORE_PER_YEAR_SQL = f"""{FORUM_CTES}
SELECT year, max(score) AS score FROM typed
WHERE year IS NOT NULL AND score IS NOT NULL GROUP BY year"""


def top_question_per_year(spark: SparkSession, data: str) -> DataFrame:
    """Return the highest-scoring question per year, including ties."""
    return scores.top_question_per_year(Forum(spark, data).questions)


TOP_QUESTION_PER_YEAR_SQL = f"""{FORUM_CTES}
SELECT year, id, score, title FROM typed
WHERE year IS NOT NULL QUALIFY score = max(score) OVER (PARTITION BY year)"""


def scores_in_yearly_maxima(spark: SparkSession, data: str) -> DataFrame:
    """Return the questions whose score equals any year's maximum score, sorted by year."""
    return scores.scores_in_yearly_maxima(Forum(spark, data).questions)


SCORES_IN_YEARLY_MAXIMA_SQL = f"""{FORUM_CTES}
SELECT score, year, title FROM typed
WHERE year IS NOT NULL
  AND score IN (SELECT max(score) FROM typed WHERE year IS NOT NULL GROUP BY year)
ORDER BY year"""


def top_questions_per_tag(spark: SparkSession, data: str) -> DataFrame:
    """Return the 20 highest-scoring questions per tag."""
    forum = Forum(spark, data)
    return scores.top_questions_per_tag(forum.questions, forum.tags)


TOP_QUESTIONS_PER_TAG_SQL = f"""{FORUM_CTES}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, id)::INT AS rank,
       id, score, title
FROM tagged WHERE score IS NOT NULL QUALIFY rank <= 20"""


def score_distribution_per_year(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact percentiles of scores per year."""
    return scores.score_distribution_per_year(Forum(spark, data).questions)


SCORE_DISTRIBUTION_PER_YEAR_SQL = f"""{FORUM_CTES},
placed AS (
    SELECT year, score, 100 * row_number() OVER (PARTITION BY year ORDER BY score) AS place,
           count(*) OVER (PARTITION BY year) AS size
    FROM typed WHERE year IS NOT NULL AND score IS NOT NULL)
SELECT year, count(*) AS n, avg(score) AS score_mean, stddev_samp(score) AS score_stddev,
       min(score) AS score_min, max(score) AS score_max,
       min(score) FILTER (place >= 50 * size) AS p50, min(score) FILTER (place >= 90 * size) AS p90,
       min(score) FILTER (place >= 99 * size) AS p99
FROM placed GROUP BY year"""
