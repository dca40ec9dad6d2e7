"""Input profiling: row counts, key uniqueness and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from forumscope.plans import profile
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def question_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile the questions: row count, distinct ids, owners and years, and score statistics."""
    return profile.question_profile(Forum(spark, data).questions)


_SCORE_AGGREGATES = """
count(score) AS score_count, avg(score) AS score_mean, stddev_samp(score) AS score_stddev,
min(score) AS score_min, max(score) AS score_max"""

QUESTION_PROFILE_SQL = f"""{FORUM_CTES}
SELECT count(*) AS n_rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT [owner_user_id]) AS distinct_owners, count(DISTINCT year) AS distinct_years,
       {_SCORE_AGGREGATES}
FROM typed"""


def question_count(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of questions."""
    return Forum(spark, data).questions.agg(count("*").alias("n"))


QUESTION_COUNT_SQL = "SELECT count(*) AS n FROM questions"


def distinct_question_count(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of distinct question ids, which equals the row count if ids are unique."""
    return Forum(spark, data).questions.agg(
        profile.count_distinct_with_null("id").alias("n")
    )


DISTINCT_QUESTION_COUNT_SQL = "SELECT count(DISTINCT id) AS n FROM questions"


def distinct_owner_count(spark: SparkSession, data: str) -> DataFrame:
    """Count distinct owner ids; null, the empty string and ``NA`` each count as one value."""
    return Forum(spark, data).questions.agg(
        profile.count_distinct_with_null("owner_user_id").alias("n")
    )


DISTINCT_OWNER_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT owner_user_id FROM questions)"""


def score_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of the valid scores."""
    return Forum(spark, data).questions.agg(*profile.score_statistics())


SCORE_SUMMARY_SQL = f"{FORUM_CTES} SELECT {_SCORE_AGGREGATES} FROM typed"


def distinct_years(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct years with at least one question."""
    return profile.distinct_years(Forum(spark, data).questions)


DISTINCT_YEARS_SQL = (
    f"{FORUM_CTES} SELECT DISTINCT year FROM typed WHERE year IS NOT NULL"
)


def input_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count malformed values, missing fields, duplicate rows and unmatched keys in the input."""
    forum = Forum(spark, data)
    return profile.input_audit(forum.questions, forum.tags)


INPUT_AUDIT_SQL = f"""{FORUM_CTES},
outcomes(check_name, at_fault) AS (
    SELECT 'bad_date', year IS NULL FROM typed
    UNION ALL SELECT 'bad_score', score IS NULL FROM typed
    UNION ALL SELECT 'missing_title', coalesce(title, '') = '' FROM typed
    UNION ALL SELECT 'missing_owner', asker IS NULL FROM typed
    UNION ALL SELECT 'untagged', id NOT IN (SELECT id FROM question_tags) FROM typed
    UNION ALL SELECT 'orphan_tag', id NOT IN (SELECT id FROM questions) FROM question_tags
    UNION ALL SELECT 'missing_tag', coalesce(tag, '') = '' FROM question_tags
    UNION ALL SELECT 'repeated_tag', row_number() OVER (PARTITION BY id, tag) > 1
              FROM question_tags
    UNION ALL SELECT unnest(['bad_date', 'bad_score', 'missing_title', 'missing_owner', 'untagged',
                             'orphan_tag', 'missing_tag', 'repeated_tag']), NULL)
SELECT check_name, count(at_fault) AS checked, count(*) FILTER (at_fault) AS failed
FROM outcomes GROUP BY check_name"""
