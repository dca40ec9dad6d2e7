"""Queries for question activity over time."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import activity
from forumscope.plans.normalize import PUBLISHED_COLUMNS
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def questions_per_year(spark: SparkSession, data: str) -> DataFrame:
    """Count questions per year and rank the years by descending count."""
    return activity.questions_per_year(Forum(spark, data).questions)


QUESTIONS_PER_YEAR_SQL = f"""{FORUM_CTES}
SELECT year, count(*) AS n, row_number() OVER (ORDER BY n DESC, year)::INT AS rank
FROM typed WHERE year IS NOT NULL GROUP BY year"""


def filter_year(spark: SparkSession, data: str, year: int = 2016) -> DataFrame:
    """Return the typed questions for the given year."""
    return activity.filter_years(Forum(spark, data).questions, [year]).select(
        *PUBLISHED_COLUMNS
    )


FILTER_YEAR_SQL = f"""{FORUM_CTES}
SELECT id, owner_user_id, score, title, year, month, hour FROM typed WHERE year = 2016"""


def hour_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Count questions per hour of day in each year from 2013 to 2016, ranked by ascending count."""
    return activity.hour_distribution(Forum(spark, data).questions)


HOUR_DISTRIBUTION_SQL = f"""{FORUM_CTES}
SELECT year, hour, count(*) AS n,
       row_number() OVER (PARTITION BY year ORDER BY n, hour)::INT AS rank
FROM typed WHERE year BETWEEN 2013 AND 2016 GROUP BY year, hour"""


def sorted_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the hourly distribution sorted by year, then by ascending question count."""
    return hour_distribution(spark, data).orderBy("year", "rank").drop("rank")


SORTED_REPORT_SQL = (
    f"SELECT year, hour, n FROM ({HOUR_DISTRIBUTION_SQL}) ORDER BY year, rank"
)

CLOSURES_PER_YEAR_SQL = """
SELECT year, count(*) AS n, count(closed_at) AS closed
FROM typed_questions WHERE year IS NOT NULL GROUP BY year"""


def sql_over_view(
    spark: SparkSession, data: str, statement: str = CLOSURES_PER_YEAR_SQL
) -> DataFrame:
    """Run a Spark SQL statement against the ``typed_questions`` and ``forum_tags`` views.

    The default statement counts total and closed questions per year.
    """
    return Forum(spark, data).sql(statement)


SQL_OVER_VIEW_SQL = f"""{FORUM_CTES}
SELECT year, count(*) AS n, count(try_strptime(closed_date[:19], '%Y-%m-%dT%H:%M:%S')) AS closed
FROM typed WHERE year IS NOT NULL GROUP BY year"""


def activity_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up question count, distinct askers and mean score by day, month, year and overall."""
    return activity.activity_rollup(Forum(spark, data).questions)


ACTIVITY_ROLLUP_SQL = f"""{FORUM_CTES},
periods AS (
    SELECT asker, score, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([creation_date[:10], creation_date[:7], creation_date[:4], 'all']) AS period
    FROM typed WHERE year IS NOT NULL)
SELECT grain, period, count(*) AS n, count(DISTINCT asker) AS askers, avg(score) AS mean_score
FROM periods GROUP BY grain, period"""


def monthly_activity(spark: SparkSession, data: str) -> DataFrame:
    """Count questions per month, with running total, 12-month moving average and YoY growth."""
    return activity.monthly_activity(Forum(spark, data).questions)


MONTHLY_ACTIVITY_SQL = f"""{FORUM_CTES},
asked AS (SELECT id, date_trunc('month', created_at) AS start FROM typed),
calendar AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM asked),
months AS (SELECT start, count(id) AS n FROM calendar LEFT JOIN asked USING (start) GROUP BY start)
SELECT year(start)::INT AS year, month(start)::INT AS month, n,
       (sum(n) OVER (ORDER BY start))::BIGINT AS running_n,
       avg(n) OVER (ORDER BY start ROWS 11 PRECEDING) AS mean_12m,
       n / nullif(lag(n, 12) OVER (ORDER BY start), 0) AS growth
FROM months"""


def weekday_hour_activity(spark: SparkSession, data: str) -> DataFrame:
    """Count questions per year in each of the 168 (weekday, hour) buckets."""
    return activity.weekday_hour_activity(Forum(spark, data).questions)


WEEKDAY_HOUR_ACTIVITY_SQL = f"""{FORUM_CTES},
asked AS (SELECT id, year, isodow(created_at) AS weekday, hour FROM typed WHERE year IS NOT NULL),
grid AS (
    SELECT * FROM (SELECT DISTINCT year FROM asked), range(1, 8) d(weekday), range(24) h(hour))
SELECT year, weekday::INT AS weekday, hour::INT AS hour, count(id) AS n,
       n / sum(n) OVER (PARTITION BY year) AS share
FROM grid LEFT JOIN asked USING (year, weekday, hour) GROUP BY year, weekday, hour"""
