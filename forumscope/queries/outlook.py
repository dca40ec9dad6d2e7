"""Time-to-close survival analysis and question volume forecasting."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import outlook
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum


def time_to_close(spark: SparkSession, data: str) -> DataFrame:
    """Compute a Kaplan-Meier time-to-close curve per tag, treating open questions as censored."""
    forum = Forum(spark, data)
    return outlook.time_to_close(forum.questions, forum.tags)


TIME_TO_CLOSE_SQL = rf"""{FORUM_CTES},
ages AS (
    SELECT tag, TIMESTAMP '2016-10-01' AS cutoff,
           CASE WHEN regexp_matches(closed_date, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(closed_date[:19], '%Y-%m-%dT%H:%M:%S') END AS closed_at,
           CASE WHEN closed_at >= created_at AND closed_at < cutoff THEN closed_at END AS closing,
           (date_diff('second', created_at, coalesce(closing, cutoff)) // 86400)::INT AS days
    FROM tagged WHERE created_at < cutoff),
counts AS (
    SELECT tag, days, (sum(count(*)) OVER (PARTITION BY tag ORDER BY days DESC))::BIGINT AS at_risk,
           count(closing) AS closed
    FROM ages GROUP BY tag, days)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY tag ORDER BY days) AS still_open
FROM counts WHERE closed > 0"""


def tag_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast monthly question counts per tag for 2016 from earlier years, alongside actuals."""
    forum = Forum(spark, data)
    return outlook.tag_forecast(forum.questions, forum.tags)
