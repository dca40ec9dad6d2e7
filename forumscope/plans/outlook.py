"""Per-tag survival analysis of time to close, and question volume forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    extract,
    inline,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from forumscope.plans.normalize import filter_valid_dates, join_distinct_tags

EXPORT_TIME = "2016-10-01T00:00:00"

# Half-life of the exponential decay that weights past months when estimating a tag's share.
HALF_LIFE_MONTHS = 4

# Exponent that damps the forum's latest year-over-year growth when projecting it forward.
GROWTH_DAMPING = 0.5


def time_to_close(
    questions: DataFrame, tags: DataFrame, cutoff: str = EXPORT_TIME
) -> DataFrame:
    """Return each tag's Kaplan-Meier curve as ``(tag, days, at_risk, closed, still_open)``.

    Questions not closed between creation and ``cutoff`` are right-censored at ``cutoff``. A tag has
    at most one row per duration in days, so window partitions stay small even for popular tags.
    """
    created_at = col("created_at")
    closed_at = col("closed_at")
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    valid_closed_at = when(
        (closed_at >= created_at) & (closed_at < cutoff_ts), closed_at
    )
    days = extract(lit("DAY"), coalesce(valid_closed_at, cutoff_ts) - created_at)
    durations = questions.filter(created_at < cutoff_ts).select(
        "id", days.alias("days"), valid_closed_at.alias("closing")
    )
    asc_window = Window.partitionBy("tag").orderBy("days")
    desc_window = Window.partitionBy("tag").orderBy(desc("days"))
    return (
        join_distinct_tags(durations, tags)
        .groupBy("tag", "days")
        .agg(count("*").alias("n"), count("closing").alias("closed"))
        .select("tag", "days", F.sum("n").over(desc_window).alias("at_risk"), "closed")
        .filter(col("closed") > 0)
        .withColumn(
            "still_open", product(1 - col("closed") / col("at_risk")).over(asc_window)
        )
    )


def tag_forecast(
    questions: DataFrame, tags: DataFrame, year: int = 2016, months: int = 9
) -> DataFrame:
    """Return ``(tag, month, actual, year_before, forecast)`` for the first ``months`` of ``year``.

    The forecast is the tag's recency-weighted share of questions times the forum's projected
    volume, both estimated from prior years only. Tags with no prior questions are excluded.
    """
    age_months = (year - col("year")) * 12 - col("month")
    question_ages = filter_valid_dates(questions).select("id", age_months.alias("age"))
    weighted_count = F.sum(
        when(col("age") >= 0, F.pow(0.5, col("age") / HALF_LIFE_MONTHS))
    )
    last_year_count, two_years_ago_count, weighted_total = question_ages.agg(
        count_if(col("age").between(0, 11)),
        count_if(col("age").between(12, 23)),
        weighted_count,
    ).first()
    growth = (
        min(max((last_year_count + 1) / (two_years_ago_count + 1), 0.5), 2.0)
        ** GROWTH_DAMPING
    )

    def build_month_forecast(month: int):
        volume = last_year_count / 12 * growth ** ((month + 5.5) / 12)
        return struct(
            lit(month).alias("month"),
            count_if(col("age") == -month).alias("actual"),
            count_if(col("age") == 12 - month).alias("year_before"),
            (weighted_count * (volume / weighted_total if volume else 0.0)).alias(
                "forecast"
            ),
        )

    forecast_array = array(*map(build_month_forecast, range(1, months + 1))).alias(
        "months"
    )
    forecasts = (
        join_distinct_tags(question_ages, tags)
        .groupBy("tag")
        .agg(forecast_array)
        .select("tag", inline("months"))
    )
    return forecasts.filter(isnotnull("forecast"))
