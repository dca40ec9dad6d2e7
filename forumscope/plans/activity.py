"""Question activity over time. Excludes undated questions and applies no time zone conversion."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dayofmonth,
    desc,
    explode,
    floor,
    format_string,
    isnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from forumscope.operators.ranking import rank_small_groups
from forumscope.plans.normalize import filter_valid_dates, with_asker

HOUR_REPORT_YEARS = range(2013, 2017)


def filter_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter rows to ``years``, allowing partition pruning on tables partitioned by year."""
    return df.filter(col("year").isin(list(years)))


def questions_per_year(questions: DataFrame) -> DataFrame:
    """Return ``(year, n, rank)``, ranked by descending question count."""
    counts = filter_valid_dates(questions).groupBy("year").agg(F.count("*").alias("n"))
    return rank_small_groups(counts, [desc("n"), "year"])


def hour_distribution(
    questions: DataFrame, years: Iterable[int] = HOUR_REPORT_YEARS
) -> DataFrame:
    """Return ``(year, hour, n, rank)`` for non-empty hours, ranked by ascending count per year."""
    counts = (
        filter_years(questions, years)
        .groupBy("year", "hour")
        .agg(F.count("*").alias("n"))
    )
    return rank_small_groups(counts, ["n", "hour"], within=["year"])


def activity_rollup(questions: DataFrame) -> DataFrame:
    """Roll up question count, distinct askers and mean score by day, month, year and overall."""
    dated_questions = with_asker(filter_valid_dates(questions)).withColumn(
        "day", dayofmonth("created_at")
    )
    totals = dated_questions.rollup("year", "month", "day").agg(
        F.count("*").alias("n"),
        count_distinct("asker").alias("askers"),
        avg("score").alias("mean_score"),
    )

    def build_label(grain: str, pattern: str, *cols: str) -> Column:
        period = format_string(pattern, *cols)
        return struct(lit(grain).alias("grain"), period.alias("period"))

    labels = (
        when(isnull("year"), build_label("all", "all"))
        .when(isnull("month"), build_label("year", "%04d", "year"))
        .when(isnull("day"), build_label("month", "%04d-%02d", "year", "month"))
        .otherwise(build_label("day", "%04d-%02d-%02d", "year", "month", "day"))
    )
    return totals.withColumn("label", labels).select(
        "label.*", "n", "askers", "mean_score"
    )


def monthly_activity(questions: DataFrame) -> DataFrame:
    """Return counts and growth metrics for every month from the first question to the last.

    ``running_n`` is the running total, ``mean_12m`` the trailing 12-month average and
    ``growth`` the year-over-year ratio.
    """
    month_index = (col("year") * 12 + col("month") - 1).alias("slot")
    counts = filter_valid_dates(questions).groupBy(month_index).count()
    month_range = counts.agg(
        _counts_by_slot(), sequence(F.min("slot"), F.max("slot")).alias("slots")
    )
    monthly_counts = _fill_slots(month_range, col("slots"))

    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy("slot")
    return monthly_counts.select(
        floor(col("slot") / 12).cast("int").alias("year"),
        (col("slot") % 12 + 1).alias("month"),
        "n",
        F.sum("n").over(month_window).alias("running_n"),
        avg("n").over(month_window.rowsBetween(-11, 0)).alias("mean_12m"),
        try_divide("n", lag("n", 12).over(month_window)).alias("growth"),
    )


def weekday_hour_activity(questions: DataFrame) -> DataFrame:
    """Return each year's count and share for all 168 hours of the week (weekday 1 is Monday)."""
    hour_of_week = (weekday("created_at") * 24 + col("hour")).alias("slot")
    counts = filter_valid_dates(questions).groupBy("year", hour_of_week).count()
    yearly_counts = counts.groupBy("year").agg(
        _counts_by_slot(), F.sum("count").alias("total")
    )
    return _fill_slots(yearly_counts, sequence(lit(0), lit(7 * 24 - 1))).select(
        "year",
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("hour"),
        "n",
        (col("n") / col("total")).alias("share"),
    )


def _counts_by_slot() -> Column:
    return map_from_entries(collect_list(struct("slot", "count"))).alias("counts")


def _fill_slots(df: DataFrame, slots: Column) -> DataFrame:
    """Explode ``slots`` into rows and look up ``n`` in the ``counts`` map, filling gaps with 0."""
    count = coalesce(try_element_at("counts", col("slot")), lit(0))
    return df.withColumn("slot", explode(slots)).withColumn("n", count).drop("counts")
