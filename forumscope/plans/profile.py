"""Input profiling: row counts, key cardinality and data quality checks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from forumscope.limits import TASK_ROWS
from forumscope.plans.normalize import filter_valid_dates, with_asker

# Approximate number of hash buckets per task, enough to balance the load across tasks.
SLICES_PER_TASK = 64


def count_distinct_with_null(column: str) -> Column:
    """Return an exact distinct count aggregate that counts null as a value."""
    return count_distinct(column) + (count_if(isnull(column)) > 0).cast("bigint")


def score_statistics() -> list[Column]:
    """Return count, mean, sample standard deviation, min and max aggregates of the valid scores."""
    return [
        count("score").alias("score_count"),
        avg("score").alias("score_mean"),
        stddev_samp("score").alias("score_stddev"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
    ]


def question_profile(questions: DataFrame) -> DataFrame:
    """Summarize row count, distinct ids, owners and years, and score statistics in a single scan."""
    return questions.agg(
        count("*").alias("n_rows"),
        count_distinct_with_null("id").alias("distinct_ids"),
        count_distinct_with_null("owner_user_id").alias("distinct_owners"),
        count_distinct("year").alias("distinct_years"),
        *score_statistics(),
    )


def distinct_years(questions: DataFrame) -> DataFrame:
    """Return the distinct years in which questions were asked."""
    return filter_valid_dates(questions).select("year").distinct()


def input_audit(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Run eight data quality checks and return ``(check_name, checked, failed)``.

    A row may fail several checks. Both tables are reduced to per-id counts and unioned, so each is
    parsed once and unmatched ids on either side are found without a join. Keys are nearly unique,
    so rows are repartitioned before grouping, keeping each task's key count within ``taskRows``.
    """
    parallelism = questions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil((questions.count() + tags.count()) / TASK_ROWS.of(questions)),
    )
    field_checks = {
        "bad_date": isnull("year"),
        "bad_score": isnull("score"),
        "missing_title": _is_empty("title"),
        "missing_owner": isnull("asker"),
    }
    question_counts = with_asker(questions).select(
        "id",
        lit(1).alias("questions"),
        *(failed.cast("int").alias(name) for name, failed in field_checks.items()),
    )
    # Hashing on (id, tag) spreads a skewed id over all buckets, each pre-aggregating it to one row.
    tag_counts = (
        tags.withColumn(
            "slice", pmod(xxhash64("id", "tag"), lit(num_partitions * SLICES_PER_TASK))
        )
        .repartition(num_partitions, "slice")
        .groupBy("slice", "id", "tag")
        .count()
        .groupBy("slice", "id")
        .agg(
            F.sum("count").alias("tags"),
            F.sum(when(_is_empty("tag"), col("count"))).alias("missing_tag"),
            F.sum(col("count") - 1).alias("repeated_tag"),
        )
        .drop("slice")
    )
    combined_counts = question_counts.unionByName(tag_counts, allowMissingColumns=True)
    referential_checks = {
        "untagged": when(col("tags") == 0, col("questions")),
        "orphan_tag": when(col("questions") == 0, col("tags")),
    }
    grouped_by_id = combined_counts.repartition(num_partitions, "id").groupBy("id")
    counts_per_id = grouped_by_id.agg(*_sums(combined_counts)).withColumns(
        referential_checks
    )

    checks_by_table = {
        "questions": [*field_checks, "untagged"],
        "tags": ["orphan_tag", "missing_tag", "repeated_tag"],
    }
    results = [
        struct(
            lit(name).alias("name"), col(table).alias("rows"), col(name).alias("failed")
        )
        for table, names in checks_by_table.items()
        for name in names
    ]
    totals = counts_per_id.agg(*_sums(counts_per_id))
    return totals.select(inline(array(*results))).toDF(
        "check_name", "checked", "failed"
    )


def _is_empty(column: str) -> Column:
    return isnull(column) | (col(column) == "")


def _sums(counts: DataFrame) -> list[Column]:
    return [
        coalesce(F.sum(name), lit(0)).alias(name) for name in counts.drop("id").columns
    ]
