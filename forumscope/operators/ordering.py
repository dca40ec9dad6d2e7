"""Window functions for groups that are too large for a single task.

A standard window processes each group in one task. These functions range-partition the rows by
sort order, apply the window within each partition, and use one summary row per partition to
propagate results across partition boundaries. Group keys must be non-null, and the sort order
must break all ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from forumscope.operators.ranking import Order
from forumscope.sources.workspace import checkpoint

SLICE = "_slice"


def with_running_total(
    df: DataFrame, group_col: str, order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value`` per group, including the current row."""
    partitioned = _slice(df, group_col, order)
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group_col, SLICE)
        .agg(F.sum(value).alias("subtotal"))
        .select(
            group_col, SLICE, F.sum("subtotal").over(offset_window).alias("_offset")
        )
    )
    cumulative_window = (
        Window.partitionBy(group_col, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = coalesce("_offset", lit(0)) + F.sum(value).over(cumulative_window)
    return partitioned.join(offsets, [group_col, SLICE]).select(
        *df.columns, total.alias(output_col)
    )


def with_rank(df: DataFrame, group_col: str, order: Order) -> DataFrame:
    """Add a 1-based ``rank`` within each group."""
    ranked = with_running_total(df, group_col, order, lit(1), "rank")
    return ranked.withColumn("rank", col("rank").cast("int"))


def with_previous(
    df: DataFrame, group_col: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the previous row's ``value_col``, or null for a group's first row."""
    partitioned = _slice(df, group_col, order)
    last_rows = partitioned.groupBy(SLICE).agg(
        F.max(struct(group_col, *order, value_col)).alias("last")
    )
    boundary_rows = last_rows.select(
        SLICE, lag("last").over(Window.orderBy(SLICE)).alias("_last")
    )

    partition_window = Window.partitionBy(group_col, SLICE).orderBy(*order)
    boundary_value = when(
        col("_last")[group_col] == col(group_col), col("_last")[value_col]
    )
    previous = when(row_number().over(partition_window) == 1, boundary_value).otherwise(
        lag(value_col).over(partition_window)
    )
    # The broadcast side has one row per shuffle partition.
    return partitioned.join(broadcast(boundary_rows), SLICE).select(
        *df.columns, previous.alias(output_col)
    )


def _slice(df: DataFrame, group_col: str, order: Order) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them consistent for downstream steps.
    partitioned = df.repartitionByRange(group_col, *order)
    return checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))
