"""Top-k ranking. ``order`` must break all ties so that results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def rank_small_groups(
    df: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` within each group.

    Each group is ranked in a single task, so groups must be small by construction, such as the
    hours of a year. Use :func:`forumscope.operators.ordering.with_rank` for groups of any size.
    """
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*within).orderBy(*order))
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` first. Each task keeps only its local top ``k``."""
    return rank_small_groups(df.orderBy(*order).limit(k), order).select(
        "rank", *df.columns
    )


def top_k_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the rank filter before the shuffle (for ``k`` up to 1,000), so each task
    shuffles at most ``k`` rows for a hot key.
    """
    other_cols = [name for name in df.columns if name != group_col]
    return (
        rank_small_groups(df, order, [group_col])
        .filter(col("rank") <= k)
        .select(group_col, "rank", *other_cols)
    )
