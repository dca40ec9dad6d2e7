"""Incremental updates to stored count tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import checkpoint


def add_to_years(
    table: SnapshotTable, deltas: DataFrame, keys: Sequence[str], **note
) -> None:
    """Add ``deltas`` to a year-partitioned count table, rewriting only the affected partitions.

    Both have one row per ``year`` and ``keys``, and all other columns are counts. Rows whose
    updated counts are all 0 are dropped. The table is created if it does not exist.
    """
    if not table.exists():
        table.write(deltas, ["year"], **note)
        return
    deltas = checkpoint(deltas)
    years = [row.year for row in deltas.select("year").distinct().collect()]
    count_columns = deltas.drop("year", *keys).columns
    totals = (
        table.read()
        .filter(col("year").isin(years))
        .unionByName(deltas)
        .groupBy("year", *keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(sum(F.abs(name) for name in count_columns) > 0)
    )
    table.replace_partitions(totals, years, **note)
