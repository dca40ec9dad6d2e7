"""Join helpers that choose a strategy based on the size of their inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from forumscope.limits import BROADCAST_BYTES, LIST_ROWS
from forumscope.sources.workspace import checkpoint

WORD_BYTES = 8

# Per-row overhead of a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Scans it once to estimate its size."""
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes + ROW_OVERHEAD_BYTES)).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a stored or checkpointed table on the "one" side of a many-to-one join.

    A small table is broadcast, which avoids shuffling the other side. A large one uses a sort-merge
    join regardless of Spark's size estimate, and adaptive query execution splits the skewed keys.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a derived table, then apply :func:`broadcast_if_small`.

    Besides avoiding recomputation, this separates the join from the upstream aggregation: Spark
    cannot split a skewed key in a join that reuses an aggregation's partitioning.
    """
    return broadcast_if_small(checkpoint(df))


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose integer ``id`` is in ``ids_df``, a stored or checkpointed table.

    A small set of ids is pushed down as an IN list and a large one as a range predicate, so that
    the scan can skip row groups.
    """
    ids = ids_df.select("id").dropna()
    limit = LIST_ROWS.of(df)
    id_rows = ids.take(limit + 1)
    if len(id_rows) <= limit:
        return df.filter(
            f"id IN ({', '.join(f'{id_:d}L' for (id_,) in set(id_rows)) or 'NULL'})"
        )
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    in_range = df.filter(col("id").between(min_id, max_id))
    return in_range.join(broadcast_if_small(ids), "id", "left_semi")


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows; a skewed key has more than ``max_rows`` rows.

    Null is treated as a regular key. If no key is skewed, this returns ``(df, None)``, which costs
    one count and leaves the query plan unchanged.
    """
    counts = df.groupBy(col(key).alias("_crowded")).count()
    skewed_keys = checkpoint(counts.filter(col("count") > max_rows).drop("count"))
    if skewed_keys.isEmpty():
        return df, None
    skewed_keys = broadcast_if_small(skewed_keys)
    condition = col(key).eqNullSafe(col("_crowded"))
    return df.join(skewed_keys, condition, "left_anti"), df.join(
        skewed_keys, condition, "left_semi"
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in a Spark row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * WORD_BYTES
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + WORD_BYTES
