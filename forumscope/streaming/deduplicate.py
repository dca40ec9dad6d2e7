"""Deduplication of redelivered rows in a stream."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, regardless of how far apart they arrive.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each task first
    deduplicates within its own Arrow batches. The remaining rows must all reach the state store,
    and sorting them by string length and value improves shuffle compression.
    """
    string_columns = [name for name, dtype in stream.dtypes if dtype == "string"]
    other_columns = [name for name in stream.columns if name not in string_columns]

    def sort_for_compression(table: pa.Table) -> pa.Table:
        sort_keys = {
            f"length of {name}": pc.binary_length(table[name])
            for name in string_columns
        }
        sort_keys |= {name: table[name] for name in string_columns + other_columns}
        return table.take(
            pc.sort_indices(
                pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
            )
        )

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from sort_for_compression(
                grouped.aggregate([]).cast(batch.schema)
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
