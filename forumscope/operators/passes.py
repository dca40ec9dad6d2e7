"""Repeated aggregation passes over a DataFrame for iterative model fitting.

Parsing rows costs far more than the arithmetic in an iteration, so each batch is encoded as numeric
arrays once. In each pass, tasks compute partial sums over their batches and Spark merges them in
chunks, so the driver receives a single result regardless of the number of tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumscope.sources.workspace import checkpoint

Arrays = Sequence[np.ndarray]

# Partial sums are shuffled in chunks of this many elements.
PIECE_SIZE = 1 << 16
PIECE_SCHEMA = "part bigint, start bigint, numbers binary"

# Bounds on the rows per task. Small inputs may fall below the minimum.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 4_000_000


class EncodedRows:
    """Checkpointed batches of ``rows``, converted by ``encode`` to flat arrays of ``dtypes``.

    Every task processes the full model, and a pass is only as fast as its slowest task. Batches are
    therefore repartitioned evenly into a small number of tasks that saturate the cores, regardless
    of the input partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        encode: Callable[[pa.RecordBatch], Arrays],
        dtypes: Sequence[type],
    ):
        schema = ", ".join(f"array{i} binary" for i in range(len(dtypes)))
        pack = _make_packer(dtypes)
        packed = rows.mapInArrow(
            lambda batches: map(pack, map(encode, batches)), schema
        )
        self._batches = checkpoint(packed.repartition(_num_pass_tasks(rows)))
        self._kinds = dtypes

    def recoded(self, transform: Callable[[Arrays], Arrays]) -> "EncodedRows":
        """Return a checkpointed copy with ``transform`` applied to each batch, keeping dtypes."""
        pack = _make_packer(self._kinds)
        unpack = _make_unpacker(self._kinds)
        result = copy(self)

        def transform_batches(batches):
            return map(pack, map(transform, unpack(batches)))

        result._batches = checkpoint(
            self._batches.mapInArrow(transform_batches, self._batches.schema)
        )
        return result

    def totals(
        self,
        aggregate: Callable[[Iterator[Arrays], object], Arrays],
        model: object,
        dtypes: Sequence[type],
    ) -> list[np.ndarray]:
        """Run ``aggregate(batches, model)`` on each partition and sum the results element-wise.

        Sums are computed in double precision and returned as flat arrays of the given ``dtypes``.
        """
        broadcast_model = self._batches.sparkSession.sparkContext.broadcast(model)
        unpack = _make_unpacker(self._kinds)

        def aggregate_partition(batches):
            for i, sums in enumerate(aggregate(unpack(batches), broadcast_model.value)):
                sums = np.asarray(sums, float).ravel()
                for start in range(0, len(sums), PIECE_SIZE):
                    buffer = sums[start : start + PIECE_SIZE].tobytes()
                    yield pa.record_batch(
                        {"part": [i], "start": [start], "numbers": [buffer]}
                    )

        def sum_chunks(chunks):
            total = sum(np.frombuffer(buffer.as_py()) for buffer in chunks["numbers"])
            buffer = total.astype(dtypes[chunks["part"][0].as_py()]).tobytes()
            return chunks.select(["part", "start"])[:1].append_column(
                "numbers", [[buffer]]
            )

        chunks = self._batches.mapInArrow(aggregate_partition, PIECE_SCHEMA).groupBy(
            "part", "start"
        )
        merged = (
            chunks.applyInArrow(sum_chunks, PIECE_SCHEMA)
            .toArrow()
            .sort_by("start")
            .to_pylist()
        )
        broadcast_model.destroy()
        return [
            np.frombuffer(
                b"".join(row["numbers"] for row in merged if row["part"] == i), dtype
            )
            for i, dtype in enumerate(dtypes)
        ]


def _make_packer(dtypes: Sequence[type]) -> Callable[[Arrays], pa.RecordBatch]:
    def pack(arrays):
        columns = [
            [np.asarray(*pair).tobytes()] for pair in zip(arrays, dtypes, strict=True)
        ]
        return pa.record_batch(columns, [f"array{i}" for i in range(len(dtypes))])

    return pack


def _make_unpacker(
    dtypes: Sequence[type],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]]:
    def unpack(batches):
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                pairs = zip(row, dtypes, strict=True)
                yield [np.frombuffer(value.as_py(), dtype) for value, dtype in pairs]

    return unpack


def _num_pass_tasks(rows: DataFrame) -> int:
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * MAX_TASK_ROWS))
    return max(1, min(waves * cores, row_count // MIN_TASK_ROWS))
