"""Exactly-once streaming writes to a snapshot table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forumscope.sessions import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_fixed_partition_count,
)
from forumscope.sources.counters import add_to_years
from forumscope.sources.snapshots import SnapshotTable

QUERY_ID_PROPERTY = "sql.streaming.queryId"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These jobs accept arbitrarily late data, so their state is unbounded and must stay off-heap.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Compact a stream's batch log into one directory once it reaches this many directories.
LOG_FOLDERS = 256


@dataclass(frozen=True)
class StreamingSink:
    """A sink that writes output to ``folder/table`` and checkpoints to ``folder/progress``.

    A job restarted on the same folder resumes from its checkpoint. With a trigger ``interval``
    such as ``"1 minute"`` it keeps running; without one it processes available input and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @property
    def path(self) -> str:
        """The path of the output table."""
        return f"{self.folder}/table"

    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        return SnapshotTable(self.spark, self.path).read()

    def keep_replacing(
        self,
        stream_df: DataFrame,
        output_mode: str,
        build_snapshot: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> StreamingQuery:
        """Overwrite the table with ``build_snapshot(batch_df, existing rows or None)`` per batch."""

        def write_batch(
            table: SnapshotTable, batch_df: DataFrame, metadata: dict
        ) -> None:
            table.write(
                build_snapshot(batch_df, table.read() if table.exists() else None),
                **metadata,
            )

        return self._for_each_batch(stream_df, output_mode, write_batch)

    def keep_adding(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        count_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Add ``count_fn(batch_df)``, one row per year and ``keys``, to the stored counts."""

        def write_batch(
            table: SnapshotTable, batch_df: DataFrame, metadata: dict
        ) -> None:
            add_to_years(table, count_fn(batch_df), keys, **metadata)

        return self._for_each_batch(stream_df, "append", write_batch)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start any writer with this table's trigger and record of progress."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # A query captures the session config at startup, so it only needs to be set until then.
        settings = {
            **ROCKSDB_STATE_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_fixed_partition_count(self.spark)),
        }
        with default_settings(self.spark, settings):
            return writer.start()

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[SnapshotTable, DataFrame, dict], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` once per micro-batch, with the metadata its commit must include.

        Spark replays the last batch on restart; the metadata shows whether it is already committed.
        """

        def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            table = SnapshotTable(batch_df.sparkSession, self.path)
            query_id = self.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
            metadata = {"query_id": query_id, "batch_id": batch_id}
            last_metadata = (
                table.commit().note if table.exists() else {**metadata, "batch_id": -1}
            )
            if last_metadata["query_id"] != query_id:
                raise RuntimeError(
                    f"The record of progress for {self.path} has been lost."
                )
            if batch_id > last_metadata["batch_id"]:
                write_batch(table, batch_df, metadata)
            else:
                # Spark commits the state store only after the batch has been consumed.
                batch_df.write.format("noop").mode("append").save()

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                write_batch_idempotently
            )
        )
