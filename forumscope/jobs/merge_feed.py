"""Upsert a feed of new and updated questions into a snapshot table of raw questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from forumscope.operators.joins import broadcast_if_small, filter_by_ids
from forumscope.plans.versions import detect_changes, get_latest_versions
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import checkpoint

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
BASE, CHANGES = "base", "changes"


class QuestionStore:
    """A merge-on-read table of the latest raw questions, with ``exported_at`` and ``status``.

    The status is ``kept`` for an unchanged archive question, ``updated`` for one replaced by the
    feed and ``inserted`` for one found only in the feed. An upsert appends only changed rows, reads
    merge them with the base layer, and :meth:`compact` rewrites both as a new base layer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def start(self, archive: DataFrame) -> None:
        """Initialize the table from the archive if it does not exist yet."""
        if not self._table.exists():
            initial_metadata = {
                "exported_at": lit(None).cast("timestamp_ntz"),
                "status": lit(KEPT),
            }
            self._write_base(archive.withColumns(initial_metadata))

    def upsert(self, feed: DataFrame) -> None:
        """Atomically apply the feed versions that are newer than the stored ones.

        Stale and duplicate versions are ignored, so feed batches may arrive in any order.
        """
        incoming = checkpoint(get_latest_versions(feed))
        existing = filter_by_ids(
            self._table.read().select("id", "exported_at", "status"), incoming
        )
        status = when(col("old.status").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        changes = detect_changes(incoming, get_latest_versions(existing))
        changes = checkpoint(changes.withColumn("status", status).drop("old"))
        if not changes.isEmpty():
            self._table.append(changes.withColumn("layer", lit(CHANGES)))

    def read(self) -> DataFrame:
        """Return the latest version of each question."""
        snapshot = self._table.read()
        base, changes = (
            snapshot.filter(col("layer") == layer) for layer in (BASE, CHANGES)
        )
        unchanged = base.join(
            broadcast_if_small(changes.select("id")), "id", "left_anti"
        )
        return unchanged.unionByName(get_latest_versions(changes)).drop("layer")

    def compact(self) -> None:
        """Rewrite the table as one base layer sorted by id, to speed up reads and upserts."""
        self._write_base(self.read().orderBy("id"))

    def _write_base(self, df: DataFrame) -> None:
        self._table.write(df.withColumn("layer", lit(BASE)), ["layer"])
