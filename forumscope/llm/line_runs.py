"""An append-only store of line frequencies, kept as LSM-style sorted runs of line hashes.

A run is a Parquet table of ``(line_hash, documents)``, bucketed and sorted by hash, that covers
consecutive batches. ``documents`` is cumulative from the first batch, so a line's latest entry
supersedes earlier ones. All runs use the same bucketing, so a batch can be sort-merge joined to
them without shuffling the runs::

    store/settings.json
    store/run-1-0-2-9f2c41d0/    level 1, batches 0 to 2
    store/run-0-3-3-07be5a13/    level 0, batch 3

Runs are immutable and never deleted. A run is visible only once its completion marker is written.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, greatest, lit

from forumscope.sessions import get_fixed_partition_count
from forumscope.sources.files import Folder

SCHEMA = "line_hash binary, documents bigint"
SETTINGS_FILE = "settings.json"
FINISHED_MARKER = "_finished"


class Run(NamedTuple):
    """A run stored in folder ``name``, covering batches ``first`` to ``last`` inclusive."""

    level: int
    first: int
    last: int
    name: str


class LineRuns:
    """Track each line's document frequency across batches until it reaches ``min_documents``.

    Whenever a level has ``fan_in`` runs, they are compacted into one run at the next level. A store
    supports one writer at a time, and its threshold and bucket count are fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 1,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._is_common = col("documents") >= min_documents
        self._fan_in = fan_in
        if not self._folder.exists(SETTINGS_FILE):
            settings = {
                "min_documents": min_documents,
                "buckets": buckets or get_fixed_partition_count(spark),
            }
            self._folder.create_text(SETTINGS_FILE, json.dumps(settings))
        settings = json.loads(self._folder.read_text(SETTINGS_FILE))
        if settings["min_documents"] != min_documents:
            raise ValueError(
                f"{path} was created with min_documents={settings['min_documents']}."
            )
        self._buckets = settings["buckets"]

    def runs(self, before: int | None = None) -> list[Run]:
        """Return the fewest runs that cover all batches, or those with ids below ``before``."""
        all_runs = [
            Run(*map(int, name.split("-")[1:4]), name)
            for name in self._folder.subfolders()
        ]
        selected: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            is_eligible = run.first == _next_batch(selected) and (
                before is None or run.last < before
            )
            if is_eligible and self._folder.exists(f"{run.name}/{FINISHED_MARKER}"):
                selected.append(run)
        return selected

    def common(self, before: int | None = None) -> DataFrame:
        """Return each ``line_hash`` that reached the threshold, optionally before a given batch."""
        empty_df = self._spark.read.schema(SCHEMA).parquet()
        entries = reduce(DataFrame.union, map(self._read, self.runs(before)), empty_df)
        return entries.filter(self._is_common).select("line_hash")

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Record the ``(doc, line_hash)`` rows of a batch. This operation is idempotent.

        Batch ids must be consecutive, starting at 0. Lines that have reached the threshold need no
        further counting, so a sort-merge anti-join with existing runs excludes them from the new
        run.
        """
        expected_id = _next_batch(self.runs())
        if batch_id > expected_id:
            raise ValueError(
                f"Batch {expected_id} must be added before batch {batch_id}."
            )
        if batch_id == expected_id:
            counts = lines.groupBy("line_hash").agg(
                count_distinct("doc").alias("added")
            )
            updates = counts.repartition(self._buckets, "line_hash").withColumn(
                "earlier", lit(0)
            )
            for run in self.runs():
                entries = self._read(run).hint("merge")
                updates = (
                    updates.join(
                        entries.filter(self._is_common), "line_hash", "left_anti"
                    )
                    .join(entries.filter(~self._is_common), "line_hash", "left")
                    .withColumn("earlier", greatest("earlier", "documents"))
                    .drop("documents")
                )
            total = (col("earlier") + col("added")).alias("documents")
            self._write(updates.select("line_hash", total), 0, batch_id, batch_id)
        self._compact()

    def _compact(self) -> None:
        while True:
            runs = self.runs()[-self._fan_in :]
            if len(runs) < self._fan_in or runs[0].level != runs[-1].level:
                return
            tables = [self._read(run).hint("merge") for run in runs]
            latest_entries = [
                reduce(_exclude_superseded, tables[i:]) for i in range(len(tables))
            ]
            merged = reduce(DataFrame.union, latest_entries).repartition(
                self._buckets, "line_hash"
            )
            self._write(merged, runs[0].level + 1, runs[0].first, runs[-1].last)

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        name = f"run-{level}-{first_batch}-{last_batch}-{uuid.uuid4().hex[:8]}"
        writer = entries.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder.path}/{name}"
            )
        self._folder.create_text(f"{name}/{FINISHED_MARKER}", "")

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._folder.path}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name, since bucketing requires a catalog table."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _exclude_superseded(entries: DataFrame, newer: DataFrame) -> DataFrame:
    return entries.join(newer, "line_hash", "left_anti")


def _next_batch(runs: list[Run]) -> int:
    return runs[-1].last + 1 if runs else 0
