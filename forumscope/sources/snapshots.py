"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory empties it first, so a failed write leaves a partial table, and a
job cannot read the directory it overwrites. Instead, each write goes to a new subdirectory, and a
small commit file, written last, lists the subdirectories that make up the new version::

    table/_commits/00000002.json
    table/write=1-9f2c41d0/year=2015/
    table/write=2-07be5a13/year=2016/

Readers see either the old version or the new one. Existing files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumscope.sources.files import Folder, escape_glob


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``note`` records the progress of the job that wrote it."""

    version: int
    schema: dict
    partition_by: list[str]
    folders: list[str]
    note: dict


class SnapshotTable:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @property
    def version(self) -> int:
        """The latest version number, starting at 1, or 0 before the first write."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_get_commit_path(version))

        # Versions are contiguous, so exponential search avoids listing a long stream's many commits.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.exists(_get_commit_path(1))

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for a version (default: latest)."""
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"No table is stored at {self._folder.path}")
        return Commit(**json.loads(self._folder.read_text(_get_commit_path(version))))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest) as a snapshot that later writes do not affect."""
        commit = self.commit(version)
        schema = StructType.fromJson(commit.schema)
        root = self._folder.path
        paths = [escape_glob(f"{root}/{name}") for name in commit.folders]
        reader = self._spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).select(*schema.names)

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **note
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        version = self.version + 1
        folders = self._write_files(rows, version, partition_by)
        return self._publish(
            Commit(version, rows.schema.jsonValue(), list(partition_by), folders, note)
        )

    def append(self, rows: DataFrame, onto: int | None = None, **note) -> DataFrame:
        """Append ``rows`` to version ``onto`` (default: latest) and return the full table."""
        base = self.commit(onto)
        version = self.version + 1
        folders = base.folders + self._write_files(rows, version, base.partition_by)
        return self._publish(
            Commit(version, base.schema, base.partition_by, folders, note)
        )

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[int], **note
    ) -> DataFrame:
        """Overwrite the partitions matching ``values`` with ``rows`` and return the full table.

        Files in other partitions are neither read nor rewritten.
        """
        current = self.commit()
        version = current.version + 1
        target_partitions = {f"{current.partition_by[0]}={value}" for value in values}
        new_folders = self._write_files(rows, version, current.partition_by)
        if (
            unexpected_partitions := {
                _parse_partition_name(name) for name in new_folders
            }
            - target_partitions
        ):
            raise ValueError(
                f"Rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            name
            for name in current.folders
            if _parse_partition_name(name) not in target_partitions
        ]
        return self._publish(
            Commit(
                version,
                current.schema,
                current.partition_by,
                retained_folders + new_folders,
                note,
            )
        )

    def superseded(self) -> list[str]:
        """List paths used only by older versions or aborted writes, for a retention job."""
        current = self.commit()
        paths = []
        for name in self._folder.subfolders():
            if (
                name.startswith("write=")
                and _parse_write_version(name) <= current.version
            ):
                paths += (
                    self._folder.subfolders(name) if current.partition_by else [name]
                )
        return [
            f"{self._folder.path}/{name}"
            for name in paths
            if name not in current.folders
        ]

    def _write_files(
        self, rows: DataFrame, version: int, partition_by: Sequence[str]
    ) -> list[str]:
        name = f"write={version}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self._folder.path}/{name}")
        return self._folder.subfolders(name) if partition_by else [name]

    def _publish(self, commit: Commit) -> DataFrame:
        self._folder.create_text(
            _get_commit_path(commit.version), json.dumps(asdict(commit))
        )
        return self.read(commit.version)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _parse_write_version(name: str) -> int:
    return int(name.removeprefix("write=").partition("-")[0])


def _parse_partition_name(name: str) -> str:
    return name.rpartition("/")[2]
