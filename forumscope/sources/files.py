"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Approximate default size of a row group, the smallest unit a Parquet file can be split into.
ROW_GROUP_BYTES = 128 << 20

# Opening files in remote storage is latency-bound, so this many are opened concurrently.
MAX_OPEN_FILES = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store. ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)
        self.path: str = self._root.toString()

    def _resolve(self, name: str):
        return self._root.suffix(f"/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._resolve(name))

    def subfolders(self, name: str = "") -> list[str]:
        """List the immediate subdirectories of ``name``, or of this directory by default."""
        entries = self._system.listStatus(self._resolve(name))
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(posixpath.join(name, child) for child in names)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._resolve(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing and renaming a temporary file."""
        temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        target_path = self._resolve(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


def needs_repartition(df: DataFrame, folder: Folder, name: str) -> bool:
    """Return whether ``df``, stored as ``name``, is too small to have a row group per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        len(df.inputFiles()) < cores
        and folder.size(name) < cores * ROW_GROUP_BYTES // 2
    )


def list_text_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted files that Spark's text reader scans for a file, directory or glob."""
    lines = spark.read.text(path)
    if lines.columns == ["value"]:
        files = lines.inputFiles()
    else:
        # Scans skip files located next to partition directories, but inputFiles includes them.
        listing = (
            spark.read.format("binaryFile").load(path).select("_metadata.file_path")
        )
        files = [row.file_path for row in listing.collect()]
    return [unquote(file) for file in sorted(files)]


def read_first_lines(spark: SparkSession, files: Sequence[str]) -> Iterator[str | None]:
    """Yield each file's first line that is not empty or all spaces, or None if there is none.

    A Spark scan cannot stop early in each file, so the files are opened directly through Spark's
    codecs and read only up to that line.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    io = jvm.java.io
    hadoop_path = jvm.org.apache.hadoop.fs.Path

    def read_first_line(file: str) -> str | None:
        try:
            with closing(
                codecs.createInputStream(hadoop_conf, hadoop_path(file))
            ) as stream:
                reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
                line = (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
                while line is not None and not line.strip(" "):
                    line = reader.readLine()
                return line
        except Py4JJavaError:
            # Let Spark's reader report a corrupt or missing file, or skip it if configured to.
            row = spark.read.text(escape_glob(file)).filter("trim(value) != ''").first()
            return row.value if row else None

    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        yield from pool.map(read_first_line, files)
