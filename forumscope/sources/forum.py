"""Readers for the forum tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans.normalize import type_questions
from forumscope.plans.views import run_sql
from forumscope.sources.files import (
    ROW_GROUP_BYTES,
    Folder,
    escape_glob,
    needs_repartition,
)

QUESTION_FIELDS = "owner_user_id string, creation_date string, closed_date string, score string, title string"
LINE_FIELDS = "line_id bigint, file_name string, raw_line string"
SCHEMAS = {
    "questions": f"id bigint, {QUESTION_FIELDS}",
    "question_feed": f"id bigint, {QUESTION_FIELDS}, exported_at timestamp_ntz",
    "question_tags": "id bigint, tag string",
    "question_lines": LINE_FIELDS,
    "tag_lines": LINE_FIELDS,
    "stop_words": "word string",
    "tracked_terms": "term string, list_name string, list_pos int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


class Forum:
    """Lazy batch and streaming access to the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read a raw table without transformations."""
        path = escape_glob(f"{self._folder.path}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def spread_table(self, name: str) -> DataFrame:
        """Read a table with a unique ``id`` for per-row work that costs much more than the scan.

        A table too small to have a row group per core is repartitioned by ``id``. Larger tables
        are read without a shuffle.
        """
        df = self.table(name)
        if needs_repartition(df, self._folder, f"{name}.parquet"):
            return df.repartition(self._cores, "id")
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream.

        A backlog is processed in micro-batches of about one row group per core, unless
        ``files_per_batch`` is set.
        """
        # By default, Spark ignores late files that are over a week older than the newest file.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._cores * ROW_GROUP_BYTES)
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{escape_glob(self._folder.path)}/{{{name}.parquet}}")

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the views ``typed_questions`` and ``forum_tags``."""
        return run_sql(statement, typed_questions=self.questions, forum_tags=self.tags)

    @property
    def questions(self) -> DataFrame:
        """The questions with typed columns."""
        return type_questions(self.table("questions"))

    @property
    def spread_questions(self) -> DataFrame:
        """The typed questions, partitioned across all cores for text analysis."""
        return type_questions(self.spread_table("questions"))

    @property
    def tags(self) -> DataFrame:
        """The question tags, with one ``(id, tag)`` row per tag assignment."""
        return self.table("question_tags")

    @property
    def stop_words(self) -> DataFrame:
        """The stop words excluded from text analysis."""
        return self.table("stop_words")

    @property
    def terms(self) -> DataFrame:
        """The tracked terms, each with its list name and position."""
        return self.table("tracked_terms")

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism
