"""Helpers for reading a corpus and joining per-document results back to it.

Operators work on narrow tables keyed by ``doc``. Texts are shuffled only when the measured size
of a result table is too large for a broadcast join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from forumscope.operators.joins import broadcast_if_small
from forumscope.sessions import default_settings
from forumscope.sources.files import Folder, escape_glob, needs_repartition
from forumscope.sources.workspace import stage

# Several copies of each Arrow batch are held off-heap, in the JVM and in the Python worker.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``.

    If ``spread`` is set, repartition a table that has fewer row groups than there are cores.
    """
    folder = Folder(spark, data_dir)
    df = spark.read.parquet(escape_glob(f"{folder.path}/{name}.parquet"))
    if spread and needs_repartition(df, folder, f"{name}.parquet"):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stage_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that sends texts to Python, using small Arrow batches."""
    with default_settings(df.sparkSession, SMALL_BATCH_SETTINGS):
        return stage(df)


def document_key() -> Column:
    """Build the ``doc`` key from the id and text hash. It is never null, so it is safe to join."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(doc, text)`` and ``extra_cols``, replacing null texts with empty strings."""
    text = coalesce(col("text"), lit(""))
    return docs.select(document_key().alias("doc"), text.alias("text"), *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str, join_key: Column | None = None
) -> tuple[DataFrame, str]:
    """Join ``attributes``, which must have at most one row per ``doc``, to the documents.

    The attributes are packed into one uniquely named struct column. Return the joined DataFrame
    and that column's name.
    """
    struct_name = unique_column_name(docs, "facts")
    packed = broadcast_if_small(stage(attributes)).select(
        struct("*").alias(struct_name)
    )
    join_key = document_key() if join_key is None else join_key
    return docs.join(packed, join_key == col(struct_name)["doc"], how), struct_name


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc`` key is not in ``rejected``, preserving all columns."""
    return join_doc_attributes(docs, rejected.select("doc").distinct(), "left_anti")[0]
