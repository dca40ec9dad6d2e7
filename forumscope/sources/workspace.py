"""Checkpointing and staging in shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forumscope.sessions import is_local_mode
from forumscope.sources.files import escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly,
    because executors cannot read each other's local disks.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forumscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet and optionally read it back in another session.

    Text takes about a fifth of the space. Spark also knows the table's actual size, and broadcasts
    it in a join only if that is below ``spark.sql.autoBroadcastJoinThreshold``. A checkpoint
    inherits its plan's size estimate, which becomes hugely inflated over iterative joins.
    """
    path = make_unique_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return (
        (read_session or df.sparkSession)
        .read.schema(df.schema)
        .parquet(escape_glob(path))
    )
