"""Helpers for inspecting and configuring Spark sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive execution cannot or must not size.

    This applies to streaming state and to steps that are expensive relative to their input size.
    Uses the session's explicit setting if present, and otherwise at least one partition per core.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get(SHUFFLE_PARTITIONS)
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return int(configured)
    return cores if is_local_mode(spark) else max(cores, int(configured))


def create_iterative_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session for an iterative algorithm that repeats the same skew-free plan.

    Adaptive query execution (AQE) is disabled in the clone. It would replan after every step, and
    it makes checkpoints lose their partitioning, so every step would reshuffle the same rows.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(SHUFFLE_PARTITIONS, num_partitions)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
