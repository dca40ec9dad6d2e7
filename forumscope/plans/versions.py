"""Versions of questions, as a feed delivers them: repeated, late and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Each id's whole row with the latest ``exported_at``, from a table or stream.

    A row without an ``exported_at`` is the oldest. This is an aggregation, so an id's many versions
    are thinned out before the shuffle.
    """
    content = struct(*feed.drop("id").columns)
    latest = feed.groupBy("id").agg(
        max_by(content, struct("exported_at")).alias("latest")
    )
    return latest.select("id", "latest.*")


def detect_changes(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``versions`` that are newer than what is stored, each with the ``old`` row as a struct.

    Both tables have one row per id. ``old`` is null for a new id, and a stored row without an
    ``exported_at`` is older than any version.
    """
    old = stored.select("id", struct(*stored.drop("id").columns).alias("old"))
    is_stale = coalesce(col("exported_at") <= col("old.exported_at"), lit(False))
    return versions.join(old, "id", "left").filter(~is_stale)
