"""Streaming top-k rankings, written after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from forumscope.operators.ranking import top_k
from forumscope.plans.normalize import drop_null_tags, filter_valid_scores
from forumscope.plans.tags import tag_frequency
from forumscope.plans.versions import get_latest_versions
from forumscope.sources.snapshots import SnapshotTable
from forumscope.streaming.deduplicate import deduplicate_stream
from forumscope.streaming.sinks import LOG_FOLDERS, StreamingSink


def start_top_questions(
    feed: DataFrame, sink: StreamingSink, k: int = 20, runners_up: int = 1000
) -> StreamingQuery:
    """Maintain the top ``k`` questions by latest score from a stream of typed questions.

    The state store holds the latest version of each id and emits those updated by a batch. Scores
    can also decrease, so up to ``runners_up`` extra candidates are retained, and each batch is
    compared only with the retained candidates.
    """
    latest_versions = get_latest_versions(
        feed.select("id", "score", "title", "exported_at")
    )

    def update_top_k(updates: DataFrame, _: DataFrame | None) -> DataFrame:
        candidates = _update_top_k_candidates(updates, sink.folder, k, k + runners_up)
        return candidates.filter(col("rank") <= k)

    return sink.keep_replacing(latest_versions, "update", update_top_k)


def start_top_tags(tags: DataFrame, sink: StreamingSink, k: int = 20) -> StreamingQuery:
    """Maintain the top ``k`` tags by number of distinct question ids.

    Counts only increase, so it is enough to rank the previous top ``k`` and the updated tags.
    """
    counts = tag_frequency(deduplicate_stream(drop_null_tags(tags)))

    def update_top_k(updates: DataFrame, previous_top_k: DataFrame | None) -> DataFrame:
        if previous_top_k is not None:
            candidates = updates.unionByName(previous_top_k.drop("rank"))
            updates = candidates.groupBy("tag").agg(F.max("n").alias("n"))
        return top_k(updates, [desc("n"), "tag"], k)

    return sink.keep_replacing(counts, "update", update_top_k)


def _update_top_k_candidates(
    updates: DataFrame, folder: str, min_candidates: int, max_candidates: int
) -> DataFrame:
    """Write and return the ranked candidates: all questions at or above a ``(score, id)`` cutoff.

    Every updated version is also logged. If fewer than ``min_candidates`` still meet the cutoff,
    the candidate set is rebuilt from that log. Replaying a batch is safe.
    """
    candidates, log_df = _log_versions(updates, folder)
    table = SnapshotTable(updates.sparkSession, f"{folder}/contenders")
    cutoff = None
    if table.exists():
        candidates = get_latest_versions(
            candidates.unionByName(table.read().drop("rank"))
        )
        cutoff = table.commit().note["floor"]
    if cutoff is not None:
        cutoff_score, cutoff_id = cutoff
        passes_tiebreak = (col("score") == cutoff_score) & (col("id") <= cutoff_id)
        candidates = candidates.filter((col("score") > cutoff_score) | passes_tiebreak)
        if candidates.count() < min_candidates:
            candidates = get_latest_versions(log_df)
            cutoff = None

    ranked = top_k(
        filter_valid_scores(candidates), [desc("score"), "id"], max_candidates
    )
    cutoff_row = ranked.filter(col("rank") == max_candidates).first()
    return table.write(
        ranked, floor=[cutoff_row.score, cutoff_row.id] if cutoff_row else cutoff
    )


def _log_versions(updates: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the version log and return the stored batch and the full log.

    A long log is compacted to the latest version of each id, so that read cost scales with the
    number of questions rather than the age of the stream.
    """
    log = SnapshotTable(updates.sparkSession, f"{folder}/versions")
    batch_number = log.version
    numbered_batch = updates.withColumn("batch", lit(batch_number))
    log_df = (
        log.append(numbered_batch)
        if batch_number
        else log.write(numbered_batch, ["batch"])
    )
    stored_batch = log_df.filter(col("batch") == batch_number)
    if len(log.commit().folders) >= LOG_FOLDERS:
        log_df = log.write(
            get_latest_versions(log_df).withColumn("batch", lit(batch_number)),
            ["batch"],
        )
    return stored_batch.drop("batch"), log_df.drop("batch")
