"""Streaming counts over typed questions and tags.

These jobs use no watermark, so late rows are always counted and results do not depend on arrival
order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lit,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from forumscope.operators.joins import filter_by_ids
from forumscope.plans.normalize import filter_valid_dates, drop_null_tags
from forumscope.plans.trends import find_mentions
from forumscope.sources.snapshots import SnapshotTable
from forumscope.streaming.deduplicate import deduplicate_stream
from forumscope.streaming.sinks import LOG_FOLDERS, StreamingSink


def start_hour_activity(feed: DataFrame, sink: StreamingSink) -> StreamingQuery:
    """Maintain ``(year, hour, n)``: distinct ids per hour of day, across all question versions."""
    question_hours = deduplicate_stream(
        filter_valid_dates(feed).select("year", "hour", "id")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("year", "hour").agg(count("*").alias("n"))

    return sink.keep_adding(question_hours, ["hour"], aggregate_batch)


def start_term_trend(
    questions: DataFrame,
    stop_words: DataFrame,
    terms: DataFrame,
    sink: StreamingSink,
    days: int = 7,
) -> StreamingQuery:
    """Maintain each term's mention count ``n`` over windows of ``days`` days, sliding by one day.

    Counts are additive, so the output table is the only state. Each batch is pre-aggregated by day
    before being exploded into windows.
    """
    mentions = find_mentions(filter_valid_dates(questions), stop_words, terms)
    daily_mentions = mentions.select(to_date("created_at").alias("day"), "term")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        window_starts = array(*(date_sub("day", offset) for offset in range(days)))
        return (
            batch.groupBy("day", "term")
            .count()
            .join(terms, "term")
            .withColumn("window_start", explode(window_starts))
            .groupBy(
                year("window_start").alias("year"), "window_start", "term", "list_name"
            )
            .agg(F.sum("count").alias("n"))
        )

    return sink.keep_adding(
        daily_mentions, ["window_start", "term", "list_name"], aggregate_batch
    )


def start_tag_months(
    questions: DataFrame, tags: DataFrame, sink: StreamingSink
) -> StreamingQuery:
    """Maintain ``(year, month, tag, n)``: question counts per tag and creation month.

    Both streams are logged in ``folder/arrivals`` and each batch is joined with the log, so either
    side can arrive first. Unlike a stateful stream-stream join, this lets several tasks share the
    tags of a skewed id. Each match is counted in the batch in which its second side arrives.
    """
    question_months = filter_valid_dates(questions).select("id", "year", "month")
    events = question_months.unionByName(
        deduplicate_stream(drop_null_tags(tags)), allowMissingColumns=True
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        current, history = _log_batch(batch, sink)
        matches = _join_questions_with_tags(current, current)
        if history is not None:
            history = filter_by_ids(history, current)
            matches = matches.union(_join_questions_with_tags(current, history)).union(
                _join_questions_with_tags(history, current)
            )
        return matches.groupBy("year", "month", "tag").agg(count("*").alias("n"))

    return sink.keep_adding(events, ["month", "tag"], aggregate_batch)


def _log_batch(
    batch: DataFrame, sink: StreamingSink
) -> tuple[DataFrame, DataFrame | None]:
    """Log a batch and return its rows and those of all earlier batches (None for the first batch).

    Batches are numbered by the output table's version, so a replayed batch overwrites itself. The
    log is read in the caller's session because the streaming session has no adaptive execution.
    """
    batch_number = SnapshotTable(sink.spark, sink.path).version
    log = SnapshotTable(sink.spark, f"{sink.folder}/arrivals")
    numbered_batch = batch.withColumn("batch", lit(batch_number))
    is_current = col("batch") == batch_number
    if not batch_number:
        return log.write(numbered_batch, ["batch"]), None
    log_df = log.replace_partitions(numbered_batch, [batch_number])
    if len(log.commit().folders) >= LOG_FOLDERS:
        compacted = log_df.withColumn(
            "batch", when(is_current, batch_number).otherwise(0)
        )
        log_df = log.write(compacted.orderBy("batch", "id", "tag"), ["batch"])
    return log_df.filter(is_current), log_df.filter(~is_current)


def _join_questions_with_tags(
    question_events: DataFrame, tag_events: DataFrame
) -> DataFrame:
    question_months = question_events.filter(isnull("tag")).select(
        "id", "year", "month"
    )
    return question_months.join(drop_null_tags(tag_events), "id")
