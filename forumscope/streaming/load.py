"""Streaming ingestion of question CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forumscope.jobs.load_csv import (
    LOAD_PARTITIONS,
    LoadedQuestions,
    validate_records,
    split_by_outcome,
)
from forumscope.sources.csv_exports import QUESTIONS_CSV
from forumscope.streaming.sinks import StreamingSink


def start_question_load(lines: DataFrame, sink: StreamingSink) -> StreamingQuery:
    """Validate each ``raw_line`` of a stream and append it to the table as accepted or quarantined.

    Uses the same validation rules as the batch load. Spark's file sink logs the files of each
    batch, so lines are written exactly once even if a batch is replayed.
    """
    validated = validate_records(QUESTIONS_CSV.parse(lines))
    writer = validated.writeStream.format("parquet").partitionBy(*LOAD_PARTITIONS)
    return sink.start(writer.option("path", sink.path))


def read_loaded_questions(lines: DataFrame, sink: StreamingSink) -> LoadedQuestions:
    """Read the accepted and quarantined records loaded from ``lines`` so far."""
    schema = validate_records(QUESTIONS_CSV.parse(lines)).schema
    return split_by_outcome(sink.spark.read.schema(schema).parquet(sink.path))
