"""Load the CSV exports into snapshot tables."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from forumscope.functions.fields import rejection_reason
from forumscope.plans.normalize import PUBLISHED_COLUMNS, type_questions
from forumscope.sources.csv_exports import QUESTIONS_CSV, TAGS_CSV, CsvExport
from forumscope.sources.snapshots import SnapshotTable

ACCEPTED, QUARANTINED = "accepted", "quarantined"
LOAD_PARTITIONS = ("outcome", "year")


class LoadedQuestions(NamedTuple):
    """The result of a load: typed questions, and quarantined lines with their rejection reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def load_questions(
    spark: SparkSession, csv_path: str, table_path: str, **csv_options
) -> LoadedQuestions:
    """Load the questions CSV files, quarantining lines with an invalid date or score.

    Files are read with Spark's ``csv_options`` and columns are resolved from each file's header.
    With ``by_position=True``, columns are read in the standard order and no header is required.

    Accepted and quarantined rows are partitions of one table, so the files are parsed once and both
    are committed atomically. A rerun overwrites the table.
    """
    validated = validate_records(
        _read_records(spark, QUESTIONS_CSV, csv_path, **csv_options)
    )
    return split_by_outcome(
        SnapshotTable(spark, table_path).write(validated, LOAD_PARTITIONS)
    )


def load_tags(
    spark: SparkSession, csv_path: str, table_path: str, **csv_options
) -> DataFrame:
    """Overwrite the table with ``(id, tag)`` strings from CSV, keeping duplicates and nulls."""
    return load_export(spark, TAGS_CSV, {csv_path: csv_options}, table_path)


def load_export(
    spark: SparkSession,
    export: CsvExport,
    options_by_path: Mapping[str, Mapping],
    table_path: str,
) -> DataFrame:
    """Load CSV directories, each with its own options, into one table of unvalidated strings."""
    dfs = [
        _read_records(spark, export, path, **options)
        for path, options in options_by_path.items()
    ]
    records = reduce(DataFrame.union, dfs).select(*export.columns.values())
    return SnapshotTable(spark, table_path).write(records)


def validate_records(records: DataFrame) -> DataFrame:
    """Parse batch or streaming CSV records into typed columns, adding ``outcome`` and ``reason``.

    Only quarantined records keep their ``raw_line``.
    """
    reason = rejection_reason(col("created_at"), col("score"))
    is_rejected = isnotnull("reason")
    outcome_columns = {
        "outcome": when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
        "raw_line": when(is_rejected, col("raw_line")),
        "year": when(~is_rejected, col("year")),
    }
    return (
        type_questions(records)
        .withColumn("reason", reason)
        .withColumns(outcome_columns)
    )


def split_by_outcome(validated: DataFrame) -> LoadedQuestions:
    """Split a loaded table into accepted and quarantined rows. Each scans only its partitions."""
    typed_columns = [*PUBLISHED_COLUMNS, "created_at", "closed_at"]
    lineage_columns = validated.drop(
        *typed_columns, "outcome", "raw_line", "reason"
    ).columns
    return LoadedQuestions(
        validated.filter(col("outcome") == ACCEPTED).select(
            *lineage_columns, *typed_columns
        ),
        validated.filter(col("outcome") == QUARANTINED).select(
            *lineage_columns, "raw_line", "reason"
        ),
    )


def _read_records(
    spark: SparkSession,
    export: CsvExport,
    path: str,
    by_position: bool = False,
    **options
) -> DataFrame:
    if not by_position:
        return export.read_by_header(spark, path, **options)
    if options:
        raise ValueError(
            "Files that are read by position must be in the standard dialect."
        )
    return export.read(spark, path)
