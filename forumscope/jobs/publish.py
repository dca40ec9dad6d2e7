"""Publish a typed table of questions with their tags, so reports need not parse raw input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from forumscope.plans.activity import filter_years
from forumscope.plans.normalize import (
    PUBLISHED_COLUMNS,
    filter_valid_dates,
    filter_valid_scores,
    type_questions,
    with_rejection_reason,
)
from forumscope.plans.tags import with_tags
from forumscope.sources.snapshots import SnapshotTable


def publish_tagged_questions(
    raw_questions: DataFrame, tags: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``output_dir/questions``, partitioned by year, and return it.

    Questions with an invalid date or score are written unchanged to ``output_dir/quarantine`` with
    their rejection reason. A rerun overwrites both tables.
    """
    spark = raw_questions.sparkSession
    rejected = with_rejection_reason(raw_questions).filter(isnotnull("reason"))
    SnapshotTable(spark, f"{output_dir}/quarantine").write(rejected)
    table = SnapshotTable(spark, f"{output_dir}/questions")
    return table.write(_tagged_questions(raw_questions, tags), ["year"])


def republish_year(
    raw_questions: DataFrame, tags: DataFrame, output_dir: str, year: int
) -> DataFrame:
    """Overwrite one year partition of the published questions, leaving the others untouched."""
    table = SnapshotTable(raw_questions.sparkSession, f"{output_dir}/questions")
    year_questions = filter_years(_tagged_questions(raw_questions, tags), [year])
    return table.replace_partitions(year_questions, [year])


def _tagged_questions(raw_questions: DataFrame, tags: DataFrame) -> DataFrame:
    # There is no repartition after the join, so a large year is written by many tasks.
    valid_questions = filter_valid_scores(
        filter_valid_dates(type_questions(raw_questions))
    )
    return with_tags(valid_questions.select(*PUBLISHED_COLUMNS), tags)
