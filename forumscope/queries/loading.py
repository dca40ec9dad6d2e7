"""Queries that ingest and normalize the raw input."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.jobs import load_csv, report
from forumscope.plans import normalize
from forumscope.queries.sql import (
    ACCEPTED_RECORDS_SQL,
    QUESTION_RECORDS_SQL,
    TAG_RECORDS_SQL,
    FORUM_CTES,
    build_forum_ctes,
)
from forumscope.sources.csv_exports import QUESTIONS_CSV, TAGS_CSV, restore_csv_files
from forumscope.sources.forum import Forum
from forumscope.sources.workspace import make_unique_path


def csv_questions(spark: SparkSession, data: str) -> DataFrame:
    """Read the questions CSV files with all columns as strings."""
    records = QUESTIONS_CSV.read(
        spark, _restore_csv_folder(spark, data, "question_lines")
    )
    return records.select(*QUESTIONS_CSV.columns.values())


CSV_QUESTIONS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({QUESTION_RECORDS_SQL})"


def csv_tags(spark: SparkSession, data: str) -> DataFrame:
    """Read the tags CSV files with both columns as strings."""
    return TAGS_CSV.read(spark, _restore_csv_folder(spark, data, "tag_lines")).select(
        "id", "tag"
    )


CSV_TAGS_SQL = f"SELECT id, tag FROM ({TAG_RECORDS_SQL})"


def normalize_tags(spark: SparkSession, data: str) -> DataFrame:
    """Parse the archived tag lines into ``id`` and ``tag``, keeping the source ``line_id``."""
    return TAGS_CSV.parse(Forum(spark, data).table("tag_lines")).select(
        "line_id", "id", "tag"
    )


NORMALIZE_TAGS_SQL = TAG_RECORDS_SQL


def normalize_questions(
    spark: SparkSession, data: str, strict: bool = False
) -> DataFrame:
    """Cast each question's score to a number and extract its creation year, month and hour.

    Malformed dates and scores become null, or fail the query if ``strict`` is set.
    """
    typed_questions = normalize.type_questions(
        Forum(spark, data).table("questions"), strict
    )
    return typed_questions.select(*normalize.PUBLISHED_COLUMNS)


NORMALIZE_QUESTIONS_SQL = f"""{FORUM_CTES}
SELECT id, owner_user_id, score, title, year, month, hour FROM typed"""


def date_parts(spark: SparkSession, data: str) -> DataFrame:
    """Return each question's creation time as written in the source, with year, month and hour."""
    dates = normalize.with_date_parts(Forum(spark, data).table("questions"))
    return dates.select("id", "created_at", "year", "month", "hour")


DATE_PARTS_SQL = f"{FORUM_CTES} SELECT id, created_at, year, month, hour FROM typed"


def numeric_score(spark: SparkSession, data: str) -> DataFrame:
    """Return each question's score as a number, or null if it is malformed."""
    return normalize.with_numeric_score(Forum(spark, data).table("questions")).select(
        "id", "score"
    )


NUMERIC_SCORE_SQL = f"{FORUM_CTES} SELECT id, score FROM typed"


def load_questions_csv(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the questions CSV files into a typed table, quarantining malformed lines."""
    csv_dir = _restore_csv_folder(spark, data, "question_lines")
    output_path = output or make_unique_path(spark, "questions")
    load_result = load_csv.load_questions(spark, csv_dir, output_path, by_position=True)
    return load_result.accepted.select(*normalize.PUBLISHED_COLUMNS)


LOAD_QUESTIONS_CSV_SQL = f"""
SELECT id, owner_user_id, score, title, year, month, hour FROM ({ACCEPTED_RECORDS_SQL})"""


def load_tags_csv(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the tags CSV files into a table of question ids and tags."""
    csv_dir = _restore_csv_folder(spark, data, "tag_lines")
    return load_csv.load_tags(
        spark, csv_dir, output or make_unique_path(spark, "tags"), by_position=True
    )


LOAD_TAGS_CSV_SQL = CSV_TAGS_SQL


def forum_report(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Run the full standard analysis on both CSV exports and union the reports it writes."""
    forum = Forum(spark, data)
    reports = report.run_forum_report(
        spark,
        _restore_csv_folder(spark, data, "question_lines"),
        _restore_csv_folder(spark, data, "tag_lines"),
        output or make_unique_path(spark, "report"),
        forum.stop_words,
        forum.terms,
        by_position=True,
    )
    return report.build_overview(reports)


FORUM_REPORT_SQL = f"""{build_forum_ctes(ACCEPTED_RECORDS_SQL)},
years AS (SELECT range::INT AS year FROM range(2008, 2017)),
profile AS (
    SELECT count(*) AS n_rows, count(DISTINCT [id]) AS distinct_ids,
           count(DISTINCT [owner_user_id]) AS distinct_owners,
           count(DISTINCT year) AS distinct_years, count(score) AS score_count,
           avg(score) AS score_mean, stddev_samp(score) AS score_stddev,
           min(score) AS score_min, max(score) AS score_max
    FROM typed)
SELECT 'question_profile' AS report, NULL::INT AS year, label, amount
FROM (SELECT COLUMNS(*)::DOUBLE FROM profile)
     UNPIVOT INCLUDE NULLS (amount FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'questions_per_year', year, NULL, count(*) FROM typed GROUP BY year
UNION ALL (SELECT 'top_questions', year, id, score FROM typed
           ORDER BY score DESC, id NULLS LAST, year LIMIT 20)
UNION ALL SELECT 'scores_in_yearly_maxima', year, title, score FROM typed
          WHERE score IN (SELECT max(score) FROM typed GROUP BY year)
UNION ALL SELECT 'hour_distribution', year, hour::TEXT, count(*) FROM typed
          WHERE year BETWEEN 2013 AND 2016 GROUP BY year, hour
UNION ALL (SELECT 'top_words', NULL, word, count(*) AS n FROM words
           GROUP BY word ORDER BY n DESC, word LIMIT 20)
UNION ALL SELECT 'tokens_per_year', year, NULL, count(word)
          FROM years LEFT JOIN words USING (year) GROUP BY year
UNION ALL SELECT list_name || '_trend', year, term,
                 (SELECT count(*) FROM words WHERE word = term AND words.year = years.year)
          FROM years, tracked_terms WHERE list_name IN ('language', 'editor')
UNION ALL (SELECT 'top_tags', NULL, tag, count(*) AS n FROM ({TAG_RECORDS_SQL})
           GROUP BY tag ORDER BY n DESC, tag NULLS LAST LIMIT 20)"""


def _restore_csv_folder(spark: SparkSession, data: str, table_name: str) -> str:
    return restore_csv_files(
        Forum(spark, data).table(table_name), make_unique_path(spark, table_name)
    )
