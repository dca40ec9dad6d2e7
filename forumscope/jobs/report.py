"""End-to-end job that runs the standard analysis on the two CSV exports and writes the reports."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forumscope.jobs.load_csv import load_questions, load_tags
from forumscope.operators.parallel import side_by_side
from forumscope.plans import activity, embeddings, profile, scores, trends, words
from forumscope.plans.tags import top_tags
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.word_lists import create_stop_word_table, create_term_table

# The columns of each report that map to the overview's year, label and amount.
OVERVIEW_COLUMNS = {
    "questions_per_year": ("year", None, "n"),
    "top_questions": ("year", "id", "score"),
    "scores_in_yearly_maxima": ("year", "title", "score"),
    "hour_distribution": ("year", "hour", "n"),
    "top_words": (None, "word", "n"),
    "tokens_per_year": ("year", None, "n"),
    "language_trend": ("year", "term", "n"),
    "editor_trend": ("year", "term", "n"),
    "top_tags": (None, "tag", "n"),
}


def run_forum_report(
    spark: SparkSession,
    questions_csv: str,
    tags_csv: str,
    output: str,
    stop_words: DataFrame | None = None,
    terms: DataFrame | None = None,
    **csv_options,
) -> dict[str, DataFrame]:
    """Load both exports, write every report under ``output`` and return the reports by name.

    ``output/tables`` holds the typed questions with their quarantined lines, the tags, the yearly
    word counts and the embeddings; ``output/reports`` holds one table per report. The CSV files
    are parsed once, using ``csv_options`` as in :func:`load_questions`, and the word reports share
    one word count table. A rerun overwrites each table atomically.
    """
    stop_words = create_stop_word_table(spark) if stop_words is None else stop_words
    terms = create_term_table(spark) if terms is None else terms
    (questions, _), tags = side_by_side(
        spark,
        lambda: load_questions(
            spark, questions_csv, f"{output}/tables/questions", **csv_options
        ),
        lambda: load_tags(spark, tags_csv, f"{output}/tables/tags", **csv_options),
    )

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return SnapshotTable(spark, f"{output}/{name}").write(build_df())

    def build_word_embeddings() -> DataFrame:
        train = partial(embeddings.title_embeddings, questions, stop_words)
        return write_table("tables/title_embeddings", train)

    def build_tag_embeddings() -> DataFrame:
        return write_table(
            "tables/tag_embeddings", partial(embeddings.tag_embeddings, tags)
        )

    counts = write_table(
        "tables/word_counts", partial(words.yearly_word_counts, questions, stop_words)
    )
    report_builders = {
        "similar_words": lambda: embeddings.similar_words(build_word_embeddings()),
        "similar_tags": lambda: embeddings.similar_tags(build_tag_embeddings()),
        "question_profile": lambda: profile.question_profile(questions),
        "questions_per_year": lambda: activity.questions_per_year(questions),
        "top_questions": lambda: scores.top_questions(questions),
        "scores_in_yearly_maxima": lambda: scores.scores_in_yearly_maxima(questions),
        "hour_distribution": lambda: activity.hour_distribution(questions),
        "top_words": lambda: words.top_words_from_counts(counts),
        "tokens_per_year": lambda: trends.sum_per_year(counts),
        "language_trend": lambda: trends.compute_term_trend_from_counts(
            counts, terms, trends.LANGUAGES
        ),
        "editor_trend": lambda: trends.compute_term_trend_from_counts(
            counts, terms, trends.EDITORS
        ),
        "top_tags": lambda: top_tags(tags),
    }
    jobs = [
        partial(write_table, f"reports/{name}", build_df)
        for name, build_df in report_builders.items()
    ]
    return dict(zip(report_builders, side_by_side(spark, *jobs), strict=True))


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exact reports as ``(report, year, label, amount)``, for a dashboard or a diff."""

    def to_overview_schema(
        name: str, report: DataFrame, *columns: str | None
    ) -> DataFrame:
        year, label, amount = (
            col(column) if column else lit(None) for column in columns
        )
        return report.select(
            lit(name).alias("report"),
            year.cast("int").alias("year"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )

    metrics = reports["question_profile"].unpivot([], None, "figure", "value")
    dfs = [to_overview_schema("question_profile", metrics, None, "figure", "value")]
    dfs += [
        to_overview_schema(name, reports[name], *columns)
        for name, columns in OVERVIEW_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, dfs)
