"""Top-scoring questions and score distributions. Questions without a valid score are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    sqrt,
    try_divide,
    when,
)

from forumscope.operators.ordering import with_running_total
from forumscope.operators.ranking import top_k, top_k_per_group
from forumscope.plans.normalize import (
    filter_valid_dates,
    join_distinct_tags,
    filter_valid_scores,
)
from forumscope.plans.views import run_sql
from forumscope.sources.workspace import checkpoint

PERCENTILES = (50, 90, 99)

# Years have four digits, which bounds the broadcast size. Without the REBALANCE hint, the sort
# would rescan the questions to sample its range partition boundaries.
YEARLY_MAXIMA_STATEMENT = """
    SELECT score, year, title
    FROM (
        SELECT /*+ BROADCAST(maxima), REBALANCE */ id, score, year, title
        FROM typed_questions
        LEFT SEMI JOIN (
            SELECT max(score) AS best FROM typed_questions WHERE year IS NOT NULL GROUP BY year
        ) maxima ON score = best
        WHERE year IS NOT NULL
    )
    ORDER BY year, score DESC, id
"""


def select_listing_columns(questions: DataFrame) -> DataFrame:
    """Select the columns shown in question listings."""
    return questions.select("id", "score", "title", "year")


def top_questions(questions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` questions by score, including undated ones; break ties by lowest id."""
    sort_order = [desc("score"), asc_nulls_last("id"), "year", "title"]
    return top_k(select_listing_columns(filter_valid_scores(questions)), sort_order, k)


def max_score_per_year(questions: DataFrame) -> DataFrame:
    """Return each year's maximum score as ``(year, score)``."""
    return (
        filter_valid_scores(filter_valid_dates(questions))
        .groupBy("year")
        .agg(F.max("score").alias("score"))
    )


def top_question_per_year(questions: DataFrame) -> DataFrame:
    """Return the highest-scoring question of each year, including ties.

    The maxima (one row per year) are broadcast, so questions are never shuffled, even if many tie.
    """
    max_scores = broadcast(max_score_per_year(questions))
    top_scoring = questions.join(max_scores, ["year", "score"], "left_semi")
    return top_scoring.select("year", "id", "score", "title")


def scores_in_yearly_maxima(questions: DataFrame) -> DataFrame:
    """Return the questions whose score equals the maximum of any year, ordered by year.

    Runs as a SQL query and leaves the questions registered as the temp view ``typed_questions``.
    """
    return run_sql(YEARLY_MAXIMA_STATEMENT, typed_questions=questions)


def top_questions_per_tag(
    questions: DataFrame, tags: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` questions by score for each tag; break ties by lowest id."""
    tagged = join_distinct_tags(filter_valid_scores(questions), tags).select(
        "tag", "id", "score", "title"
    )
    return top_k_per_group(tagged, "tag", [desc("score"), "id"], k)


def score_distribution_per_year(questions: DataFrame) -> DataFrame:
    """Compute score statistics per year, with exact, uninterpolated percentiles.

    All statistics come from a histogram, so questions are aggregated map-side and never sorted.
    """
    score = col("score")
    count = col("count")
    n = col("n")
    histogram = checkpoint(
        filter_valid_scores(filter_valid_dates(questions))
        .groupBy("year", "score")
        .count()
    )
    totals = histogram.groupBy("year").agg(
        F.sum(count).alias("n"),
        (F.sum(score * count) / F.sum(count)).alias("score_mean"),
    )
    cumulative = with_running_total(histogram, "year", ["score"], count, "at_or_below")
    sum_of_squares = F.sum(count * (score - col("score_mean")) ** 2)
    percentiles = [
        F.min(when(col("at_or_below") * 100 >= n * percent, score)).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return (
        cumulative.join(broadcast(totals), "year")
        .groupBy("year", "n", "score_mean")
        .agg(
            sqrt(try_divide(sum_of_squares, n - 1)).alias("score_stddev"),
            F.min(score).alias("score_min"),
            F.max(score).alias("score_max"),
            *percentiles,
        )
    )
