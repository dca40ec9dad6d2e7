"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import estimates
from forumscope.sources.forum import Forum
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import make_unique_path


def approx_distinct_profile(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of distinct askers and title words, per year and overall."""
    forum = Forum(spark, data)
    return estimates.approx_distinct_profile(forum.spread_questions, forum.stop_words)


def approx_askers_per_tag(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of distinct askers per tag."""
    forum = Forum(spark, data)
    return estimates.approx_askers_per_tag(forum.questions, forum.tags)


def approx_score_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the median and upper score percentiles per tag."""
    forum = Forum(spark, data)
    return estimates.approx_score_quantiles(forum.questions, forum.tags)


def approx_frequent_words(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the most frequent title words per year without keeping a count for every word."""
    forum = Forum(spark, data)
    return estimates.approx_frequent_words(forum.spread_questions, forum.stop_words)


def approx_term_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size word frequency sketch per year and estimate tracked term counts from it."""
    forum = Forum(spark, data)
    table = SnapshotTable(spark, output or make_unique_path(spark, "word_summaries"))
    sketches = table.write(
        estimates.word_summaries(forum.spread_questions, forum.stop_words)
    )
    return estimates.estimate_mentions(sketches, forum.terms)
