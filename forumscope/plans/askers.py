"""Asker analyses. Data may be skewed by a shared guest account that owns many of the questions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    isnotnull,
    struct,
    when,
)

from forumscope.operators.joins import broadcast_if_small
from forumscope.operators.ordering import with_previous
from forumscope.plans.normalize import (
    filter_known_askers,
    filter_valid_dates,
    join_distinct_tags,
)
from forumscope.plans.trends import LANGUAGES, term_list


def asker_summary(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each asker's question count, total score, best question, active years and top tag."""
    owned_questions = filter_known_askers(questions)
    score_sort_key = when(isnotnull("score"), struct(-col("score"), "id"))
    totals = owned_questions.groupBy("owner_user_id").agg(
        count("*").alias("n"),
        F.sum("score").alias("total_score"),
        F.min(score_sort_key)["id"].alias("best_id"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    top_tags = (
        join_distinct_tags(owned_questions, tags)
        .groupBy("owner_user_id", "tag")
        .count()
        .groupBy("owner_user_id")
        .agg(F.min(struct(-col("count"), "tag"))["tag"].alias("top_tag"))
    )
    return totals.join(top_tags, "owner_user_id", "left")


def asker_cohorts(questions: DataFrame) -> DataFrame:
    """Return yearly asker count, question count and retention by ``cohort`` (first active year)."""
    active_years = (
        filter_known_askers(filter_valid_dates(questions))
        .groupBy("asker", "year")
        .count()
    )
    # Both windows have one row per year in each partition, regardless of an asker's question count.
    cohorts = (
        active_years.withColumn(
            "cohort", F.min("year").over(Window.partitionBy("asker"))
        )
        .groupBy("cohort", "year")
        .agg(count("*").alias("askers"), F.sum("count").alias("n"))
    )
    cohort_size = first("askers").over(Window.partitionBy("cohort").orderBy("year"))
    return cohorts.withColumn("retention", col("askers") / cohort_size)


def asker_language_moves(
    questions: DataFrame, tags: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count language transitions between consecutive questions from the same asker.

    A question's language is whichever of its tags appears first in the language list.
    Self-transitions are included. ``share`` is the fraction of transitions from ``from_language``.
    """
    language_tags = term_list(terms, LANGUAGES).select(
        col("term").alias("tag"), "list_pos"
    )
    languages = broadcast_if_small(language_tags)
    question_languages = (
        tags.join(languages, "tag").groupBy("id").agg(F.min("list_pos").alias("to_pos"))
    )
    timeline = (
        filter_known_askers(filter_valid_dates(questions))
        .select("id", "asker", "created_at")
        .join(question_languages, "id")
    )
    transitions = (
        with_previous(timeline, "asker", ["created_at", "id"], "to_pos", "from_pos")
        .filter(isnotnull("from_pos"))
        .groupBy("from_pos", "to_pos")
        .agg(count("*").alias("moves"), count_distinct("asker").alias("askers"))
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_pos"))
    return (
        transitions.join(languages.toDF("from_language", "from_pos"), "from_pos")
        .join(languages.toDF("to_language", "to_pos"), "to_pos")
        .select("from_language", "to_language", "moves", "askers", share.alias("share"))
    )
