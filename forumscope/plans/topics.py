"""Topic modelling of question titles, treating each title as a mixture of topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from forumscope.operators.ranking import top_k_per_group
from forumscope.operators.topic_model import TopicModel, learn_topics
from forumscope.plans.normalize import filter_valid_dates
from forumscope.plans.words import with_words

LABEL_WORDS = 3


def learn_title_topics(
    questions: DataFrame, stop_words: DataFrame, topics: int = 20
) -> TopicModel:
    """Fit a topic model on all titles, using the words that occur at least five times."""
    return learn_topics(with_words(questions, stop_words, keep_empty=False), topics)


def topic_words(model: TopicModel, k: int = 10) -> DataFrame:
    """Return each topic's ``k`` most probable words as ``(topic, rank, word, weight)``."""
    return top_k_per_group(model.word_weights(), "topic", [desc("weight"), "word"], k)


def topic_trend(
    questions: DataFrame, stop_words: DataFrame, model: TopicModel
) -> DataFrame:
    """Compute each topic's share of questions per year.

    The ``questions`` column sums the topic proportions inferred from each title. ``share`` sums to
    1 within a year, and ``growth`` is its year-over-year ratio. ``label`` holds the topic's top
    words. Titles with no in-vocabulary words are excluded.
    """
    titles = with_words(filter_valid_dates(questions), stop_words, keep_empty=False)
    totals = (
        model.mixtures(titles.select("id", "year", "words"))
        .select("year", posexplode("mixture").alias("topic", "part"))
        .groupBy("year", "topic")
        .agg(F.sum("part").alias("questions"))
    )
    top_words = sort_array(collect_list(struct("rank", "word")))["word"]
    labels = (
        topic_words(model, LABEL_WORDS)
        .groupBy("topic")
        .agg(array_join(top_words, " ").alias("label"))
    )
    share = col("questions") / F.sum("questions").over(Window.partitionBy("year"))
    prev_year_window = Window.partitionBy("topic").orderBy("year").rangeBetween(-1, -1)
    return (
        totals.join(broadcast(labels), "topic")
        .select("year", "topic", "label", "questions", share.alias("share"))
        .withColumn(
            "growth", try_divide("share", F.max("share").over(prev_year_window))
        )
    )
