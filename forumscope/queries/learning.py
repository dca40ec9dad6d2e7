"""Topic models and predictive models trained on question titles."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import predictions, topics
from forumscope.sources.forum import Forum


def title_topics(spark: SparkSession, data: str) -> DataFrame:
    """Fit a 20-topic model on all titles and return the ten most probable words per topic."""
    forum = Forum(spark, data)
    model = topics.learn_title_topics(forum.spread_questions, forum.stop_words)
    return topics.topic_words(model)


def topic_trend(spark: SparkSession, data: str) -> DataFrame:
    """Fit a topic model and compute each topic's share of questions per year."""
    forum = Forum(spark, data)
    questions = forum.spread_questions
    stop_words = forum.stop_words
    model = topics.learn_title_topics(questions, stop_words)
    return topics.topic_trend(questions, stop_words, model)


def suggest_tags(spark: SparkSession, data: str) -> DataFrame:
    """Suggest three tags for each recent or untagged question, training on older tagged titles."""
    forum = Forum(spark, data)
    return predictions.suggest_tags(
        forum.spread_questions, forum.tags, forum.stop_words
    )


def predict_closed(spark: SparkSession, data: str) -> DataFrame:
    """Predict each recent question's probability of being closed, training on older titles."""
    forum = Forum(spark, data)
    return predictions.predict_closed(forum.spread_questions, forum.stop_words)


def predict_score(spark: SparkSession, data: str) -> DataFrame:
    """Predict each recent question's score, training on older titles and tags."""
    forum = Forum(spark, data)
    return predictions.predict_score(
        forum.spread_questions, forum.tags, forum.stop_words
    )
