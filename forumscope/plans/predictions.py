"""Predictions for recent questions from models trained on older ones.

Models are trained only on questions dated before ``first_recent_year``, which prevents data
leakage from the questions being predicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expm1,
    isnotnull,
    least,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)

from forumscope.operators.joins import prepare_lookup_table
from forumscope.operators.linear_models import (
    MAX_WEIGHTS,
    with_estimate,
    with_probability,
)
from forumscope.operators.ranking import top_k_per_group
from forumscope.plans.normalize import (
    drop_null_tags,
    join_distinct_tags,
    filter_valid_scores,
)
from forumscope.plans.tags import tag_word_counts, with_tags
from forumscope.plans.words import with_words
from forumscope.sources.workspace import stage

FIRST_RECENT_YEAR = 2016

# Scores are modelled on a signed log scale and clipped to this bound to keep results finite.
MAX_LOG_SCORE = 50.0

# Smooths rule confidence by assuming each word occurs in this many extra questions without the tag.
CONFIDENCE_SMOOTHING = 2


def predict_closed(
    questions: DataFrame,
    stop_words: DataFrame,
    first_recent_year: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Predict closure of recent questions from titles, returning ``(id, closed, probability)``."""
    is_recent = col("year") >= first_recent_year
    titles = with_words(questions, stop_words, keep_empty=False)
    titles = titles.withColumn("closed", isnotnull("closed_at"))
    training = titles.filter(~is_recent).withColumn(
        "label", col("closed").cast("double")
    )
    predictions = with_probability(training, titles.filter(is_recent), "probability")
    return predictions.select("id", "closed", "probability")


def predict_score(
    questions: DataFrame,
    tags: DataFrame,
    stop_words: DataFrame,
    first_recent_year: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Predict recent questions' scores from titles and tags, returning ``(id, score, predicted)``.

    The model is fitted on log-transformed scores so that a few outliers do not dominate it.
    """
    is_recent = col("year") >= first_recent_year
    # Hashing the tags first caps each question's tag array at the model size. Words never contain
    # spaces, so the prefix prevents tag tokens from colliding with words.
    tag_token = concat(
        lit("tag "), pmod(xxhash64("tag"), lit(MAX_WEIGHTS)).cast("string")
    )
    hashed_tags = drop_null_tags(tags).withColumn("tag", tag_token)
    features = with_words(
        with_tags(questions, hashed_tags), stop_words, keep_empty=False
    )
    tokens = concat("words", "tags").alias("words")
    features = stage(features.select("id", "year", "score", tokens))

    log_score = signum("score") * least(log1p(F.abs("score")), lit(MAX_LOG_SCORE))
    training = filter_valid_scores(features.filter(~is_recent)).withColumn(
        "label", log_score
    )
    predictions = with_estimate(
        training, features.filter(is_recent), "estimate", is_stored=True
    )
    predicted_score = signum("estimate") * expm1(
        least(F.abs("estimate"), lit(MAX_LOG_SCORE))
    )
    return predictions.select("id", "score", predicted_score.alias("predicted"))


def suggest_tags(
    questions: DataFrame,
    tags: DataFrame,
    stop_words: DataFrame,
    first_recent_year: int = FIRST_RECENT_YEAR,
    k: int = 3,
) -> DataFrame:
    """Suggest ``k`` tags per recent, undated or untagged question as ``(id, rank, tag, confidence)``.

    The confidence of a word-to-tag rule is the smoothed share of the word's training questions that
    have the tag, and each tag takes its maximum confidence over the title's words. A title's top
    ``k`` tags are always among its words' top ``k``, so keeping ``k`` rules per word is exact. The
    most frequent tags are also candidates, scored by their priors, covering titles of unseen words.
    """
    tagged_ids = drop_null_tags(tags).groupBy("id").agg(lit(True).alias("tagged"))
    is_training = coalesce(
        col("tagged") & (col("year") < first_recent_year), lit(False)
    )
    titles = stage(
        with_words(questions, stop_words, keep_empty=False)
        .join(tagged_ids, "id", "left")
        .select(
            "id", array_distinct("words").alias("words"), is_training.alias("trains")
        )
    )
    rules = prepare_lookup_table(_tag_rules(titles.filter("trains"), tags, k))
    title_words = titles.filter(~col("trains")).select(
        "id", explode(array_append("words", "")).alias("word")
    )
    grouped_matches = title_words.join(rules, "word").groupBy("id", "tag")
    candidates = grouped_matches.agg(F.max("confidence").alias("confidence"))
    return top_k_per_group(candidates, "id", [desc("confidence"), "tag"], k)


def _tag_rules(training: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``(word, tag, confidence)`` rules per word; ``""`` matches any title."""
    pair_counts = tag_word_counts(join_distinct_tags(training, tags)).fillna(
        "", ["word"]
    )
    top_pairs = top_k_per_group(pair_counts, "word", [desc("n"), "tag"], k)
    words = training.select(explode(array_append("words", "")).alias("word"))
    rules = top_pairs.join(words.groupBy("word").count(), "word")
    return rules.select(
        "word",
        "tag",
        (col("n") / (col("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )
