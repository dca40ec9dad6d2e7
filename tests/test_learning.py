"""Tests for topics and predictions: synthetic topic recovery, holdout accuracy and data leakage."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, posexplode, when

from forumscope.operators import linear_models
from forumscope.operators.topic_model import learn_topics
from forumscope.plans import predictions, topics
from forumscope.plans.outlook import tag_forecast
from forumscope.queries import learning, outlook
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    group_ranked_rows,
    collect_sorted_rows,
    settings,
    query_duckdb,
)

RECENT_QUESTIONS_SQL = f"""{FORUM_CTES}
SELECT id, try_strptime(closed_date[:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL, score
FROM typed WHERE year >= 2016 ORDER BY id"""

# This reference ranks all word-tag rules; the query under test keeps only the top three per word.
ALL_RULES_SQL = f"""{FORUM_CTES},
training AS (SELECT id, tag FROM tagged WHERE year < 2016),
evidence AS (SELECT id, word FROM real_words UNION SELECT id, '' FROM typed),
seen AS (
    SELECT word, count(*) AS total FROM evidence
    WHERE id IN (SELECT id FROM training) GROUP BY word),
rules AS (
    SELECT word, tag, count(*) / (total + {predictions.CONFIDENCE_SMOOTHING}) AS confidence
    FROM evidence JOIN training USING (id) JOIN seen USING (word) GROUP BY word, tag, total)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY max(confidence) DESC, tag) AS rank,
       tag, max(confidence)
FROM evidence JOIN rules USING (word) WHERE id NOT IN (SELECT id FROM training)
GROUP BY id, tag QUALIFY rank <= 3"""


def test_topics_group_cooccurring_words(spark, sample_forum):
    top_words = group_ranked_rows(
        collect_sorted_rows(learning.title_topics(spark, sample_forum))
    )
    assert {topic: len(words) for topic, words in top_words.items()} == dict.fromkeys(
        range(20), 10
    )
    assert all(
        words[-1][1] > 0 and sum(dict(words).values()) <= 1
        for words in top_words.values()
    )
    vocab = {word for words in top_words.values() for word, _ in words}
    assert len(vocab) >= 100

    sql = f"{FORUM_CTES} SELECT list(word) FROM real_words GROUP BY id HAVING count(*) <= 20"
    titles = [set(words) for (words,) in query_duckdb(sample_forum, sql)]
    postings = {
        word: {i for i, title in enumerate(titles) if word in title} for word in vocab
    }
    pairs = [
        pair
        for words in top_words.values()
        for pair in itertools.combinations(dict(words), 2)
    ]
    cooccurrences = sum(len(postings[a] & postings[b]) for a, b in pairs)
    expected_by_chance = sum(
        len(postings[a]) * len(postings[b]) for a, b in pairs
    ) / len(titles)
    assert cooccurrences > 1.6 * expected_by_chance


def test_topic_trend_recovers_known_shares(spark):
    rng = random.Random(6)
    specs = [
        (2010, "a", 300),
        (2010, "b", 100),
        (2011, "a", 100),
        (2011, "b", 300),
        (None, "a", 9),
    ]
    rows = [
        (year, " ".join(f"{topic}{rng.randrange(6)}" for _ in range(5)))
        for year, topic, count in specs
        for _ in range(count)
    ]
    rows += [(2010, None), (2011, "unheard-of"), (2012, "")]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    questions = spark.createDataFrame(
        rows_with_ids, "id bigint, year int, title string"
    )
    stop_words = spark.createDataFrame([], "word string")
    model = topics.learn_title_topics(questions, stop_words, topics=2)
    trend_rows = topics.topic_trend(questions, stop_words, model).collect()
    trend = {(row.label[0], row.year): row for row in trend_rows}
    expected = {
        ("a", 2010): 0.75,
        ("b", 2010): 0.25,
        ("a", 2011): 0.25,
        ("b", 2011): 0.75,
    }
    assert {key: row.share for key, row in trend.items()} == pytest.approx(
        expected, abs=0.01
    )
    assert trend["b", 2010].growth is None
    assert trend["b", 2011].growth == pytest.approx(3, abs=0.1)
    assert sum(row.questions for row in trend.values()) == pytest.approx(800)


def make_topic_titles(spark, num_titles):
    """Generate five-word, single-topic titles: 2% from topic c, the rest from ten other topics."""
    topic_expr = "if(id % 50 = 0, 'c', 's' || pmod(xxhash64(id), 10))"
    words_expr = f"transform(sequence(1, 5), place -> {topic_expr} || pmod(xxhash64(id, place), 6))"
    return spark.range(num_titles).selectExpr("id", f"{words_expr} AS words")


def test_rare_topic_is_recovered_from_large_corpus(spark):
    model = learn_topics(make_topic_titles(spark, 40_000), topics=20)
    top_words = group_ranked_rows(
        collect_sorted_rows(topics.topic_words(model, 6))
    ).values()
    assert [f"c{i}" for i in range(6)] in [sorted(dict(words)) for words in top_words]


def test_topic_model_matches_with_and_without_broadcast(spark):
    def fit_and_collect():
        titles = make_topic_titles(spark, 300)
        model = learn_topics(titles, topics=3, tolerance=0.6)
        shares = model.mixtures(titles).select("id", posexplode("mixture"))
        return collect_sorted_rows(model.word_weights()), collect_sorted_rows(shares)

    with settings(spark, LARGE_INPUT_SETTINGS):
        join_results = fit_and_collect()
    for rows, expected in zip(join_results, fit_and_collect(), strict=True):
        assert_same_rows(rows, expected)


def test_topic_shares_sum_to_one_for_edge_case_titles(spark, awkward_forum):
    by_year = learning.topic_trend(spark, awkward_forum).groupBy("year")
    totals = collect_sorted_rows(by_year.agg(F.count("*"), F.sum("share")).drop("year"))
    assert totals == [(20, pytest.approx(1))] * 8


def test_suggested_tags_beat_most_frequent_baseline(spark, sample_forum):
    rows = collect_sorted_rows(learning.suggest_tags(spark, sample_forum))
    assert_same_rows(rows, query_duckdb(sample_forum, ALL_RULES_SQL))
    actual = set(query_duckdb(sample_forum, "SELECT id, tag FROM question_tags"))
    sql = f"{FORUM_CTES} SELECT tag FROM tagged WHERE year < 2016 GROUP BY 1 ORDER BY -count(*)"
    baseline_tags = [tag for (tag,) in query_duckdb(sample_forum, sql)]
    hits = sum((id_, tag) in actual for id_, _, tag, _ in rows)
    assert hits > 2.5 * sum(
        (id_, baseline_tags[rank - 1]) in actual for id_, rank, _, _ in rows
    )


@pytest.mark.usefixtures("either_plan")
def test_pruning_to_three_rules_per_word_preserves_suggestions(spark, awkward_forum):
    rows = collect_sorted_rows(learning.suggest_tags(spark, awkward_forum))
    assert_same_rows(rows, query_duckdb(awkward_forum, ALL_RULES_SQL))
    assert {len(tags) for tags in group_ranked_rows(rows).values()} == {3}


def test_closed_questions_get_higher_probabilities(spark, sample_forum):
    rows = collect_sorted_rows(learning.predict_closed(spark, sample_forum))
    assert [row[:2] for row in rows] == [
        row[:2] for row in query_duckdb(sample_forum, RECENT_QUESTIONS_SQL)
    ]
    closed_probs = [prob for _, is_closed, prob in rows if is_closed]
    open_probs = [prob for _, is_closed, prob in rows if not is_closed]
    assert np.mean(np.sign(np.subtract.outer(closed_probs, open_probs)) + 1) / 2 >= 0.68
    assert sum(closed_probs + open_probs) == pytest.approx(len(closed_probs), rel=0.25)


def test_predicted_and_actual_scores_are_rank_correlated(spark, sample_forum):
    rows = collect_sorted_rows(learning.predict_score(spark, sample_forum))
    assert [row[:2] for row in rows] == [
        row[::2] for row in query_duckdb(sample_forum, RECENT_QUESTIONS_SQL)
    ]
    assert pd.DataFrame(rows).dropna().rank().corr().loc[1, 2] >= 0.2


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_forum):
    forum = Forum(spark, awkward_forum)
    is_training = col("year") < 2016
    relabeled_df = forum.questions.withColumns(
        {
            "score": when(is_training, col("score")).otherwise(1000),
            "closed_at": when(is_training, col("closed_at")).otherwise(
                col("created_at")
            ),
        }
    )

    def collect_predictions(questions):
        closed = predictions.predict_closed(questions, forum.stop_words)
        scores = predictions.predict_score(questions, forum.tags, forum.stop_words)
        return [
            row[2] for row in collect_sorted_rows(closed) + collect_sorted_rows(scores)
        ]

    original = collect_predictions(forum.questions)
    assert len(original) == 2 * len(query_duckdb(awkward_forum, RECENT_QUESTIONS_SQL))
    assert all(math.isfinite(value) for value in original)
    assert collect_predictions(relabeled_df) == pytest.approx(original, abs=1e-9)


@pytest.mark.parametrize(("closed", "expected"), [(0, 0.0), (3, 0.3)])
def test_predict_closed_returns_base_rate_for_blank_titles(spark, closed, expected):
    questions = spark.range(11).select(
        "id",
        when(col("id") < 10, 2010).otherwise(2016).alias("year"),
        lit(" ").alias("title"),
        when(col("id") < closed, localtimestamp()).alias("closed_at"),
    )
    scored_df = predictions.predict_closed(
        questions, spark.createDataFrame([], "word string")
    )
    assert collect_sorted_rows(scored_df) == [(10, False, pytest.approx(expected))]


def test_fit_learns_singleton_words_and_raises_on_nonconvergence(spark, monkeypatch):
    df = spark.range(40).selectExpr(
        "array('w' || id) AS words", "double(id % 3 = 0) AS label"
    )
    scored_rows = linear_models.with_probability(
        df, df, "chance", penalty=0.1
    ).collect()
    assert all((row.chance > 0.5) == row.label for row in scored_rows)
    monkeypatch.setattr(linear_models, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        linear_models.with_probability(df, df, "chance", penalty=0.1)


def test_tag_forecast_beats_seasonal_naive_baseline(spark, sample_forum):
    rows = collect_sorted_rows(outlook.tag_forecast(spark, sample_forum))
    sql = f"""{FORUM_CTES}
    SELECT tag, m::INT, count(*) FILTER (year = 2016 AND month = m),
           count(*) FILTER (year = 2015 AND month = m)
    FROM tagged, range(1, 10) months(m) GROUP BY tag, m HAVING min(year) < 2016"""
    assert_same_rows([row[:4] for row in rows], query_duckdb(sample_forum, sql))
    actual, prior_year, forecast = np.array([row[2:] for row in rows]).T
    assert np.sum((forecast - actual) ** 2) <= 0.8 * np.sum((prior_year - actual) ** 2)


def test_future_questions_do_not_leak_into_tag_forecast(spark, awkward_forum):
    forum = Forum(spark, awkward_forum)
    forecasts = [
        collect_sorted_rows(tag_forecast(questions, forum.tags).drop("actual"))
        for questions in (forum.questions, forum.questions.where("year < 2016"))
    ]
    assert_same_rows(*forecasts)
