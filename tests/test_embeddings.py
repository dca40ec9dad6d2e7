"""Tests for embedding quality and for consistency between search results and stored vectors."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array

from forumscope.limits import CELL_ROWS
from forumscope.plans import embeddings as plans
from forumscope.queries.sql import FORUM_CTES
from forumscope.queries.tag_network import TAG_COOCCURRENCE_SQL
from forumscope.sources.snapshots import SnapshotTable
from tests.support import group_ranked_rows, collect_sorted_rows

VOCABULARY_SQL = (
    f"{FORUM_CTES} SELECT word, count(*) n FROM words GROUP BY word HAVING n >= 5"
)
COMMON_TAGS_SQL = (
    "SELECT tag, count(tag) n FROM question_tags GROUP BY tag HAVING n >= 5"
)
TERM_LISTS_SQL = "SELECT list_name, list(term) FROM tracked_terms GROUP BY list_name"


@pytest.fixture(params=["sample_forum", "awkward_forum"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_validated_vectors(spark, output_dir, table_name, vocabulary):
    """Read a query's stored vectors and validate them against the ``(word, n)`` vocabulary rows."""
    rows = collect_sorted_rows(
        SnapshotTable(spark, f"{output_dir}/{table_name}").read()
    )
    assert [row[:2] for row in rows] == sorted(vocabulary)
    assert all(len(v) == 100 and np.isfinite(v).all() and any(v) for _, _, v in rows)
    return {word: vector for word, _, vector in rows}


def mean_cosine(unit_vectors, pairs):
    return np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for a, b in pairs
            if a in unit_vectors and b in unit_vectors
        ]
    )


def test_similar_words_match_word2vec_find_synonyms(spark):
    rng = random.Random(8)
    sentences = [(rng.choices("abcdefghijklmnop", k=6),) for _ in range(100)]
    model = Word2Vec(inputCol="words").fit(
        spark.createDataFrame(sentences, "words array<string>")
    )
    vectors_df = model.getVectors().withColumn("vector", vector_to_array("vector"))
    neighbours = group_ranked_rows(
        collect_sorted_rows(plans.similar_words(vectors_df, ["a"]))
    )
    assert dict(neighbours["a"]) == pytest.approx(
        dict(model.findSynonymsArray("a", 10)), abs=1e-5
    )


def test_out_of_vocabulary_words_return_no_rows(spark):
    vectors = [("java", 5, [1.0, 0.0]), ("", 5, [1.0, 1.0]), ("sql", 5, [-2.0, 0.0])]
    vectors = spark.createDataFrame(
        vectors, "word string, n bigint, vector array<double>"
    )
    neighbours = collect_sorted_rows(plans.similar_words(vectors, ["JAVA", "cobol"]))
    assert neighbours == [
        ("java", 1, "", pytest.approx(0.5**0.5)),
        ("java", 2, "sql", -1.0),
    ]


@pytest.mark.parametrize("directions", [1, 2, 3])
def test_cluster_count_is_capped_at_distinct_vector_directions(spark, directions):
    rows = [(f"tag{i}", 5, [1.0, float(i % directions)]) for i in range(6)]
    vectors_df = spark.createDataFrame(
        rows, "tag string, n bigint, vector array<double>"
    )
    assignments = collect_sorted_rows(plans.tag_clusters(vectors_df))
    assert len({cluster for _, _, cluster, _ in assignments}) == directions
    assert [distance for *_, distance in assignments] == pytest.approx([0] * 6)
