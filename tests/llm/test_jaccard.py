"""Tests for the Jaccard similarity join, checked against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumscope.llm import queries, shingles
from forumscope.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_document_rows,
    make_random_text,
    query_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def families():
    """Build edge cases, near-duplicates, a similarity chain across size bands and a long pair."""
    base_text = make_random_text(0, 120)
    long_text = make_random_text(1, 20_000)
    near_duplicates = [
        apply_random_edits(base_text, seed % 5, seed) for seed in range(60)
    ]
    chain = [make_random_text(2, length) for length in range(1, 140, 3)]
    unrelated = [
        f"{make_random_text(3, 40)} {make_random_text(seed, 15)}"
        for seed in range(10, 30)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "ONE",
        *near_duplicates,
        *chain,
        *unrelated,
        long_text,
        apply_random_edits(long_text, 200, 0),
    ]


def find_similar_pairs(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = split_words(lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    pairs = {}
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and (similarity := Fraction(overlap, len(left) + len(right) - overlap))
            >= threshold
        ):
            pairs[a, b] = similarity
    return shingle_sets, pairs


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(3, "0.9", 4), (5, "0.8", 1024)]
)
def test_edges_and_components_match_brute_force(spark, width, threshold, tile_rows):
    texts = families()
    shingle_sets, pairs = find_similar_pairs(texts, width, Fraction(threshold))
    join = JaccardJoin(
        documents(spark, make_document_rows(texts)), width, float(threshold), tile_rows
    )

    component_ids = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    assert collect_sorted_rows(
        join.components().select("doc.doc_id", "n_shingles", "component_id")
    ) == [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(component_ids)
    ]

    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(join.membership()) == list(enumerate(class_ids))
    expected_edges = [
        (a, b, float(similarity))
        for (a, b), similarity in pairs.items()
        if {a, b} <= set(class_ids)
    ]
    assert_same_rows(collect_sorted_rows(join.links()), expected_edges)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, as_if_huge
):
    text = make_random_text(0, 100)
    other_text = make_random_text(1, 100)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (7, apply_random_edits(text, 1, 1), "b"),
        (None, text, "c"),
    ]
    rows += [
        (5, other_text, None),
        (None, make_random_text(2, 9), "d"),
        (8, None, "e"),
        (8, None, "e"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "source")),
        [rows[0], *rows[4:]],
    )


def test_query_matches_reference_sql(spark, sample_forum):
    expected = query_documents(sample_forum, queries.JACCARD_JOIN_SQL)
    assert_same_rows(
        collect_sorted_rows(queries.jaccard_join(spark, sample_forum)), expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 700), st.integers(0, 80), st.integers(0, 80), st.integers(0, 99))
def test_filters_keep_pairs_exactly_at_threshold(overlap, only_left, only_right, seed):
    union_size = only_left + overlap + only_right
    hashes = np.random.default_rng(seed).integers(
        2**64, size=union_size, dtype=np.uint64
    )
    pair = np.sort(hashes[: only_left + overlap]), np.sort(hashes[only_left:])
    threshold = Fraction(overlap, union_size)
    left_keys, right_keys = (
        set(shingles.band_keys(shingle_set, threshold)) for shingle_set in pair
    )
    assert left_keys & right_keys
    bitmaps = shingles.bitmap_matrix(
        [shingles.bitmap(shingle_set) for shingle_set in pair]
    )
    sizes = np.array([len(shingle_set) for shingle_set in pair])
    [(_, candidates)] = shingles.find_tile_candidates(bitmaps, sizes, None, threshold)
    assert list(candidates) == [0]
    assert (
        shingles.intersection_size(*(shingle_set.tobytes() for shingle_set in pair))
        == overlap
    )


def test_filters_prune_unrelated_texts():
    pair = [
        shingles.shingle_set(make_random_text(seed, 300).encode(), 3) for seed in (0, 1)
    ]
    threshold = Fraction(9, 10)
    assert not set.intersection(
        *(set(shingles.band_keys(shingle_set, threshold)) for shingle_set in pair)
    )
    bitmaps = shingles.bitmap_matrix(
        [shingles.bitmap(shingle_set) for shingle_set in pair]
    )
    [(_, candidates)] = shingles.find_tile_candidates(
        bitmaps, np.array([298, 298]), None, threshold
    )
    assert not len(candidates)
