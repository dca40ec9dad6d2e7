"""Tests that source mixing meets its per-source targets and is deterministic."""

import random
from collections import Counter, defaultdict

import pytest

from forumscope.llm import queries
from forumscope.llm.examples import literal_table
from forumscope.llm.mixing import mix_documents, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    split_words,
    write_tables,
)
from tests.support import LARGE_INPUT_SETTINGS, collect_sorted_rows, settings


def corpus():
    rng = random.Random(0)
    sources = (
        ["big"] * 150
        + ["a"] * 60
        + ["Z"] * 3
        + ["é"] * 40
        + ["\U0001f600", "\uffff"] * 20
    )
    texts = [
        (make_random_text(0, rng.choice([3, 3, 20, 90])), source) for source in sources
    ]
    texts += [(text, None) for text in EDGE_CASE_TEXTS] + [
        ("", "blank"),
        (make_random_text(1, 20_000), "big"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return [*rows, rows[0], (1, "same id", "a"), (None, "no id", "a")]


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    budget = 1.5 * sum(source_sizes.values())
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_each_source_is_within_one_document_of_target(spark, tmp_path):
    docs, source_sizes = corpus(), Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    data_dir = write_tables(tmp_path, documents=docs)
    result_df = queries.source_mix(spark, data_dir)
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    assert sum(map(len, rows_by_source.values())) == len(docs)
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": 7}):
        assert collect_sorted_rows(
            queries.source_mix(spark, data_dir)
        ) == collect_sorted_rows(result_df)


def test_mix_replicates_rows_as_planned_and_preserves_columns(spark):
    docs_df = documents(spark, corpus())
    weights = [("big", 2.0), ("a", 1.0), (None, 1.0), ("Z", None), ("é", -1.0)]
    weights = literal_table(spark, weights, "source string, weight double")
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights, max_epochs=3).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_documents(docs_df, weights, max_epochs=3)
    assert mixed_df.columns == [*docs_df.columns, "copy_"]
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
        == +planned_copies
    )
    assert {source for _, source in +planned_copies} == {"big", "a", None}
