"""Tests for full-corpus and incremental line deduplication."""

import hashlib
from collections import Counter

import pytest

from forumscope.llm import queries
from forumscope.llm.line_dedup import find_common_lines, find_common_lines_incremental
from forumscope.llm.line_runs import LineRuns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_document_rows,
    query_documents,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def brute_force_deduplicate_lines(docs):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    distinct_docs = {(doc_id, text or "") for doc_id, text, _ in docs}
    doc_freqs = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(normalize, text.split("\n")))
    )
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freqs[normalize(line)] < 10
        ]
        digest = hashlib.sha256("\n".join(retained_lines).encode()).hexdigest()
        yield doc_id, len(lines), len(lines) - len(retained_lines), digest


def test_removes_lines_shared_by_at_least_ten_documents(spark, tmp_path, either_plan):
    suffixes = [f"{'nine' if n else 'TEN'}\n{'éÉ'[n % 2]}" for n in range(10)]
    texts = [
        f"{' ' * n}Ten\v\r\n\nown {n}\n{suffix}" for n, suffix in enumerate(suffixes)
    ]
    texts += [*EDGE_CASE_TEXTS, "again\n" * 30, *["only this"] * 10]
    texts.append("\n".join(f"line {n}\nonly this" for n in range(15_000)))
    docs = make_document_rows(texts)
    docs += [docs[1], (1, "ten\nother", None), (None, "only this\nmore", None)]
    result_df = queries.line_dedup(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_deduplicate_lines(docs)
    )


def test_query_matches_reference_sql(spark, sample_forum):
    expected = query_documents(sample_forum, queries.LINE_DEDUP_SQL)
    assert_same_rows(
        collect_sorted_rows(queries.line_dedup(spark, sample_forum)), expected
    )


def test_deduplication_preserves_other_columns(spark):
    docs_df = documents(spark, make_document_rows(["a\nb", "A\nc", None]))
    cleaned_df = find_common_lines(docs_df, min_documents=2, batches=1).documents()
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (0, "b"),
        (1, "c"),
        (2, None),
    ]


def test_incremental_dedup_removes_seen_lines_across_compactions_and_replays(
    spark, tmp_path
):
    path = str(tmp_path / "it's a store")

    def process_batch(batch_id):
        run_store = LineRuns(spark, path, fan_in=2, buckets=3)
        docs_df = documents(
            spark, [(batch_id, "\n".join(map(str, range(batch_id + 1))), None)]
        )
        return (
            find_common_lines_incremental(docs_df, run_store, batch_id)
            .report()
            .first()
            .text
        )

    assert [process_batch(batch_id) for batch_id in (0, 1, 2, 3, 3, 4)] == [
        "0",
        "1",
        "2",
        "3",
        "3",
        "4",
    ]
    (tmp_path / "it's a store" / "run-0-5-5-stopped").mkdir()
    run_store = LineRuns(spark, path)
    assert [run[:3] for run in run_store.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert spark.read.parquet(f"{path}/{run_store.runs()[-1].name}").count() == 1
    assert "Exchange" not in get_physical_plan(run_store.common())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="Batch 5"):
        process_batch(6)
    with pytest.raises(ValueError, match="min_documents=1"):
        LineRuns(spark, path, min_documents=2)
