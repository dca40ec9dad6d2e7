"""Tests for benchmark decontamination, checked against a brute-force search."""

import hashlib
import re

import pytest
from pyspark.errors import AnalysisException

from forumscope.llm import queries
from forumscope.llm.decontamination import decontaminate, find_contamination
from forumscope.llm.examples import literal_table
from forumscope.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_document_rows,
    make_random_text,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_TEXT = make_random_text(1, 25)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_decontaminate(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = extract_terms(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text, _ in docs:
        words = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def test_decontamination_matches_brute_force(spark, tmp_path, either_plan):
    items = [
        (9, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (2, "ÉTÉ"),
        (3, "x " * 12),
        (None, "no id here"),
    ]
    items += [(4, None), (5, "?!"), (6, make_random_text(2, 40, 2)), (7, "one")]
    words = BENCHMARK_TEXT.split()
    docs = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            f"{make_random_text(3, 20_000)} {BENCHMARK_TEXT} {make_random_text(4, 5)} {BENCHMARK_TEXT}",
            ",\n".join(words[3:14]).upper(),
            " ".join(words[:9]),
            "x " * 3000,
            "No id here.",
            *(make_random_text(seed, 200, 2) for seed in range(5, 12)),
        ]
    )
    docs += [docs[8], (8, " ".join(words[9:]), None), (None, BENCHMARK_TEXT, None)]
    result_df = queries.decontamination(
        spark, write_tables(tmp_path, documents=docs, benchmark=items)
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("n_near_items")),
        brute_force_decontaminate(docs, items),
    )


def test_merges_spans_and_reports_edited_quotes_as_near_matches(spark):
    words = BENCHMARK_TEXT.split()
    edited_text = " ".join([*words[:6], "inserted", *words[6:12]])
    docs_df = documents(
        spark,
        make_document_rows(
            [f"a b {BENCHMARK_TEXT} c {' '.join(words[:10])}", edited_text]
        ),
    )
    benchmark_df = literal_table(
        spark, [("quiz", BENCHMARK_TEXT)], "item_id string, text string"
    )
    report_df = find_contamination(docs_df, benchmark_df)
    assert collect_sorted_rows(
        report_df.select("doc.doc_id", "spans", "item_ids", "near_item_ids")
    ) == [
        (0, [(2, 26), (28, 37)], ["quiz"], []),
        (1, [], [], ["quiz"]),
    ]
    assert (
        decontaminate(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_full_index_matches_phrases_within_slop(spark):
    texts = [
        f"{'pad ' * offset}rare {'pad ' * gap}end"
        for offset in range(40)
        for gap in (0, 2, 3)
    ]
    index = PhraseIndex.build(documents(spark, make_document_rows(texts)))
    phrases_df = literal_table(
        spark, [(7, ["rare", "end"])], "phrase_id int, terms array<string>"
    )
    matches_df = index.search(phrases_df, slop=2).select(
        "doc.doc_id", "first", "last", "exact"
    )
    expected = [(3 * offset, offset, offset + 1, True) for offset in range(40)]
    expected += [(3 * offset + 1, offset, offset + 3, False) for offset in range(40)]
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_saved_index_is_usable_in_new_session_without_source_text(spark, tmp_path):
    path = str(tmp_path / "index")
    rows = make_document_rows([f"a b {BENCHMARK_TEXT}", "clean text", None])
    docs_df = documents(spark, [*rows, rows[0]])
    PhraseIndex.write(docs_df, path)
    with pytest.raises(AnalysisException, match="already exists"):
        PhraseIndex.write(docs_df, path)

    new_session = spark.newSession()
    benchmark_df = literal_table(
        new_session, [("quiz", BENCHMARK_TEXT)], "item_id string, text string"
    )
    report_df = find_contamination(PhraseIndex.read(new_session, path), benchmark_df)
    contaminated_row = (0, 27, [(2, 26)], ["quiz"])
    assert_same_rows(
        collect_sorted_rows(
            report_df.select("doc.doc_id", "n_words", "spans", "item_ids")
        ),
        [contaminated_row, contaminated_row, (1, 2, [], []), (2, 0, [], [])],
    )


def test_empty_index_round_trips(spark, tmp_path):
    assert (
        PhraseIndex.write(documents(spark, []), str(tmp_path / "index"))
        .lengths()
        .isEmpty()
    )


def test_empty_benchmark_has_no_matches(spark, tmp_path):
    docs = make_document_rows([BENCHMARK_TEXT, None])
    result_df = queries.decontamination(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("n_near_items")),
        brute_force_decontaminate(docs, []),
    )
