"""Tests that each pipeline stage removes the expected rows and preserves clean documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forumscope.llm import queries
from forumscope.llm.corpus import read_table
from forumscope.sources.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    make_random_text,
    write_tables,
)
from tests.support import collect_sorted_rows


def test_each_stage_produces_expected_rows(spark, tmp_path):
    benchmark_text = make_random_text(100, 20)
    original_text = make_random_text(101, 200)
    clean_rows = [
        (n, make_random_text(n, 40), ("a", "b", None)[n % 3]) for n in range(12)
    ]
    clean_rows += [
        (12, make_random_text(12, 20_000), "a"),
        (13, original_text, "a"),
        (None, make_random_text(14, 40), "b"),
    ]
    docs = [
        (doc_id, f"{text}\nSent from my phone", source)
        for doc_id, text, source in clean_rows
    ]
    duplicated_doc = (29, make_random_text(102, 30), "b")
    clean_rows.append(duplicated_doc)
    docs.append(duplicated_doc)
    removed_by_stage = {
        "quality_rules": [
            (20 + n, text, str(n))
            for n, text in enumerate(["x " * 50, *EDGE_CASE_TEXTS])
        ],
        "line_dedup": [(30 + n, make_random_text(102, 30), "b") for n in range(10)],
        "jaccard_join": [
            (40, original_text, "b"),
            (41, f"{original_text} and more", "a"),
            docs[0],
        ],
        "decontamination": [(50, f"{make_random_text(103, 50)} {benchmark_text}", "a")],
    }
    docs += [row for rows in removed_by_stage.values() for row in rows]
    folder = write_tables(tmp_path, documents=docs, benchmark=[(0, benchmark_text)])

    current_df = read_table(spark, folder, "documents").withColumn(
        "n_chars", lit(0).cast("long")
    )
    expected_dtypes = current_df.dtypes
    expected_count = len(docs)
    for name, transform in corpus_pipeline.STAGES[:-1]:
        current_df = stage(transform(spark, current_df, folder))
        expected_count -= len(removed_by_stage[name])
        assert (current_df.dtypes, current_df.count()) == (
            expected_dtypes,
            expected_count,
        ), name
    assert set(
        collect_sorted_rows(current_df.select("doc_id", "text", "source"))
    ) == set(clean_rows)
    assert current_df.filter("n_chars != length(text)").isEmpty()

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, current_df, folder)
    assert set(collect_sorted_rows(mixed_df.select("doc_id", "text", "source"))) <= set(
        clean_rows
    )
    assert (
        mixed_df.filter("source = 'b'").count()
        == 2 * current_df.filter("source = 'b'").count()
    )


def test_line_dedup_keeps_one_copy_of_duplicated_document(spark, either_plan):
    body = f"{make_random_text(0, 30)}\n\n{make_random_text(1, 30)}"
    footer = "Sent from my phone"
    unique_rows = [(n, make_random_text(n, 30)) for n in range(20, 29)]
    rows = [*((doc_id, body) for doc_id in (None, 9, *range(3, 13))), *unique_rows]
    docs_df = documents(
        spark, [(doc_id, f"{text}\n{footer}", "web") for doc_id, text in rows]
    )
    deduplicated_df = corpus_pipeline.drop_common_lines(spark, docs_df, "")
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (3, body),
        *unique_rows,
    ]


def test_cli_reports_each_stage_and_reuses_output_on_rerun(spark, tmp_path, capsys):
    docs = make_document_rows(
        [
            "too short",
            make_random_text(0, 40),
            make_random_text(0, 40),
            make_random_text(1, 40),
            make_random_text(2, 40),
        ]
    )
    folder = write_tables(
        tmp_path, documents=docs, benchmark=[(0, make_random_text(2, 12))]
    )
    for _ in range(2):
        corpus_pipeline.main([f"--data={folder}", f"--output={folder}/out"])
    output_lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert output_lines[:5] == output_lines[5:]
    assert [int(row_count) for _, row_count, _ in output_lines[:5]] == [4, 4, 3, 2, 3]
    assert set(
        collect_sorted_rows(spark.read.parquet(output_lines[-1][2]).select("doc_id"))
    ) == {(1,), (3,)}


@pytest.mark.parametrize(
    "query",
    [
        queries.decontamination,
        queries.source_mix,
        queries.jaccard_join,
        queries.quality_classifier,
        queries.licence_scan,
        queries.url_filter,
        queries.quality_rules,
        queries.lm_scoring,
        queries.line_dedup,
        queries.html_extraction,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
