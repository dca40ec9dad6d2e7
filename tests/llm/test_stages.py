"""Tests that a run resumes at the failed stage and rejects checkpoints from a different input."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from forumscope.llm.stages import run_stages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    write_tables,
)
from tests.support import collect_sorted_rows


def with_text(spark, docs, data):
    return docs.filter("text != ''")


def short(spark, docs, data):
    return docs.filter("length(text) < 4")


def failing(spark, docs, data):
    return docs.filter(assert_true(col("text") != "one", "stopped").isNull())


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS))


def test_rerun_resumes_from_failed_stage(spark, data):
    first_stage = Mock(wraps=with_text)
    output_dir = f"{data}/out [1]"
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark, [("first", first_stage), ("second", failing)], data, output_dir
        )
    results = run_stages(
        spark, [("first", first_stage), ("second", short)], data, output_dir
    )
    assert first_stage.call_count == 1
    assert [(result.name, result.rows) for result in results] == [
        ("first", 5),
        ("second", 2),
    ]
    assert results[-1].docs.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    assert collect_sorted_rows(results[-1].docs.select("text")) == [("\n\n",), ("one",)]


def test_rejects_checkpoints_from_different_input(spark, data, tmp_path):
    stages = [("first", with_text), ("second", short)]
    output_dir = f"{data}/out"
    run_stages(spark, stages, data, output_dir)
    with pytest.raises(ValueError, match="holds second of first-"):
        run_stages(spark, stages[1:], data, output_dir)
    write_tables(tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS * 9))
    with pytest.raises(ValueError, match="holds first of"):
        run_stages(spark, stages, data, output_dir)
