"""Tests that streaming jobs match batch results despite late data, restarts and batch replays."""

import os
import shutil
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from forumscope.plans.normalize import type_questions
from forumscope.queries.catalog import all_queries
from forumscope.sources.forum import Forum
from forumscope.sources.snapshots import SnapshotTable
from forumscope.streaming import counts, leaders
from forumscope.streaming.deduplicate import deduplicate_stream
from forumscope.streaming.leaders import start_top_questions, start_top_tags
from forumscope.streaming.sinks import STATE_STORE_SETTING, StreamingSink
from tests.forums import add_table_file, make_skewed_tables, make_feed_row, write_forum
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

STREAMED_TABLES = {
    "stream_load_questions": ["question_lines"],
    "stream_hour_activity": ["question_feed"],
    "stream_term_trend": ["questions"],
    "stream_top_questions": ["question_feed"],
    "stream_top_tags": ["question_tags"],
    "stream_tag_months": ["questions", "question_tags"],
}


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's commit to simulate a crash between the sink write and checkpoint commit."""
    commits_dir = output_dir / "progress" / "commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_and_batch_replays_are_idempotent(spark, tmp_path, monkeypatch, name):
    for module in (counts, leaders):
        monkeypatch.setattr(module, "LOG_FOLDERS", 2)
    tables = make_skewed_tables()
    query = all_queries()[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    stream_inputs = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    write_forum(data_dir, tables)
    for batch_id in range(3):
        for table, rows in stream_inputs.items():
            backdated = time.time() - batch_id * timedelta(days=100).total_seconds()
            os.utime(
                add_table_file(data_dir, table, rows[batch_id::3]),
                (backdated, backdated),
            )
        result = query.run(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, batch_id)
    assert_matches_sql(result, str(data_dir), query.sql)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_stream_tag_months_uses_skew_join_for_hot_key(spark, tmp_path, monkeypatch):
    questions = [
        (id_, "1", "2015-03-01T00:00:00Z", None, "0", "") for id_ in range(30_000)
    ]
    tags = [(n if n % 3 else 0, f"{n * 7919:x}" * 6) for n in range(30_000)]
    data_dir = write_forum(tmp_path, {"questions": questions, "question_tags": tags})
    plans = []

    def capture_plan(table, deltas, keys, **metadata):
        assert sum(row.n for row in deltas.collect()) == len(tags)
        plans.append(get_physical_plan(deltas))
        table.write(deltas, **metadata)

    monkeypatch.setattr("forumscope.streaming.sinks.add_to_years", capture_plan)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        all_queries()["stream_tag_months"].run(spark, data_dir)
    assert "skew=true" in plans[0]


def read_stored_rankings(spark, sink, column):
    table = SnapshotTable(spark, sink.path)
    rankings = [
        table.read(version).select("rank", column)
        for version in range(1, table.version + 1)
    ]
    return [[value for _, value in collect_sorted_rows(df)] for df in rankings]


@pytest.mark.parametrize(
    ("runners_up", "log_folders", "logged"), [(1, 256, 14), (1000, 256, 14), (1, 2, 6)]
)
def test_top_questions_promotes_runners_up_when_scores_drop(
    spark, tmp_path, monkeypatch, runners_up, log_folders, logged
):
    monkeypatch.setattr(leaders, "LOG_FOLDERS", log_folders)
    batches = [
        [make_feed_row(id_, str(10 - id_), second=1) for id_ in range(1, 7)],
        [make_feed_row(1, "-1", second=3), make_feed_row(2, "NA", second=3)],
        [make_feed_row(1, "99", second=2)],
        [make_feed_row(6, "7", second=4)],
        [make_feed_row(id_, "NA", second=5) for id_ in range(3, 7)],
    ]
    sink = StreamingSink(spark, str(tmp_path / "output"), interval="0 seconds")
    add_table_file(tmp_path, "question_feed", [])
    feed = type_questions(Forum(spark, str(tmp_path)).stream("question_feed"))
    query = start_top_questions(feed, sink, k=2, runners_up=runners_up)
    try:
        query.processAllAvailable()
        for rows in batches:
            add_table_file(tmp_path, "question_feed", rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_rankings(spark, sink, "id") == [
        [],
        [1, 2],
        [3, 4],
        [3, 4],
        [3, 6],
        [1],
    ]
    assert SnapshotTable(spark, f"{sink.folder}/versions").read().count() == logged


def test_top_tags_ranks_by_cumulative_count_across_batches(spark, tmp_path):
    sink = StreamingSink(spark, str(tmp_path / "output"))
    for rows in (
        [(1, "a"), (2, "a"), (1, "b")],
        [(1, "b"), (2, "b")],
        [(3, "b"), (1, "a")],
    ):
        add_table_file(tmp_path, "question_tags", rows)
        tags = Forum(spark, str(tmp_path)).stream("question_tags", files_per_batch=1)
        start_top_tags(tags, sink, k=1).awaitTermination()
    assert read_stored_rankings(spark, sink, "tag") == [["a"], ["a"], ["b"]]
    assert collect_sorted_rows(sink.read()) == [(1, "b", 3)]


def test_deduplicate_stream_clusters_similar_rows_before_shuffle(spark, monkeypatch):
    rows = [(2, "sql"), (2, "java"), (1, "android"), (1, "sql"), (1, "php"), (2, "sql")]
    tags = spark.createDataFrame(rows, "id bigint, tag string").coalesce(1)
    monkeypatch.setattr(type(tags), "dropDuplicates", lambda df: df)
    expected = [(1, "php"), (1, "sql"), (2, "sql"), (2, "java"), (1, "android")]
    assert deduplicate_stream(tags).collect() == expected


@pytest.mark.parametrize("large_types", [False, True])
def test_deduplicate_stream_handles_nulls_and_edge_case_strings(spark, large_types):
    rows = [
        (None, None),
        (None, "a"),
        (1, None),
        (1, ""),
        (1, "a"),
        (1, "a "),
        (1, "é"),
    ]
    tags = spark.createDataFrame(rows * 3, "id bigint, tag string").coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}):
        assert collect_sorted_rows(deduplicate_stream(tags)) == rows
        assert collect_sorted_rows(deduplicate_stream(tags.filter("tag IS NULL"))) == [
            (None, None),
            (1, None),
        ]
        assert collect_sorted_rows(deduplicate_stream(tags.select("id"))) == [
            (None,),
            (1,),
        ]
        assert collect_sorted_rows(deduplicate_stream(tags.filter("id = 2"))) == []


def test_missing_checkpoint_raises_instead_of_double_counting(
    spark, awkward_forum, tmp_path
):
    query = all_queries()["stream_hour_activity"]
    query.run(spark, awkward_forum, str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first" / "table", tmp_path / "second" / "table")
    with pytest.raises(StreamingQueryException, match="record of progress"):
        query.run(spark, awkward_forum, str(tmp_path / "second"))
