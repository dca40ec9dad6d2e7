"""Tests for batch job output, idempotency and recovery from interruptions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, date_part, floor, lit, localtimestamp, when

from forumscope.jobs.load_csv import load_questions, load_tags
from forumscope.jobs.merge_feed import QuestionStore
from forumscope.jobs.publish import republish_year
from forumscope.jobs.word_counts import WordCountStore
from forumscope.plans.normalize import type_questions
from forumscope.queries import tables
from forumscope.sources.forum import Forum
from forumscope.sources.snapshots import SnapshotTable
from tests.forums import QUESTION_HEADER
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def forum(spark, awkward_forum):
    return Forum(spark, awkward_forum)


def split_feed(forum):
    """Split the feed into three batches, with the oldest last to simulate late data."""
    feed = forum.table("question_feed")
    export_micros = date_part(lit("seconds"), "exported_at") * 1_000_000
    return [feed.filter(floor(export_micros / 70) == bucket) for bucket in (1, 2, 0)]


def stop(*_, **__):
    raise InterruptedError


def test_every_line_is_accepted_skipped_or_quarantined(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    rejected = {
        "2,5,2015-02-30T01:00:00Z,NA,1,no such day": "bad_date",
        "3,5,2015-02-03T01:00:00Z,NA,many,no score": "bad_score",
        "the rest of a wrapped title": "bad_date_and_score",
    }
    valid_line = "1,NA,2015-02-03T04:00:00+09:00,NA, +2 ,fine"
    csv_path = tmp_path / "questions.csv"
    csv_path.write_text(
        "\n".join([QUESTION_HEADER, valid_line, "", *rejected, valid_line])
    )
    for _ in range(2):
        accepted, quarantined = load_questions(
            spark, str(csv_path), str(tmp_path / "table")
        )
        expected_row = (
            "1",
            "NA",
            2.0,
            "fine",
            2015,
            2,
            4,
            datetime(2015, 2, 3, 4),
            None,
        )
        assert collect_sorted_rows(accepted.drop("file_path")) == [expected_row] * 2
        assert collect_sorted_rows(quarantined.drop("file_path")) == sorted(
            rejected.items()
        )


def test_publish_quarantines_invalid_rows_and_is_idempotent(
    spark, forum, awkward_forum, tmp_path
):
    for _ in range(2):
        published = tables.publish_tagged_questions(spark, awkward_forum, str(tmp_path))
    assert_matches_sql(published, awkward_forum, tables.PUBLISH_TAGGED_QUESTIONS_SQL)
    quarantined = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    ids = published.select("id").union(quarantined.select("id"))
    assert collect_sorted_rows(ids) == collect_sorted_rows(forum.questions.select("id"))
    assert (2004, "1e3", "bad_score") in collect_sorted_rows(
        quarantined.select("id", "score", "reason")
    )


def test_republish_year_overwrites_only_its_partition(
    spark, forum, awkward_forum, tmp_path
):
    before = tables.publish_tagged_questions(spark, awkward_forum, str(tmp_path))
    updated_df = forum.table("questions").withColumn("title", lit("new"))
    after = republish_year(updated_df, forum.tags, str(tmp_path), 2015)
    expected_title = when(col("year") == 2015, "new").otherwise(col("title"))
    assert collect_sorted_rows(after) == collect_sorted_rows(
        before.withColumn("title", expected_title)
    )
    assert all(
        "year=2015" in path
        for path in set(after.inputFiles()) ^ set(before.inputFiles())
    )


def test_feed_merge_is_order_independent_and_idempotent(
    spark, forum, awkward_forum, tmp_path
):
    store = QuestionStore(spark, str(tmp_path))
    store.start(forum.table("questions"))
    for batch in split_feed(forum):
        store.upsert(batch)
    assert_matches_sql(store.read(), awkward_forum, tables.MERGE_QUESTION_FEED_SQL)
    files = store.read().inputFiles()
    assert (
        tables.merge_question_feed(spark, awkward_forum, str(tmp_path)).inputFiles()
        == files
    )


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    store = QuestionStore(spark, str(tmp_path))
    store.start(spark.range(100_000).withColumn("title", lit("old")))
    base_files = set(store.read().inputFiles())
    feed = spark.range(0, 100_000, 200).withColumn("title", lit("new"))
    store.upsert(feed.withColumn("exported_at", localtimestamp()))
    files = set(store.read().inputFiles())
    assert base_files < files
    assert spark.read.parquet(*files - base_files).count() == 500
    counts = store.read().groupBy("status", "title").count()
    assert collect_sorted_rows(counts) == [
        ("kept", "old", 99_500),
        ("updated", "new", 500),
    ]


def test_compaction_between_late_batches_preserves_results(
    spark, forum, awkward_forum, tmp_path
):
    question_store = QuestionStore(spark, f"{tmp_path}/questions")
    count_store = WordCountStore(
        forum.questions, forum.stop_words, f"{tmp_path}/counts"
    )
    question_store.start(forum.table("questions"))
    count_store.start()
    for batch in split_feed(forum):
        question_store.upsert(batch)
        count_store.refresh(type_questions(batch))
        question_store.compact()
        count_store.compact()
    assert_matches_sql(
        question_store.read(), awkward_forum, tables.MERGE_QUESTION_FEED_SQL
    )
    assert_matches_sql(
        count_store.read(), awkward_forum, tables.REFRESH_WORD_COUNTS_SQL
    )
    assert all("layer=base" in path for path in question_store.read().inputFiles())


def test_load_tags_maps_columns_by_file_header(spark, tmp_path):
    export_dir = tmp_path / "tag exports"
    export_dir.mkdir()
    (export_dir / "a [1].csv").write_text("Tag,Id\njava,1\n", encoding="utf-8-sig")
    (export_dir / "b.csv").write_text("\nID,Note,TAG\n2,x,sql\n")
    loaded = load_tags(spark, str(export_dir), f"{tmp_path}/table")
    assert collect_sorted_rows(loaded) == [("1", "java"), ("2", "sql")]
    (export_dir / "c.csv").write_text("Id,Name\n3,vim\n")
    with pytest.raises(ValueError, match="c.csv has no column Tag"):
        load_tags(spark, str(export_dir), f"{tmp_path}/table")


def test_interrupted_merge_leaves_table_intact(
    spark, forum, awkward_forum, tmp_path, monkeypatch
):
    store = QuestionStore(spark, str(tmp_path))
    store.start(forum.table("questions"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("forumscope.sources.files.Folder.create_text", stop)
        store.upsert(forum.table("question_feed"))
    assert collect_sorted_rows(
        store.read().drop("exported_at", "status")
    ) == collect_sorted_rows(forum.table("questions"))
    merged = tables.merge_question_feed(spark, awkward_forum, str(tmp_path))
    assert_matches_sql(merged, awkward_forum, tables.MERGE_QUESTION_FEED_SQL)


def test_word_counts_handle_late_batches_and_interruptions(
    spark, forum, awkward_forum, tmp_path, monkeypatch
):
    store = WordCountStore(forum.questions, forum.stop_words, str(tmp_path))
    store.start()
    for batch in map(type_questions, split_feed(forum)):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr("forumscope.jobs.word_counts.add_to_years", stop)
            store.refresh(batch)
        store.refresh(batch)
    assert_matches_sql(store.read(), awkward_forum, tables.REFRESH_WORD_COUNTS_SQL)
    files = store.read().inputFiles()
    assert (
        tables.refresh_word_counts(spark, awkward_forum, str(tmp_path)).inputFiles()
        == files
    )
