"""Tests for CSV ingestion, snapshot tables and staging of intermediate results."""

import bz2
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from forumscope.sources.csv_exports import MAX_DISTINCT_HEADERS, TAGS_CSV
from forumscope.sources.forum import Forum
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import SHARED_FOLDER_SETTING, get_shared_folder, stage
from tests.forums import write_forum
from tests.support import collect_sorted_rows, settings


def test_csv_fields_are_read_without_normalization(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    expected = {
        r'1,"say \"hi\", twice"': ("1", 'say "hi", twice'),
        r'2,"\\server\share"': ("2", r"\\server\share"),
        r'3,5" disk\"': ("3", r'5" disk\"'),
        " 4 , padded ": (" 4 ", " padded "),
        "5,null,surplus": ("5", "null"),
        '6,""': ("6", None),
        "#7": ("#7", None),
        ",NA": (None, "NA"),
        "Id,Tag,": ("Id", "Tag"),
    }
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["Id,Tag", "", "  ", *expected, "Id,Tag"])
    )
    (tmp_path / "b.csv").write_text("Id,Tag\n", encoding="utf-8-sig")
    records = TAGS_CSV.read(spark, str(tmp_path)).collect()
    assert [(row.raw_line, (row.id, row.tag)) for row in records] == list(
        expected.items()
    )
    assert all(row.file_path.endswith("a.csv") for row in records)


def test_read_by_header_supports_custom_csv_layouts(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Tag;Id;Body\n"Is ""vim""\nfast";1;text\n')
    records = TAGS_CSV.read_by_header(
        spark, str(tmp_path), sep=";", escape='"', multiLine=True
    )
    assert collect_sorted_rows(records.drop("file_path", "raw_line")) == [
        ("1", 'Is "vim"\nfast')
    ]


def read_tags_by_header(spark, path):
    return collect_sorted_rows(
        TAGS_CSV.read_by_header(spark, str(path)).select("id", "tag")
    )


def test_header_detection_does_not_scan_records(spark, tmp_path):
    # Truncate the synthetic gzip export so that a full scan would fail.
    text = "Tag,Id\n" + "".join(f"java,{id_}\n" for id_ in range(200_000))
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode())[:-100])
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    records = TAGS_CSV.read_by_header(spark, str(tmp_path))
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert records.select("id", "tag").first() == ("0", "java")


def test_header_is_first_non_blank_line(spark, tmp_path):
    # Synthetic files covering leading blank lines, a BOM, missing fields and duplicate records.
    files = {
        "empty.csv": b"",
        "empty.csv.gz": b"",
        "blank.csv": b"\n  \r\n",
        "header only.csv": b"Id,Tag",
        "_hidden.csv": b"No,Columns\n",
        "marked.csv": "\n \nTag,Id,Größe\né,1\né,1\n".encode("utf-8-sig"),
        "100%20+.csv": b"\rId,Tag\r2,\r,c\r",
        "latin.csv": "Note,Id,Tag\r\nGröße,3,sql\r\n".encode("latin-1"),
        "packed.csv.gz": gzip.compress(b"TAG,ID\nvim,4\n"),
        "packed.csv.bz2": bz2.compress(b"tag,id\nphp,5\n"),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [(None, "c"), ("1", "é"), ("1", "é"), ("2", None), ("3", "sql")]
    assert read_tags_by_header(spark, tmp_path) == [
        *expected,
        ("4", "vim"),
        ("5", "php"),
    ]
    assert read_tags_by_header(spark, tmp_path / "*.csv") == expected
    assert read_tags_by_header(spark, tmp_path / "blank.csv") == []


def test_files_outside_partition_directories_are_ignored(spark, tmp_path):
    (tmp_path / "year=2015").mkdir()
    (tmp_path / "year=2015" / "a b.csv").write_text("Id,Tag\n1,java\n")
    (tmp_path / "notes.txt").write_text("One folder a year\n")
    assert read_tags_by_header(spark, tmp_path) == [("1", "java")]


def test_corrupt_file_is_reported_unless_ignore_corrupt_files_is_set(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Tag\n1,java\n")
    # Simulate a corrupt file by writing plain text with a .gz extension.
    (tmp_path / "b.csv.gz").write_text("Id,Tag\n2,sql\n")
    with pytest.raises(Exception, match=r"FAILED_READ_FILE.*b\.csv\.gz"):
        read_tags_by_header(spark, tmp_path)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
        assert read_tags_by_header(spark, tmp_path) == [("1", "java")]


def test_too_many_distinct_headers_are_rejected(spark, tmp_path):
    for i in range(MAX_DISTINCT_HEADERS + 1):
        (tmp_path / f"{i}.csv").write_text(f"Id,Tag,Extra{i}\n")
    with pytest.raises(ValueError, match="different headers"):
        TAGS_CSV.read_by_header(spark, str(tmp_path))


def test_paths_support_spaces_and_brackets(spark, tmp_path):
    data_dir = write_forum(tmp_path / "forum [old]", {"question_tags": [(1, "java")]})
    tags = Forum(spark, data_dir).tags
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{data_dir}/copy").write(tags, ["id"])
    ) == [(1, "java")]


@pytest.fixture
def table(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "table"))
    snapshot_table.write(
        years(spark, (2014, "a"), (2015, "b"), (2016, "c")), ["year"], step=1
    )
    return snapshot_table


def years(spark, *rows):
    return spark.createDataFrame(rows, "year int, value string")


def test_overwrite_preserves_snapshot_isolation(spark, table):
    before = table.read()
    table.write(before.filter("year = 2014"), step=2)
    assert collect_sorted_rows(table.read()) == [(2014, "a")]
    assert before.count() == table.read(1).count() == 3
    assert (table.version, table.commit().note) == (2, {"step": 2})


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.write(table.read().filter(assert_true(col("value") < "c").isNull()))
    assert (table.version, table.read().count()) == (1, 3)


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    unchanged_files = [
        path for path in table.read().inputFiles() if "year=2014" in path
    ]
    result = table.replace_partitions(years(spark, (2015, "new")), [2015, 2016])
    assert collect_sorted_rows(result) == [(2014, "a"), (2015, "new")]
    assert set(unchanged_files) < set(result.inputFiles())
    assert [Path(path).name for path in table.superseded()] == [
        "year=2015",
        "year=2016",
    ]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="year=2014"):
        table.replace_partitions(years(spark, (2014, "stray")), [2015])
    assert table.version == 1


def test_empty_table_preserves_schema(spark, table):
    result = table.write(years(spark), ["year"])
    assert (result.dtypes, result.collect()) == (
        [("year", "int"), ("value", "string")],
        [],
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_intermediate_results_are_staged_in_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
