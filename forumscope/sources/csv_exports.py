"""Readers for the question and tag CSV exports. All fields are read as strings."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    struct,
    to_csv,
    trim,
)

from forumscope.sources.files import escape_glob, read_first_lines, list_text_files

# In a quoted field only \" is an escape. Spark would also unescape doubled backslashes, which occur
# in titles with paths and patterns, so the escape-escaping character is an unused noncharacter.
CSV_DIALECT_OPTIONS = {"escape": "\\", "charToEscapeQuoteEscaping": chr(0xFFFE)}

# Each distinct header in an export requires a separate scan.
MAX_DISTINCT_HEADERS = 100


@dataclass(frozen=True)
class CsvExport:
    """A CSV export layout, defined by an ordered mapping of header names to column names."""

    columns: dict[str, str]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the CSV files at ``path``, including each record's ``file_path`` and ``raw_line``.

        Each line is one record, so files are splittable and a malformed quote corrupts only its
        own line. The raw line is kept so that rejected records can be stored verbatim.
        """
        return self.parse(_read_lines(spark, path))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``raw_line`` into additional columns of a batch or streaming DataFrame.

        Headers and blank lines are skipped wherever they occur. Empty or missing fields are null,
        extra fields are dropped and whitespace is preserved.
        """
        return _parse_csv_lines(
            lines,
            ",".join(self.columns),
            list(self.columns.values()),
            CSV_DIALECT_OPTIONS,
        )

    def read_by_header(self, spark: SparkSession, path: str, **options) -> DataFrame:
        """Like :meth:`read`, but resolve column positions from each file's header.

        Matching is case-insensitive. Unknown columns are dropped, and missing ones raise an error.
        ``options`` are Spark CSV options. Doubled quotes and line breaks in titles require
        ``escape='"', multiLine=True``, in which case ``raw_line`` is the re-serialized record.
        """
        options = {name.lower(): str(value) for name, value in options.items()}
        empty_df = spark.createDataFrame([], "file_path string, raw_line string")
        dfs = []
        for header, files in _group_files_by_header(spark, path):
            names = self._column_names(spark, header, files[0], options)
            patterns = [escape_glob(file) for file in files]
            if options.get("multiline", "").lower() == "true":
                reader = spark.read.schema(_build_string_schema(names)).options(
                    **options
                )
                records = reader.option("header", True).csv(patterns)
                raw_line = to_csv(struct(names), options).alias("raw_line")
                records = records.select("_metadata.file_path", raw_line, *names)
            else:
                dialect = (
                    options if "escape" in options else CSV_DIALECT_OPTIONS | options
                )
                records = _parse_csv_lines(
                    _read_lines(spark, patterns), header, names, dialect
                )
            dfs.append(records.select("file_path", "raw_line", *self.columns.values()))
        return reduce(DataFrame.union, dfs) if dfs else self.parse(empty_df)

    def _column_names(
        self, spark: SparkSession, header: str, file: str, options: Mapping[str, str]
    ) -> list[str]:
        """Return a column name for each header field, up to the last non-empty field."""
        names = [f"unknown_{index}" for index in range(len(header))]
        # Spark evaluates an inline table without starting a job.
        single_row_df = spark.sql("VALUES (0)")
        header_df = single_row_df.select(
            from_csv(lit(header), _build_string_schema(names), options)
        )
        header_fields = [
            (field or "").strip().lower() for field in header_df.first()[0]
        ]
        for required_field, name in self.columns.items():
            if required_field.lower() not in header_fields:
                raise ValueError(f"{file} has no column {required_field}.")
            names[header_fields.index(required_field.lower())] = name
        return names[
            : max(index for index, field in enumerate(header_fields) if field) + 1
        ]


QUESTIONS_CSV = CsvExport(
    {
        "Id": "id",
        "OwnerUserId": "owner_user_id",
        "CreationDate": "creation_date",
        "ClosedDate": "closed_date",
        "Score": "score",
        "Title": "title",
    }
)
TAGS_CSV = CsvExport({"Id": "id", "Tag": "tag"})


def restore_csv_files(lines: DataFrame, path: str) -> str:
    """Restore CSV files from an archived table of lines into the new directory ``path``.

    There is no shuffle, so a very large file is written as several part files. Returns ``path``.
    """
    sorted_lines = lines.sortWithinPartitions("file_name", "line_id")
    sorted_lines.select("file_name", "raw_line").write.partitionBy("file_name").text(
        path
    )
    return path


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths).select(
        "_metadata.file_path", col("value").alias("raw_line")
    )


def _build_string_schema(names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _parse_csv_lines(
    lines: DataFrame, header: str, names: list[str], options: Mapping
) -> DataFrame:
    line = col("raw_line")
    records = lines.filter((line != header) & (trim(line) != ""))
    # Inlining a one-element array parses each line only once, however often its fields are used.
    return records.select(
        "*", inline(array(from_csv(line, _build_string_schema(names), options)))
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group the files at ``path`` by header line and return sorted ``(header, files)`` pairs."""
    files = list_text_files(spark, path)
    files_by_header = {}
    for file, header in zip(files, read_first_lines(spark, files), strict=True):
        if header is not None:
            files_by_header.setdefault(header, []).append(file)
        if len(files_by_header) > MAX_DISTINCT_HEADERS:
            raise ValueError(
                f"The files at {path} have more than {MAX_DISTINCT_HEADERS} different headers."
            )
    return sorted(files_by_header.items())
