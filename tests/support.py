"""Shared test helpers."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from forumscope import limits
from forumscope.sources.forum import SCHEMAS

# Low thresholds that force small inputs to use the query plans meant for very large ones.
LARGE_INPUT_SETTINGS = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.LIST_ROWS.setting: 0,
    limits.GROUP_ROWS.setting: 3,
    limits.NODE_LINKS.setting: 4,
    limits.CELL_ROWS.setting: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows nulls first, rounding float keys so floating-point error does not reorder them."""

    def sort_key(row: tuple) -> list:
        values = [float(f"{v:.9g}") if isinstance(v, float) else v for v in row]
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, or the executed plan if the query has already run."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each forum table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the folder's tables and return the rows."""
    return connect_duckdb(folder).sql(statement).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    connection = connect_duckdb(folder)
    expected = connection.sql(statement)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def group_ranked_rows(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Convert ``(group, rank, item, value)`` rows to a list of ``(item, value)`` pairs per group.

    Asserts that, within each group, items are unique and ranks are consecutive from 1,
    ordered by value descending with ties broken by item.
    """
    entries_by_group = defaultdict(list)
    for group, rank, item, value in sorted(rows):
        entries_by_group[group].append((item, value))
        assert rank == len(entries_by_group[group])
    for entries in entries_by_group.values():
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
        assert len(dict(entries)) == len(entries)
    return dict(entries_by_group)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
