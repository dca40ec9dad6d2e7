"""Filter rows and array elements against a single-column lookup table of strings.

Stop word and term lists are usually small, so they are inlined as an IN predicate in the scan.
Larger lists fall back to an equivalent join. The lookup table and the filtered values must not
contain nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from forumscope.limits import LIST_ROWS


def keep_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Keep the rows of a batch or streaming DataFrame whose ``column`` is in ``listed``."""
    return _filter_rows(rows, column, listed, keep=True)


def drop_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Drop the rows of a batch or streaming DataFrame whose ``column`` is in ``listed``."""
    return _filter_rows(rows, column, listed, keep=False)


def keep_listed_elements(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Keep elements of array ``column`` found in ``listed``, preserving order and duplicates."""
    return _filter_elements(rows, column, listed, keep=True)


def drop_listed_elements(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Drop elements of array ``column`` found in ``listed``, preserving order and duplicates."""
    return _filter_elements(rows, column, listed, keep=False)


def _collect_if_small(listed: DataFrame) -> list[str] | None:
    limit = LIST_ROWS.of(listed)
    rows = listed.take(limit + 1)
    return [row[0] for row in rows] if len(rows) <= limit else None


def _membership_sql(value_expr: str, values: list[str], keep: bool) -> str:
    """Build the SQL predicate ``value_expr IN (values)``, negated if ``keep`` is false.

    Passing Spark one SQL string is much faster than creating hundreds of individual literals.
    Values are hex-encoded to avoid escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS string)" for value in values
    )
    predicate = f"{value_expr} IN ({literals})" if values else "false"
    return predicate if keep else f"NOT ({predicate})"


def _filter_by_join(
    rows: DataFrame, column: str, listed: DataFrame, keep: bool
) -> DataFrame:
    join_condition = col(column) == col("_listed")
    return rows.join(
        listed.toDF("_listed"), join_condition, "left_semi" if keep else "left_anti"
    )


def _filter_rows(
    rows: DataFrame, column: str, listed: DataFrame, keep: bool
) -> DataFrame:
    values = _collect_if_small(listed)
    if values is None:
        return _filter_by_join(rows, column, listed, keep)
    return rows.filter(_membership_sql(f"`{column}`", values, keep))


def _filter_elements(
    rows: DataFrame, column: str, listed: DataFrame, keep: bool
) -> DataFrame:
    values = _collect_if_small(listed)
    if values is not None:
        predicate = _membership_sql("element", values, keep)
        return rows.withColumn(
            column, expr(f"filter(`{column}`, element -> {predicate})")
        )

    # Filter each distinct array once and use its hash as the join key, so rows need no unique key.
    hashed = rows.withColumn("_digest", unhex(sha2(to_json(column), 256)))
    distinct_arrays = hashed.select("_digest", column).distinct()
    elements = distinct_arrays.select(
        "_digest", posexplode(column).alias("position", "element")
    )
    sorted_elements = sort_array(collect_list(struct("position", "element")))
    filtered = (
        _filter_by_join(elements, "element", listed, keep)
        .groupBy("_digest")
        .agg(sorted_elements["element"].alias("_filtered"))
    )
    return (
        hashed.join(filtered, "_digest", "left")
        .withColumn(column, coalesce("_filtered", F.slice(column, 1, 0)))
        .select(*rows.columns)
    )
