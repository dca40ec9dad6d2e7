"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forumscope.llm.examples import literal_table

COLUMNS = {
    "documents": {"doc_id": "int64", "text": "string", "source": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc Facts facts_ row node words size copy host found a.b".split()

EDGE_CASE_CHARS = "ÉTÉ İß x \U0001f600 \x00 \x1c y"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    EDGE_CASE_CHARS,
    "A\r\nb\r\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for the given arguments."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_document_rows(
    texts: Iterable[str | None], source: str | None = "web"
) -> list[tuple]:
    """Build document rows with sequential IDs starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    docs_df = literal_table(spark, rows, "doc_id bigint, text string, source string")
    return docs_df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to Parquet, adding ``CONFLICTING_COLUMNS``. Omitted tables are empty."""
    for name, columns in COLUMNS.items():
        rows = tables.get(name, [])
        arrays = {
            column: pa.array([row[i] for row in rows], dtype)
            for i, (column, dtype) in enumerate(columns.items())
        }
        extra_arrays = {
            column: pa.array(["extra"] * len(rows), "string")
            for column in CONFLICTING_COLUMNS
        }
        pq.write_table(pa.table(arrays | extra_arrays), data_dir / f"{name}.parquet")
    return str(data_dir)


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(sql).fetchall()
