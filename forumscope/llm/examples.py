"""Small tables bundled with the library, such as labelled examples."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed ``rows`` as a literal in the query plan, so executors need no Python worker."""
    struct = StructType.fromDDL(schema)
    encoded = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(encoded), ArrayType(struct)))
    )
