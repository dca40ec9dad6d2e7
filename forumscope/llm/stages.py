"""Run corpus stages sequentially, with checkpoints so that an interrupted run can resume.

Each stage writes to a new Parquet directory. A small manifest, written last, marks it complete::

    output/line_dedup-9f2c41d0/
    output/line_dedup.json
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumscope.llm.corpus import read_table
from forumscope.sources.files import Folder, escape_glob

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageResult(NamedTuple):
    """A completed stage's name, row count, Parquet path and output documents."""

    name: str
    rows: int
    path: str
    docs: DataFrame


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data: str, output: str
) -> list[StageResult]:
    """Run the stages on the documents in ``data``, writing each result under ``output``.

    Stages completed by an earlier run are loaded instead of recomputed. Raises ``ValueError`` if
    such a stage had a different input: different upstream stages, or source documents with a
    different path or size. Changes to a stage's settings or auxiliary tables are not detected and
    require a new ``output``.
    """
    source = Folder(spark, data)
    folder = Folder(spark, output)
    docs = read_table(spark, data, "documents", spread=True)
    origin = f"{source.path} ({source.size('documents.parquet')} bytes)"
    results = []
    for name, transform in stages:
        if not folder.exists(f"{name}.json"):
            _write_stage(transform(spark, docs, data), folder, name, origin)
        manifest = json.loads(folder.read_text(f"{name}.json"))
        if manifest["origin"] != origin:
            raise ValueError(
                f"{output} holds {name} of {manifest['origin']}, not of {origin}."
            )
        origin = manifest["folder"]
        path = f"{folder.path}/{origin}"
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            escape_glob(path)
        )
        results.append(StageResult(name, docs.count(), path, docs))
    return results


def _write_stage(docs: DataFrame, folder: Folder, name: str, origin: str) -> None:
    subfolder = f"{name}-{uuid.uuid4().hex[:8]}"
    docs.write.parquet(f"{folder.path}/{subfolder}")
    manifest = {
        "origin": origin,
        "folder": subfolder,
        "schema": docs.schema.jsonValue(),
    }
    folder.create_text(f"{name}.json", json.dumps(manifest))
