"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. The first stage drops null and empty texts,
the third drops duplicate rows, and extra columns are passed through.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from forumscope.cli import SESSION_SETTINGS
from forumscope.llm.corpus import read_table
from forumscope.llm.decontamination import decontaminate
from forumscope.llm.jaccard import JaccardJoin
from forumscope.llm.line_dedup import find_common_lines
from forumscope.llm.mixing import cyclic_weights, mix_documents
from forumscope.llm.quality_rules import filter_by_quality
from forumscope.llm.queries import MIX_SCALE, SOURCE_WEIGHTS
from forumscope.llm.stages import run_stages
from forumscope.llm.text import WORD
from forumscope.sources.workspace import make_unique_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and drop documents with no words left.

    Among exact duplicates, the smallest id keeps lines that are common only due to duplication.
    """
    common_lines = find_common_lines(docs, keep_originals=True)
    cleaned_docs = common_lines.documents().filter(col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        return cleaned_docs.withColumn("n_chars", length("text").cast("long"))
    return cleaned_docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet."""
    return run_stages(spark, STAGES, sf_dir, make_unique_path(spark, "pipeline"))[
        -1
    ].docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training mix, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder of the results; reuse it to resume"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=SESSION_SETTINGS
    )
    for result in run_stages(builder.getOrCreate(), STAGES, args.data, args.output):
        print(f"{result.name:<16} {result.rows:>14} {result.path}")


if __name__ == "__main__":
    main()
