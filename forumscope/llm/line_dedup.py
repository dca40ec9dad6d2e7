"""Remove boilerplate lines shared by many documents, such as menus and signatures.

Lines are compared by a 128-bit hash after trimming whitespace and lowercasing ASCII letters. Blank
lines are always kept. Duplicate rows count as one document and have the same lines removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from forumscope.llm.corpus import join_doc_attributes, keyed_texts
from forumscope.llm.line_runs import LineRuns
from forumscope.llm.text import WHITE_SPACE, let, lines, lower_ascii
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import make_unique_path, stage


@dataclass(frozen=True)
class LineRemovals:
    """Lines to remove from ``docs``. ``cuts`` has ``(doc, dropped)`` with 0-based line numbers."""

    docs: DataFrame
    cuts: DataFrame

    def documents(self) -> DataFrame:
        """Apply the removals, keeping all rows and columns. Unaffected texts are left unchanged."""
        joined, attrs_col = join_doc_attributes(self.docs, self.cuts, "left")
        return joined.withColumn(
            "text", _remaining_text(col(attrs_col)["dropped"])
        ).drop(attrs_col)

    def report(self) -> DataFrame:
        """Return ``(doc_id, n_lines, n_dropped, text)`` with the remaining text, never null."""
        joined, attrs_col = join_doc_attributes(self.docs, self.cuts, "left")
        dropped = col(attrs_col)["dropped"]
        return joined.select(
            "doc_id",
            size(lines(col("text"))).cast("long").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
            coalesce(_remaining_text(dropped), lit("")).alias("text"),
        )


def find_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    batches: int = 4,
    keep_originals: bool = False,
) -> LineRemovals:
    """Mark for removal every occurrence of a line found in at least ``min_documents`` documents.

    With ``keep_originals``, exact duplicates alone cannot empty a text: in each group of identical
    texts, the smallest id only drops lines found in at least ``min_documents`` distinct texts.

    The corpus is added to the run store in ``batches`` equal parts. More batches make each shuffle
    smaller without changing the result.
    """
    spark = docs.sparkSession
    hashed = _line_hashes(docs)
    runs = LineRuns(spark, make_unique_path(spark, "line-runs"), min_documents)
    for batch_id in range(batches):
        runs.add(
            batch_id, hashed.filter(pmod(xxhash64("doc"), lit(batches)) == batch_id)
        )
    if keep_originals:
        return _build_removals_keeping_originals(
            docs, hashed, runs.common(), min_documents
        )
    return _build_removals(docs, hashed, runs.common())


def find_common_lines_incremental(
    docs: DataFrame, runs: LineRuns, batch_id: int
) -> LineRemovals:
    """Record a new batch and mark for removal the lines that became common in earlier batches.

    Safe to use in ``foreachBatch``: a batch replayed after a failure produces the same removals.
    """
    hashed = _line_hashes(docs)
    runs.add(batch_id, hashed)
    return _build_removals(docs, hashed, runs.common(before=batch_id))


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Return ``(doc, number, line_hash)`` for every non-blank line."""
    exploded = posexplode(lines(col("text"))).alias("number", "line")
    return stage(
        keyed_texts(docs)
        .select("doc", exploded)
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter("line != ''")
        .select(
            "doc", "number", unhex(md5(lower_ascii(col("line")))).alias("line_hash")
        )
    )


def _occurrences(hashed: DataFrame, target_hashes: DataFrame) -> DataFrame:
    return hashed.join(
        broadcast_if_small(stage(target_hashes)), "line_hash", "left_semi"
    )


def _build_removals(
    docs: DataFrame, hashed: DataFrame, common_hashes: DataFrame
) -> LineRemovals:
    dropped = _occurrences(hashed, common_hashes)
    return LineRemovals(
        docs, dropped.groupBy("doc").agg(collect_set("number").alias("dropped"))
    )


def _build_removals_keeping_originals(
    docs: DataFrame, hashed: DataFrame, common_hashes: DataFrame, min_texts: int
) -> LineRemovals:
    dropped = stage(_occurrences(hashed, common_hashes))
    text_counts = (
        dropped.select("line_hash", "doc.text_hash")
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    below_threshold = stage(text_counts.filter(col("count") < min_texts))
    flagged = dropped.join(broadcast_if_small(below_threshold), "line_hash", "left")
    removals = stage(
        flagged.groupBy("doc").agg(
            collect_set("number").alias("dropped"),
            collect_set(when(isnull("count"), col("number"))).alias("widespread"),
        )
    )
    groups = removals.groupBy("doc.text_hash").agg(
        F.min("doc.doc_id").alias("doc_id"), (count("*") > 1).alias("spared")
    )
    originals = groups.select(struct("doc_id", "text_hash").alias("doc"), "spared")
    to_drop = when(col("spared"), col("widespread")).otherwise(col("dropped"))
    return LineRemovals(
        docs,
        removals.join(originals, "doc", "left").select("doc", to_drop.alias("dropped")),
    )


def _remaining_text(dropped: Column) -> Column:
    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    return when(dropped.isNull(), col("text")).otherwise(
        let(lines(col("text")), rebuild_text)
    )
