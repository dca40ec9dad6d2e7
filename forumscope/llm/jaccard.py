"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Group nodes into size bands. Comparing all pairs in a band would be quadratic in the corpus size,
   so split each band into overlapping buckets by blocking keys that any two similar sets share.
3. Split buckets into tiles of bounded size. Within a tile, a popcount over two hashed bitmaps gives
   an upper bound on the intersection size of their sets.
4. Load and intersect the sorted shingle arrays only for candidate pairs that pass this filter.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forumscope.llm.corpus import join_doc_attributes, keyed_texts, exclude_documents
from forumscope.llm.shingles import (
    band_keys,
    bitmap,
    bitmap_matrix,
    find_tile_candidates,
    intersection_size,
    shingle_set,
)
from forumscope.operators.graph import component_labels
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import stage

Batches = Iterator[pa.RecordBatch]

# Larger shingle sets count as multiple rows, which also bounds a tile's size in bytes.
SHINGLES_PER_ROW = 1 << 14


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is tokenized on ASCII whitespace and compared ignoring ASCII case. A text with fewer than
    ``width`` words forms a single shingle, and a text with no words never matches. Shingles are
    compared by 64-bit hash. Each side of a tile holds about ``tile_rows`` nodes.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_rows: int = 1024,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1."
            )
        self._docs, self._tile_rows = docs, tile_rows
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        texts = keyed_texts(docs)
        doc_type = texts.schema["doc"].dataType.simpleString()
        profiles = texts.mapInArrow(
            partial(_compute_profiles, width=width, threshold=self._threshold),
            f"doc {doc_type}, n_shingles bigint, digest binary, keys array<bigint>",
        )
        # Materialize the row ids before they are used, so a task retry cannot change them.
        profiles = stage(profiles.withColumn("row", monotonically_increasing_id()))
        self._members = _group_exact_duplicates(profiles)
        buckets = _buckets(profiles, self._members)

        candidates = self._members.filter("row = node").join(
            buckets, "node", "left_semi"
        )
        joined, attrs_col = join_doc_attributes(
            texts, candidates.select("doc", "node"), "inner", col("doc")
        )
        sets = joined.select(col(attrs_col)["node"].alias("node"), "text").mapInArrow(
            partial(_encode_shingle_sets, width=width),
            "node bigint, n_shingles bigint, bitmap binary, shingles binary",
        )
        self._sets = stage(sets.dropDuplicates(["node"]))
        self._buckets = stage(buckets.join(self._sets.drop("shingles"), "node"))

    def membership(self) -> DataFrame:
        """Return ``(doc_id, class_id)``, the smallest id with the same shingle set per document."""
        members = self._members.join(self._class_ids(), "node")
        return members.select("doc.doc_id", "class_id")

    def links(self) -> DataFrame:
        """Return ``(class_id, other_class_id, similarity)`` per pair of distinct, similar sets."""
        links = self._links_between_labels(
            self._buckets.withColumn("label", col("node"))
        )
        class_ids = self._class_ids()
        id_pair = sort_array(array("a_id", "b_id"))
        return (
            links.join(class_ids.toDF("a", "a_id"), "a")
            .join(class_ids.toDF("b", "b_id"), "b")
            .select(
                id_pair[0].alias("class_id"),
                id_pair[1].alias("other_class_id"),
                "similarity",
            )
        )

    def components(self) -> DataFrame:
        """Return ``(doc, n_shingles, component_id, component_size, is_first)`` for every row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its
        ids are null. ``is_first`` is true for exactly one row per component, which has that id.

        A large near-duplicate cluster has too many links to enumerate. The first pass therefore
        compares each node only with its most likely match, which connects most of a cluster. The
        second pass checks every pair that could still merge two components.
        """
        initial_labels = component_labels(self._likeliest_links())
        labelled = _relabel(
            self._buckets.withColumn("label", col("node")), initial_labels
        )
        cross_links = self._links_between_labels(stage(labelled))
        final_labels = component_labels(
            cross_links.select("a_label", "b_label").toDF("a", "b")
        )
        members = self._members.withColumn("label", col("node"))
        members = stage(_relabel(_relabel(members, initial_labels), final_labels))

        first = F.min(struct(isnull("doc.doc_id").alias("unnamed"), "doc", "row"))
        groups = members.groupBy("label").agg(
            first.alias("first"), count("*").alias("size")
        )
        return members.join(stage(groups), "label").select(
            "doc",
            "n_shingles",
            col("first.doc.doc_id").alias("component_id"),
            col("size").alias("component_size"),
            (col("row") == col("first.row")).alias("is_first"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the first document of each connected component, with all its columns."""
        keep_flags = (
            self.components()
            .groupBy("doc")
            .agg(
                bool_or("is_first").alias("any_stays"),
                bool_and("is_first").alias("all_stay"),
            )
        )
        duplicates = stage(keep_flags.filter("NOT all_stay"))
        retained = exclude_documents(self._docs, duplicates)
        to_restore = duplicates.filter("any_stays")
        if to_restore.isEmpty():
            return retained
        joined, attrs_col = join_doc_attributes(self._docs, to_restore, "inner")
        return retained.union(joined.dropDuplicates([attrs_col]).drop(attrs_col))

    def _class_ids(self) -> DataFrame:
        return stage(
            self._members.groupBy("node").agg(F.min("doc.doc_id").alias("class_id"))
        )

    def _likeliest_links(self) -> DataFrame:
        """Find at most one link per node and bucket, replicating the bucket leader to each tile."""
        block_counts = self._buckets.groupBy("leader").agg(
            self._blocks(_weighted_row_count()).alias("blocks")
        )
        leader_blocks = when(
            col("node") == col("leader"), sequence(lit(0), col("blocks") - 1)
        )
        tiles = (
            self._buckets.join(stage(block_counts), "leader")
            .withColumn(
                "block",
                explode(leader_blocks.otherwise(array(_hash_block_id("blocks")))),
            )
            .withColumns({"partner": col("block"), "label": col("node")})
        )
        return self._similar_pairs(tiles, likeliest_only=True)

    def _links_between_labels(self, buckets: DataFrame) -> DataFrame:
        """Find all links between nodes with different labels.

        Nodes with a bucket's dominant label go into dedicated blocks, which are never compared with
        each other. The remaining blocks are compared with every block.
        """
        label_sizes = buckets.groupBy("leader", "label").agg(
            _weighted_row_count().alias("load")
        )
        block_counts = label_sizes.groupBy("leader").agg(
            max_by("label", "load").alias("main"),
            self._blocks(F.max("load")).alias("main_blocks"),
            self._blocks(F.sum("load") - F.max("load")).alias("other_blocks"),
        )
        is_main = col("label") == col("main")
        n_other = col("other_blocks")
        block = when(is_main, n_other + _hash_block_id("main_blocks")).otherwise(
            _hash_block_id("other_blocks")
        )
        n_partners = when(is_main, n_other).otherwise(n_other + col("main_blocks"))
        tiles = (
            buckets.join(stage(block_counts.filter(n_other > 0)), "leader")
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        )
        return self._similar_pairs(tiles, likeliest_only=False)

    def _blocks(self, row_count: Column) -> Column:
        return ceil(row_count / self._tile_rows)

    def _similar_pairs(self, tiles: DataFrame, likeliest_only: bool) -> DataFrame:
        """Find and verify candidates per tile; return ``(a, b, a_label, b_label, similarity)``."""
        threshold = self._threshold
        low = least("block", "partner")
        high = greatest("block", "partner")
        # Repartition explicitly, or Spark keeps all of a bucket's tiles in one task after the join.
        pairs = (
            tiles.select(
                "leader", "node", "label", "n_shingles", "bitmap", "block", "partner"
            )
            .withColumns({"low": low, "high": high})
            .repartition("leader", "low", "high")
            .groupBy("leader", "low", "high")
            .applyInArrow(
                lambda tile: _find_candidate_pairs(tile, threshold, likeliest_only),
                "a bigint, b bigint, a_label bigint, b_label bigint",
            )
            .distinct()
        )
        shingles = self._sets.select("node", "shingles")
        joined = pairs.join(shingles.toDF("a", "left"), "a").join(
            shingles.toDF("b", "right"), "b"
        )
        return joined.select(*pairs.columns, "left", "right").mapInArrow(
            partial(_verify_pairs, threshold=threshold),
            f"{pairs.schema.toDDL()}, similarity double",
        )


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return ``(doc, n_shingles, row, node)``; ``node`` is the lowest row id with the same set."""
    duplicate_groups = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = profiles.join(stage(duplicate_groups), "digest", "left")
    node = coalesce("node", "row").alias("node")
    return stage(members.select("doc", "n_shingles", "row", node))


def _buckets(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(leader, node)`` rows such that nodes sharing a blocking key also share a leader.

    A key's leader is its smallest node. Near-duplicates share many keys but only a few leaders.
    """
    duplicates = broadcast_if_small(members.filter("row != node").select("row"))
    keys = profiles.join(duplicates, "row", "left_anti").select(
        col("row").alias("node"), explode("keys").alias("key")
    )
    shared_keys = keys.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    shared_keys = stage(shared_keys.filter("nodes > 1").drop("nodes"))
    return stage(keys.join(shared_keys, "key").select("leader", "node").distinct())


def _weighted_row_count() -> Column:
    return F.sum(ceil(col("n_shingles") / SHINGLES_PER_ROW))


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(block_count_col))


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF("label", "merged"), "label", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    return (
        shingle_set(text.as_py(), width)
        for text in batch["text"].cast(pa.large_binary())
    )


def _compute_profiles(batches: Batches, width: int, threshold: Fraction) -> Batches:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for shingles in _shingle_sets(batch, width):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            keys.append(band_keys(shingles, threshold))
        columns = {
            "doc": batch["doc"],
            "n_shingles": sizes,
            "digest": digests,
            "keys": keys,
        }
        yield pa.record_batch(columns)


def _encode_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in batches:
        sizes, bitmaps, encoded = [], [], []
        for shingles in _shingle_sets(batch, width):
            sizes.append(len(shingles))
            bitmaps.append(bitmap(shingles))
            encoded.append(shingles.tobytes())
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sizes,
                "bitmap": bitmaps,
                "shingles": encoded,
            }
        )


def _find_candidate_pairs(
    tile: pa.Table, threshold: Fraction, likeliest_only: bool
) -> pa.Table:
    """Return the pairs in a tile that have different labels and pass the bitmap filter."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes, labels, sizes, blocks, partners = (
        tile[name].to_numpy()
        for name in ("node", "label", "n_shingles", "block", "partner")
    )
    split = None if blocks[0] == partners[0] else np.count_nonzero(blocks < partners)
    bitmaps = bitmap_matrix(tile["bitmap"].to_pylist())
    pair_chunks = [np.empty((2, 0), np.int64)]
    for row, candidates in find_tile_candidates(bitmaps, sizes, split, threshold):
        candidates = candidates[labels[candidates] != labels[row]][
            : 1 if likeliest_only else None
        ]
        pair_chunks.append(np.array([candidates, np.full_like(candidates, row)]))
    pairs = np.concatenate(pair_chunks, axis=1)
    a, b = np.where(nodes[pairs[0]] < nodes[pairs[1]], pairs, pairs[::-1])
    return pa.table(
        {"a": nodes[a], "b": nodes[b], "a_label": labels[a], "b_label": labels[b]}
    )


def _verify_pairs(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        intersection, union = np.zeros((2, len(batch)), np.int64)
        for i, (left, right) in enumerate(zip(batch["left"], batch["right"])):
            left, right = left.as_py(), right.as_py()
            intersection[i] = intersection_size(left, right)
            union[i] = (len(left) + len(right)) // 8 - intersection[i]
        scored = batch.drop_columns(["left", "right"])
        scored = scored.append_column("similarity", pa.array(intersection / union))
        yield scored.filter(
            intersection * threshold.denominator >= union * threshold.numerator
        )
