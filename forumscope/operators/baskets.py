"""Operators over baskets: the items that share a key in a table of ``(key, item)`` rows.

Nearly all baskets are small and are collected in one shuffle. Skewed keys, such as a placeholder
id, are detected first and either kept as rows or split into chunks, so that no task holds their
entire basket. Items must be non-null strings.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from forumscope.limits import GROUP_ROWS
from forumscope.operators.joins import prepare_lookup_table, split_skewed_keys
from forumscope.operators.lists import keep_listed
from forumscope.operators.ordering import with_running_total
from forumscope.sessions import get_fixed_partition_count
from forumscope.sources.workspace import checkpoint


class Cooccurrence(NamedTuple):
    """Basket counts per pair ``(a, b, n)`` with ``a < b``, per item ``(item, n)``, and in total."""

    pairs: DataFrame
    items: DataFrame
    total: int


class Baskets:
    """The distinct items for each key.

    A basket with more than ``groupRows`` distinct items is wide. ``wide`` holds those baskets as
    ``(key, item, size)`` rows, and is None if there are none.
    """

    def __init__(self, rows: DataFrame, key: str, item: str):
        self._limit = GROUP_ROWS.of(rows)
        self._short, skewed = split_skewed_keys(
            _select_key_item(rows, key, item), "key", self._limit
        )
        self.wide: DataFrame | None = None
        if skewed is not None:
            basket_items = checkpoint(
                _with_basket_size(checkpoint(skewed.distinct()), count("*"))
            )
            is_wide = col("size") > self._limit
            self._short = self._short.unionByName(
                basket_items.filter(~is_wide).drop("size")
            )
            # Wrap the key in a struct to make joins on it null-safe.
            wide = basket_items.filter(is_wide).withColumn("key", struct("key"))
            self.wide = None if wide.isEmpty() else wide

    def short_pair_counts(self) -> DataFrame:
        """Return co-occurrence counts ``(a, b, n)`` with ``a < b``, excluding wide baskets."""
        return _count_pairs(self._short_pairs(with_margins=False))

    def cooccurrence(self, min_count: int = 1) -> Cooccurrence:
        """Count the item pairs that occur in at least ``min_count`` baskets, in a single pass.

        Pairs are aggregated map-side, so only partial counts are shuffled. If ``min_count`` is
        above 1, every qualifying pair must also occur outside the widest basket, so that basket's
        pairs are never generated.
        """
        pairs = self._short_pairs(with_margins=True)
        widest = None
        if self.wide is not None:
            widest, remaining_wide = (
                _split_widest(self.wide) if min_count > 1 else (None, self.wide)
            )
            marginals = self.wide.select(
                "key", explode(array("item", lit(None))).alias("a")
            )
            marginals = marginals.distinct().select("a", lit(None))
            pairs = pairs.union(marginals).union(
                _pairs_by_chunk(remaining_wide, self._limit)
            )
        counts = checkpoint(_count_pairs(pairs))
        pairs = counts.filter(isnotnull("b"))
        if widest is not None:
            pairs = _add_basket(pairs, widest)
        item_counts = (
            counts.filter(isnotnull("a") & isnull("b")).drop("b").toDF("item", "n")
        )
        total = counts.filter(isnull("a")).collect()
        return Cooccurrence(
            pairs.filter(col("n") >= min_count), item_counts, total[0].n if total else 0
        )

    def _short_pairs(self, with_margins: bool) -> DataFrame:
        """Generate each short basket's pairs. As in a rollup, null in a marginal means any item."""

        def pad_for_marginals(items: Column) -> Column:
            return array_append(items, None) if with_margins else items

        items = sort_array(collect_set("item")).alias("items")
        baskets = group_for_collect(self._short, "key").agg(items)
        exploded = baskets.select(
            "items", posexplode(pad_for_marginals(col("items"))).alias("place", "a")
        )
        later_items = F.slice("items", col("place") + 2, size("items"))
        return exploded.select("a", explode(pad_for_marginals(later_items)).alias("b"))


def group_for_collect(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group rows for collecting into arrays. All groups must be small.

    Collecting does not reduce the data, so shuffling first avoids a needless map-side sort.
    """
    return rows.repartition(*keys).groupBy(*keys)


def to_sentences(rows: DataFrame, key: str, item: str, max_length: int) -> DataFrame:
    """Collect each basket into a ``words`` array, in an arbitrary but deterministic order.

    Duplicates are kept. A basket with more than ``max_length`` rows is split into consecutive
    chunks of that size.
    """
    hashed = _select_key_item(rows, key, item).withColumn(
        "place", xxhash64("key", "item")
    )
    non_skewed, skewed = split_skewed_keys(hashed, "key", max_length)
    sorted_items = sort_array(collect_list(struct("place", "item")))
    sentences = (
        group_for_collect(non_skewed, "key")
        .agg(sorted_items["item"].alias("words"))
        .select("words")
    )
    return (
        sentences
        if skewed is None
        else sentences.union(_split_into_chunks(skewed, max_length))
    )


def merge_equivalent_items(
    rows: DataFrame, key: str, item: str, min_count: int
) -> tuple[Baskets, DataFrame]:
    """Merge items that occur in exactly the same baskets into one representative.

    Returns the merged baskets and an ``(a, b)`` mapping from each representative ``a`` to every
    item ``b`` it replaces. Items in fewer than ``min_count`` baskets are dropped. Sets of baskets
    are compared by a 128-bit hash.
    """
    basket_items = checkpoint(_select_key_item(rows, key, item).distinct())
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), "key")) for seed in (0, 1)), count("*")
    )
    items = basket_items.groupBy("item").agg(
        digest.alias("digest"), count("*").alias("n")
    )
    items = checkpoint(items.filter(col("n") >= min_count))
    representatives = prepare_lookup_table(
        items.groupBy("digest").agg(F.min("item").alias("a"))
    )
    equivalents = (
        items.join(representatives, "digest")
        .filter("a != item")
        .select("a", col("item").alias("b"))
    )
    deduplicated = basket_items.join(
        representatives, col("item") == col("a"), "left_semi"
    )
    return Baskets(deduplicated, "key", "item"), equivalents


def find_frequent_itemsets(
    rows: DataFrame, key: str, item: str, min_baskets: int, min_support: float
) -> DataFrame:
    """Return ``(items, n, support)`` for frequent itemsets of two or more items.

    Infrequent items are pruned first, since they cannot be in a frequent itemset. At most ``mean
    basket size / min_support`` items remain, which bounds every basket passed to FP-growth.
    """
    rows = _select_key_item(rows, key, item)
    total_baskets = rows.select("key").distinct().count()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets), 1
    )
    # An item's row count is an upper bound on its basket count, and is cheaper to compute.
    candidates = (
        rows.groupBy("item").count().filter(col("count") >= min_count).select("item")
    )
    baskets = checkpoint(
        keep_listed(rows, "item", candidates)
        .groupBy("key")
        .agg(collect_set("item").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    remaining_count = baskets.count()
    if remaining_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FP-growth uses ceil(support x baskets); subtracting 0.5 makes that exactly `min_count`.
        adjusted_support = (min_count - 0.5) / remaining_count
        fp_growth = FPGrowth(
            minSupport=adjusted_support,
            numPartitions=get_fixed_partition_count(rows.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        sort_array("items").alias("items"),
        col("freq").alias("n"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )


def _select_key_item(rows: DataFrame, key: str, item: str) -> DataFrame:
    return rows.select(col(key).alias("key"), col(item).alias("item"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("n"))


def _with_basket_size(rows: DataFrame, size_expr: Column) -> DataFrame:
    """Add a ``size`` column by evaluating the aggregate ``size_expr`` over each basket."""
    sizes = rows.groupBy(col("key").alias("_key")).agg(size_expr.alias("size"))
    return rows.join(
        prepare_lookup_table(sizes), col("key").eqNullSafe(col("_key"))
    ).drop("_key")


def _split_widest(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the items of the widest basket and the rows of all other baskets."""
    widest_key = prepare_lookup_table(
        wide.orderBy(desc("size"), "key").limit(1).select("key")
    )
    return wide.join(widest_key, "key", "left_semi").select("item"), wide.join(
        widest_key, "key", "left_anti"
    )


def _add_basket(pair_counts: DataFrame, items: DataFrame) -> DataFrame:
    """Increment the count of each existing pair whose items are both in ``items``."""
    item_flags = prepare_lookup_table(items.withColumn("held", lit(1)))
    return (
        pair_counts.join(item_flags.toDF("a", "holds_a"), "a", "left")
        .join(item_flags.toDF("b", "holds_b"), "b", "left")
        .selectExpr("a", "b", "n + coalesce(holds_a * holds_b, 0) AS n")
    )


def _pairs_by_chunk(wide: DataFrame, chunk_size: int) -> DataFrame:
    """Generate the item pairs of wide baskets by a self-join with one row per pair of chunks."""
    num_chunks = ceil(col("size") / chunk_size)
    chunks = (
        wide.groupBy("key", "size", pmod(xxhash64("item"), num_chunks).alias("piece"))
        .agg(collect_list("item").alias("items"))
        .withColumn("partner", explode(sequence(lit(0), num_chunks - 1)))
    )

    def build_join_side(first_col: str, second_col: str, items_alias: str) -> DataFrame:
        join_key = struct(
            "key", col(first_col).alias("first"), col(second_col).alias("second")
        )
        keyed = chunks.select(
            join_key.alias("meeting"), col("items").alias(items_alias)
        )
        return keyed.repartition(
            get_fixed_partition_count(wide.sparkSession), "meeting"
        )

    return (
        build_join_side("piece", "partner", "left")
        .join(build_join_side("partner", "piece", "right").hint("merge"), "meeting")
        .select(explode("left").alias("a"), "right")
        .select("a", explode("right").alias("b"))
        .filter(col("a") < col("b"))
    )


def _split_into_chunks(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Split baskets every ``chunk_size`` rows by ``place``, shuffling duplicates as counts."""
    counts = rows.groupBy(struct("key").alias("key"), "place", "item").count()
    with_offsets = with_running_total(
        checkpoint(counts), "key", ["place", "item"], col("count"), "end"
    )
    start = col("end") - col("count")
    end = col("end")
    chunk_start = col("cut")
    chunk_starts = sequence(start - start % chunk_size, end - 1, lit(chunk_size))
    copies = (
        (least(end, chunk_start + chunk_size) - greatest(start, chunk_start))
        .cast("int")
        .alias("copies")
    )
    runs = with_offsets.withColumn("cut", explode(chunk_starts)).select(
        "key", "cut", "end", "item", copies
    )
    sorted_runs = sort_array(collect_list(struct("end", "item", "copies")))
    words = flatten(
        transform(sorted_runs, lambda run: array_repeat(run.item, run.copies))
    )
    return (
        group_for_collect(runs, "key", "cut").agg(words.alias("words")).select("words")
    )
