"""Analysis of the tag co-occurrence graph.

A basket is the set of distinct non-null tags for an id, whether or not a matching question exists.
Two tags share an edge if they occur in the same basket, weighted by the number of such baskets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from forumscope.operators.baskets import (
    Baskets,
    Cooccurrence,
    find_frequent_itemsets,
    merge_equivalent_items,
)
from forumscope.operators.communities import detect_communities
from forumscope.operators.graph import Graph, connected_components
from forumscope.operators.joins import broadcast_if_small
from forumscope.operators.pagerank import pagerank
from forumscope.plans.normalize import drop_null_tags


def tag_graph(tags: DataFrame) -> Graph:
    """Build the tag graph, storing wide baskets as cliques instead of expanding them into edges."""
    baskets = _baskets(tags)
    cliques = (
        None if baskets.wide is None else baskets.wide.toDF("clique", "node", "size")
    )
    return Graph(baskets.short_pair_counts().toDF("a", "b", "weight"), cliques)


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Return each co-occurring tag pair with its shared basket count ``n`` and association metrics.

    ``jaccard`` divides ``n`` by the number of baskets with either tag. ``lift`` divides it by the
    count expected if the tags were independent.
    """
    counts = _baskets(tags).cooccurrence()
    n = col("n")
    uses_a = col("uses_a")
    uses_b = col("uses_b")
    return _pairs_with_item_counts(counts).select(
        col("a").alias("tag_a"),
        col("b").alias("tag_b"),
        n,
        (n / (uses_a + uses_b - n)).alias("jaccard"),
        (n * float(counts.total) / (uses_a.cast("double") * uses_b)).alias("lift"),
    )


def tag_pagerank(tags: DataFrame) -> DataFrame:
    """Return non-isolated tags' weighted degree and PageRank as ``(tag, strength, centrality)``."""
    return pagerank(tag_graph(tags)).withColumnRenamed("node", "tag")


def tag_communities(tags: DataFrame) -> DataFrame:
    """Detect communities of densely connected tags, returning ``(tag, strength, community)``.

    Each community is labelled with its first tag.
    """
    return detect_communities(tag_graph(tags)).toDF("tag", "strength", "community")


def tag_families(
    tags: DataFrame, min_baskets: int = 2, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return the connected components over strong edges as ``(tag, family, family_size)``.

    A strong edge has at least ``min_baskets`` shared baskets and a Jaccard similarity of at least
    ``min_jaccard``. Each family is labelled with its first tag and may be a singleton.

    Before generating pairs from wide baskets, tags too rare for a strong edge are pruned and tags
    that always co-occur are merged into one representative. Neither step changes the result.
    """
    baskets, equivalent_pairs = _baskets(tags), None
    if baskets.wide is not None:
        baskets, equivalent_pairs = merge_equivalent_items(
            drop_null_tags(tags), "id", "tag", min_baskets
        )
    intersection_size = col("n")
    union_size = col("uses_a") + col("uses_b") - col("n")
    is_strong = (
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    strong_edges = (
        _pairs_with_item_counts(baskets.cooccurrence(min_baskets))
        .filter(is_strong)
        .select("a", "b")
    )
    components = connected_components(
        strong_edges
        if equivalent_pairs is None
        else strong_edges.union(equivalent_pairs)
    )
    all_tags = drop_null_tags(tags).select("tag").distinct()
    return all_tags.join(components, col("tag") == col("node"), "left").select(
        "tag",
        coalesce("group", "tag").alias("family"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def frequent_tag_sets(
    tags: DataFrame, min_baskets: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return all frequent itemsets of two or more tags as ``(tags, n, support)``."""
    itemsets = find_frequent_itemsets(
        drop_null_tags(tags), "id", "tag", min_baskets, min_support
    )
    return itemsets.withColumnRenamed("items", "tags")


def _baskets(tags: DataFrame) -> Baskets:
    return Baskets(drop_null_tags(tags), "id", "tag")


def _pairs_with_item_counts(counts: Cooccurrence) -> DataFrame:
    item_counts = broadcast_if_small(counts.items)
    return counts.pairs.join(item_counts.toDF("a", "uses_a"), "a").join(
        item_counts.toDF("b", "uses_b"), "b"
    )
