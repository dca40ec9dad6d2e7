"""Undirected, weighted graphs, and node contraction for finding groups in them.

The graph stays distributed throughout. Every step is a many-to-one join or an aggregation with a
map-side combine, so the edges of a high-degree node do not all end up in one task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from forumscope.sources.workspace import checkpoint, stage


class Graph(NamedTuple):
    """An undirected graph whose ``links`` table has one ``(a, b, weight)`` row per edge.

    ``cliques`` optionally holds ``(clique, node, size)`` rows. A clique adds 1 to the weight of
    every pair of its nodes, and is stored by membership because it has too many pairs to list.
    """

    links: DataFrame
    cliques: DataFrame | None = None


def to_symmetric_arcs(links: DataFrame) -> DataFrame:
    """Expand each link into two ``(node, other, weight)`` arcs, one per direction."""
    return links.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")


def node_strengths(arcs: DataFrame, cliques: DataFrame | None = None) -> DataFrame:
    """Return ``(node, strength, degree)``: total weight and number of arcs and cliques per node."""
    weights = arcs.select("node", "weight")
    if cliques is not None:
        weights = weights.union(cliques.select("node", col("size") - 1))
    return weights.groupBy("node").agg(
        F.sum("weight").alias("strength"), count("*").alias("degree")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, group, size)`` per linked node; ``group`` is its component's minimum node."""
    return _name_groups(component_labels(links))


def component_labels(links: DataFrame) -> DataFrame:
    """Label every node of the ``(a, b)`` links with an arbitrary node from its component.

    Returns ``(node, group)`` rows. In each iteration, every node merges into the neighbour with the
    smallest hash (Bögeholz et al., 2020). The graph shrinks by a constant factor each time,
    even if it is one long chain.
    """
    arcs = checkpoint(to_symmetric_arcs(links.withColumn("weight", lit(1))))
    nodes = arcs.select("node").distinct()
    merges = []
    while not arcs.isEmpty():
        seed = lit(len(merges))
        node_rank, other_rank = (
            struct(xxhash64(seed, endpoint).alias("draw"), col(endpoint).alias("node"))
            for endpoint in ("node", "other")
        )
        representative = F.min(least(node_rank, other_rank))["node"].alias("group")
        merges.append(stage(arcs.groupBy("node").agg(representative)))
        arcs = checkpoint(merge_nodes(arcs, merges[-1]).filter("node != other"))
    return _compose_merges(nodes, merges)


def merge_nodes(arcs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract nodes by their ``(node, group)`` assignments and return the arcs between groups.

    Arcs within a group become a single self-loop.
    """
    return (
        arcs.join(assignments, "node")
        .join(assignments.toDF("other", "other_group"), "other")
        .groupBy("group", "other_group")
        .agg(F.sum("weight"))
        .toDF("node", "other", "weight")
    )


def named_groups(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Return ``(node, group, size)`` after all ``merges``, labelling groups by smallest node."""
    return _name_groups(_compose_merges(nodes, merges))


def _compose_merges(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    groups = merges[0] if merges else nodes.select("node", col("node").alias("group"))
    for assignments in merges[1:]:
        groups = groups.join(assignments.toDF("group", "merged"), "group", "left")
        groups = groups.select("node", coalesce("merged", "group").alias("group"))
    return checkpoint(groups)


def _name_groups(groups: DataFrame) -> DataFrame:
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return groups.join(stage(labels), "group").select(
        "node", col("name").alias("group"), "size"
    )
