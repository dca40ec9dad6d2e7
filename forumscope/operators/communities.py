"""Community detection by modularity optimisation.

In each iteration, every node merges into the higher-strength neighbour with the largest modularity
gain, and the groups become the next iteration's nodes, as in the Louvain method (Blondel et al.,
2008). Simultaneous moves can cancel out, so an iteration is accepted only if modularity increases,
and the fraction of nodes allowed to move is halved after an iteration with too little gain.

Cliques are never expanded into edges. A clique with ``n`` and ``m`` members in two groups links
them with weight ``n x m``, so one count per clique and group gives exact weights and modularity.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from forumscope.operators.graph import (
    Graph,
    to_symmetric_arcs,
    connected_components,
    merge_nodes,
    named_groups,
)
from forumscope.sources.workspace import checkpoint, stage

# A node does not move if the total gain of moves into it is at least this multiple of its own gain.
FOLLOWING_TO_STAY = 4


def detect_communities(graph: Graph, min_gain: float = 0.02) -> DataFrame:
    """Return ``(node, strength, group)`` per linked node; ``group`` is the group's smallest node.

    Stops once neither the estimated nor the actual gain of an iteration exceeds ``min_gain`` times
    the current modularity. The result never has negative modularity, and no group spans multiple
    connected components.
    """
    members = None if graph.cliques is None else graph.cliques.withColumn("n", lit(1))
    base_level = level = _Level(to_symmetric_arcs(graph.links), members)
    merges, sample_modulus = [], 1
    for seed in itertools.count():
        moves = stage(level.best_moves())
        num_moves, estimated_gain = moves.agg(count("gain"), F.sum("gain")).first()
        if num_moves < sample_modulus:
            break
        is_sampled = pmod(xxhash64(lit(seed), "node"), lit(sample_modulus)) == 0
        group = when(is_sampled, col("target")).otherwise(col("node"))
        assignments = moves.select("node", group.alias("group"))
        next_level = level.merged(assignments)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            merges.append(assignments)
            level = next_level
        gain_threshold = min_gain * max(level.modularity, 0.0)
        if gain <= gain_threshold:
            sample_modulus *= 2
            if estimated_gain / sample_modulus <= gain_threshold:
                break
    groups = (
        named_groups(base_level.sizes, merges)
        if level.modularity >= 0
        else base_level.components()
    )
    return base_level.sizes.join(groups, "node").select("node", "strength", "group")


class _Level:
    """A coarsened graph whose nodes are the groups found so far.

    ``members`` has ``(clique, node, size, n)`` rows, where ``n`` of the clique's ``size`` original
    nodes are in the group. ``sizes`` has each group's ``strength`` and internal weight, ``inside``.
    """

    def __init__(self, arcs: DataFrame, members: DataFrame | None):
        self._arcs = checkpoint(arcs)
        self._members = None if members is None else stage(members)
        weights = self._arcs.selectExpr(
            "node", "weight", "if(node = other, weight, 0) AS inside"
        )
        if members is not None:
            weights = weights.union(
                self._members.selectExpr("node", "n * (size - 1)", "n * (n - 1)")
            )
        agg_exprs = F.sum("weight").alias("strength"), F.sum("inside").alias("inside")
        self.sizes = stage(weights.groupBy("node").agg(*agg_exprs))
        total, internal_weight, sum_of_squares = self.sizes.agg(
            F.sum("strength"), F.sum("inside"), F.sum(F.pow("strength", 2))
        ).first()
        self._total = float(total or 1)
        self.modularity = (
            internal_weight / total - sum_of_squares / total**2 if total else 0.0
        )

    def merged(self, assignments: DataFrame) -> "_Level":
        """Build the next level by merging nodes according to ``(node, group)`` assignments."""
        members = self._members
        if members is not None:
            totals = (
                members.join(assignments, "node")
                .groupBy("clique", "group", "size")
                .agg(F.sum("n"))
            )
            members = totals.toDF("clique", "node", "size", "n")
        return _Level(merge_nodes(self._arcs, assignments), members)

    def best_moves(self) -> DataFrame:
        """Return ``(node, target, gain)`` with each node's best higher-strength neighbour.

        If no move gains enough, ``target`` is the node itself and ``gain`` is null.
        """
        arcs = self._arcs
        if self._members is not None:
            self_loops = self._members.select("node", "node", lit(0))
            arcs = arcs.union(self_loops).union(self._clique_arcs())
            arcs = arcs.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        best_arcs = stage(
            self._best_arcs(arcs).select("node", "move.other", "move.gain")
        )
        incoming_gains = (
            best_arcs.filter("gain > 0")
            .groupBy("other")
            .sum("gain")
            .toDF("node", "following")
        )
        should_move = col("gain") > coalesce("following", lit(0.0)) / FOLLOWING_TO_STAY
        return best_arcs.join(incoming_gains, "node", "left").select(
            "node",
            when(should_move, col("other")).otherwise(col("node")).alias("target"),
            when(should_move, col("gain")).alias("gain"),
        )

    def components(self) -> DataFrame:
        """Return connected components as ``(node, group)``. Their modularity is never negative."""
        arcs = self._arcs if self._members is None else self._arcs.union(self._offers())
        return connected_components(arcs.toDF("a", "b", "weight"))

    def _best_arcs(self, arcs: DataFrame) -> DataFrame:
        """Return ``(node, move)`` for each node's best arc to a higher-strength neighbour.

        ``move`` is a struct with the modularity ``gain`` and the arc's ``other`` endpoint.
        """
        strengths = self.sizes.select("node", "strength")
        with_strengths = arcs.join(strengths, "node").join(
            strengths.toDF("other", "other_strength"), "other"
        )
        strength = col("strength")
        other_strength = col("other_strength")
        gain = 2 * (
            col("weight") / self._total
            - (strength / self._total) * (other_strength / self._total)
        )
        # Only move towards higher strength (ties broken by hash), so two nodes cannot swap groups.
        is_eligible = (other_strength > strength) | (
            (other_strength == strength) & (xxhash64("other") > xxhash64("node"))
        )
        move = when(is_eligible, struct(gain.alias("gain"), xxhash64("other"), "other"))
        return with_strengths.groupBy("node").agg(F.max(move).alias("move"))

    def _offers(self) -> DataFrame:
        """Return candidate arcs from every group in a clique to that clique's hubs.

        The hubs are the groups with the highest ``n / strength``, ``n`` and ``strength``.
        """

        def argmax(metric: Column) -> Column:
            return F.max(
                struct(metric.alias("by"), "strength", xxhash64("node"), "node", "n")
            )

        n = col("n").cast("double")
        strength = col("strength").cast("double")
        hubs = (
            self._members.join(self.sizes, "node")
            .groupBy("clique")
            .agg(array(*map(argmax, (n / strength, n, strength))).alias("hubs"))
            .select("clique", explode("hubs").alias("hub"))
            .selectExpr("clique", "hub.node AS other", "hub.n AS m")
            .distinct()
        )
        return _sum_arc_weights(self._members.join(stage(hubs), "clique"))

    def _clique_arcs(self) -> DataFrame:
        """Return each group's best candidate arc, weighted over all cliques its endpoints share."""
        best_arcs = stage(self._best_arcs(self._offers()).select("node", "move.other"))
        targets = self._members.selectExpr("clique", "node AS other", "n AS m")
        return _sum_arc_weights(
            self._members.join(best_arcs, "node").join(targets, ["clique", "other"])
        )


def _sum_arc_weights(group_pairs: DataFrame) -> DataFrame:
    return group_pairs.groupBy("node", "other").agg(
        F.sum(col("n") * col("m")).alias("weight")
    )
