"""Weighted PageRank on an undirected graph.

The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration (Golub
and Varga, 1961) applies: each iteration extrapolates the power iteration update away from the state
two iterations back. The iteration count is known in advance: 32 with the default settings, compared
with 110 for power iteration.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from forumscope.limits import NODE_LINKS
from forumscope.operators.graph import Graph, to_symmetric_arcs, node_strengths
from forumscope.operators.joins import prepare_lookup_table
from forumscope.sessions import create_iterative_session, get_fixed_partition_count
from forumscope.sources.workspace import checkpoint, stage

STEPS_PER_CHECKPOINT = 8
MIN_TASK_ARCS = 30_000


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 2e-8) -> DataFrame:
    """Return ``(node, strength, centrality)`` for each non-isolated node. Centralities sum to 1.

    The initial error is reduced by a factor of ``tolerance``. Arcs are partitioned once, so each
    iteration shuffles only per-node partial sums.
    """
    spark = graph.links.sparkSession
    arcs = checkpoint(to_symmetric_arcs(graph.links))
    node_cols = {
        "id": monotonically_increasing_id(),
        "salts": ceil(col("degree") / NODE_LINKS.of(arcs)),
    }
    nodes = stage(node_strengths(arcs, graph.cliques).withColumns(node_cols))
    node_count, total_strength, arc_count, max_salts = nodes.agg(
        count("*"), F.sum("strength"), F.sum("degree"), F.max("salts")
    ).first()
    if not node_count:
        return nodes.select("node", "strength", lit(0.0).alias("centrality"))

    iterative_session = create_iterative_session(
        spark,
        min(get_fixed_partition_count(spark), math.ceil(arc_count / MIN_TASK_ARCS)),
    )
    walk = _RandomWalk(
        iterative_session, arcs, graph.cliques, nodes, has_hubs=max_salts > 1
    )
    teleport = (1 - damping) / node_count
    initial_rank = teleport + damping * col("strength") / total_strength
    initial_cols = {
        "centrality": initial_rank,
        "earlier": initial_rank,
        "overshoot": lit(1.0),
    }
    # The relaxation factor is a column, not a literal, so all iterations reuse the generated code.
    relaxation = col("overshoot")
    power_update = teleport + damping * col("inflow")
    update_cols = {
        "centrality": relaxation * power_update + (1 - relaxation) * col("earlier"),
        "earlier": col("centrality"),
        "overshoot": 4
        / (4 - damping**2 * when(relaxation == 1, 2).otherwise(relaxation)),
    }
    state = stage(nodes.withColumns(initial_cols), iterative_session)
    for steps_left in reversed(range(_iteration_count(damping, tolerance))):
        state = walk.with_inflow(state).withColumns(update_cols)
        if steps_left % STEPS_PER_CHECKPOINT == 0:
            state = stage(state, iterative_session if steps_left else spark)
    return nodes.join(state, "id").select("node", "strength", "centrality")


class _RandomWalk:
    """Applies one random walk step to a state DataFrame with one row per node ``id``."""

    def __init__(
        self,
        session: SparkSession,
        arcs: DataFrame,
        cliques: DataFrame | None,
        nodes: DataFrame,
        has_hubs: bool,
    ):
        targets = nodes.selectExpr("node AS other", "id AS target")
        transitions = (
            arcs.join(nodes, "node")
            .join(targets, "other")
            .selectExpr(
                "id",
                "pmod(hash(target), salts) salt",
                "target",
                "weight / strength share",
            )
        )
        # Zero-weight self-loops propagate each node's state to the next iteration.
        transitions = transitions.union(
            nodes.selectExpr("id", "0", "id AS target", "0.0")
        )
        state_cols = ("salts", "centrality", "earlier", "overshoot")
        self._sums = [
            expr(f"max(if(share = 0, {name}, null)) AS {name}") for name in state_cols
        ]
        self._sums.append(expr("sum(share * centrality) AS inflow"))
        self._keys = ["id", "salt"] if has_hubs else ["id"]
        self._flows = checkpoint(stage(transitions, session).repartition(*self._keys))
        self._cliques = None
        if cliques is not None:
            members = cliques.join(nodes, "node").select("clique", "id", "strength")
            self._cliques = stage(members, session)

    def with_inflow(self, state: DataFrame) -> DataFrame:
        """Add ``inflow``, the sum of each node's incoming centrality contributions."""
        if "salt" in self._keys:
            state = state.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
        contribs = self._flows.join(state.hint("shuffle_hash"), self._keys)
        state = (
            contribs.groupBy("target")
            .agg(*self._sums)
            .withColumnRenamed("target", "id")
        )
        return state if self._cliques is None else self._add_cliques(checkpoint(state))

    def _add_cliques(self, state: DataFrame) -> DataFrame:
        """Add the contributions of all other clique members to each member's ``inflow``."""
        contribs = self._cliques.join(state, "id").withColumn(
            "sent", expr("centrality / strength")
        )
        clique_totals = prepare_lookup_table(
            contribs.groupBy("clique").agg(F.sum("sent").alias("pooled"))
        )
        clique_inflow = (
            contribs.join(clique_totals, "clique")
            .groupBy("id")
            .agg(expr("sum(pooled - sent) gained"))
        )
        total_inflow = col("inflow") + coalesce("gained", lit(0.0))
        return stage(
            state.join(clique_inflow, "id", "left")
            .withColumn("inflow", total_inflow)
            .drop("gained")
        )


def _iteration_count(damping: float, tolerance: float) -> int:
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    return math.ceil(math.log(tolerance / 2, convergence_rate))
