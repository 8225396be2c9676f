"""Weighted PageRank: the stationary distribution of a random walk with teleportation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl2

from cartlens.operators.joins import lookup_join
from cartlens.operators.skew import HotKeys
from cartlens.sources.workspace import materialize

_CHECKPOINT_INTERVAL = 8
# Self-loop probability of the teleport node. The exact value does not affect the result, but
# without a self-loop a graph of only dangling nodes would oscillate and never converge.
_HOVERING = 0.25


def walk_scores(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Nodes must be non-null.

    ``edges`` has one row per ``source`` and ``target`` with its ``weight``. With probability
    ``damping`` the walk follows an edge chosen in proportion to its weight. Otherwise, and always
    from a dangling node, it teleports to a uniformly chosen node.

    Teleports go through a virtual null node. This makes each iteration a single join and sum that
    keeps the total at 1, so scores converge at the graph's mixing rate. Scores are checkpointed to
    the shared workspace every few iterations until their L1 change is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_steps(nodes, edges, damping, num_nodes), "walk-steps")
    hot_keys = HotKeys(transitions, ["source"])
    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    residual = 1.0
    while residual > tolerance:
        previous = scores
        for _ in range(_CHECKPOINT_INTERVAL):
            joined_df = lookup_join(
                transitions,
                scores.toDF("source", "score"),
                ["source"],
                "inner",
                hot_keys,
            )
            scores = joined_df.groupBy("node").agg(expr("sum(score * chance) AS score"))
        scores = materialize(scores, "walk-scores")
        deltas = (
            scores.union(previous.select("node", -col("score")))
            .groupBy("node")
            .sum("score")
        )
        residual = deltas.agg(F.sum(F.abs("sum(score)"))).first()[0] or 0.0
    node_scores = scores.filter("node IS NOT NULL")
    return node_scores.withColumn(
        "score", col("score") / node_scores.agg(F.sum("score")).scalar()
    )


def _steps(
    nodes: DataFrame, edges: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Build the transition probabilities (``chance``) from each ``source`` to each ``node``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", damping * col("weight") / col("outgoing")
    )
    teleport = lit(None)
    sources = nodes.select(col("node").alias("source")).join(
        out_weights, "source", "left"
    )
    to_teleport = sources.select(
        "source", teleport, nvl2("outgoing", lit(1 - damping), lit(1.0))
    )
    from_teleport = nodes.select(teleport, "node", lit((1 - _HOVERING) / num_nodes))
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        teleport, teleport, lit(_HOVERING)
    )
    transitions = (
        edge_transitions.union(to_teleport).union(from_teleport).union(self_loop)
    )
    return transitions.toDF("source", "node", "chance").hint("rebalance")
