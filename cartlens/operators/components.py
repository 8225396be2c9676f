"""Connected components using Boruvka-style graph contraction.

In each iteration every node selects a neighbour as its parent, nodes that lead to the same root
are merged, and only edges between different merged nodes remain. A star collapses in one iteration
and a chain shrinks to about a quarter of its length, so the iteration count is logarithmic in the
longest chain and each iteration processes a fraction of the previous one's data. Every iteration
is materialized to the shared workspace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from cartlens.operators.joins import lookup_join
from cartlens.operators.skew import HotKeys
from cartlens.sources.workspace import materialize

_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected by the undirected edges ``(a, b)``.

    Each component is identified by an arbitrary member node. Self-loops are ignored.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_contract_neighbours(edges, seed=len(mappings)), "merges")
        contracted = edges
        for endpoint in "ab":
            contracted = _relabel_nodes(
                contracted, mapping, endpoint, HotKeys(edges, [endpoint])
            )
        edges = materialize(_normalize_edges(contracted), "edges")
        mappings.append(mapping)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, components, "component")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a nearby representative ``component`` node.

    A node's parent is its neighbour with the smallest hash. Following parent pointers ends, almost
    always within a few hops, at two nodes that point to each other; the smaller is the root. A path
    that has not reached its root stays within its component and is resolved in a later iteration.
    """
    adjacency = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    priority = struct(xxhash64("neighbour", lit(seed)), "neighbour")
    parents = adjacency.groupBy("node").agg(F.min(priority)["neighbour"].alias("pick"))
    mapping = parents.select("node", least("node", "pick").alias("component"))
    pointers = parents.withColumnRenamed("pick", "component")
    hot_keys = HotKeys(pointers, ["component"])
    for _ in range(_POINTER_JUMPS):
        mapping = _relabel_nodes(pointers, mapping, "component", hot_keys)
    return mapping


def _relabel_nodes(
    df: DataFrame, components: DataFrame, node_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    joined_df = lookup_join(df, labels, [node_col], hot=hot_keys)
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
