"""Cluster near duplicates into connected components without materializing all pairwise links.

A cluster of n near duplicates has O(n^2) links, so each task emits only a link count and the
smallest reachable node for each of its nodes. The resulting star graphs are merged by alternating
large-star and small-star steps (Kiveris et al., 2014), with small-star extended to a union-find
over all edges in a task. The edge count never grows, and every step is materialized to shared
storage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cartlens.llm.joins import skew_safe_join
from cartlens.llm.tasks import prepare_session
from cartlens.sources.workspace import materialize

LINK_RESULTS_SCHEMA = "node long, parent long, links long"
_EDGES_AT_ONCE = 1 << 20


class LinkAccumulator:
    """Track components and link counts, weighted by ``copies``, for the ``nodes`` in one task."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at the given indices. Add each link only once."""
        np.add.at(self._links, self._ranks[left], self._copies[right])
        np.add.at(self._links, self._ranks[right], self._copies[left])
        self._roots = _union_pairs(self._roots, self._ranks[left], self._ranks[right])

    def findings(self) -> pa.Table:
        """Return one ``LINK_RESULTS_SCHEMA`` row for each node with at least one link."""
        columns = {
            "node": self._nodes,
            "parent": self._nodes[self._roots],
            "links": self._links,
        }
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def with_components(
    members: DataFrame,
    id_column: str,
    representatives: DataFrame,
    link_results: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``members``, joining on ``digest``.

    ``representatives`` maps each digest to a ``node``, the smallest id among its ``copies``.
    Copies count as linked to each other and inherit all links of their representative node.
    """
    link_results = materialize(link_results, "findings")
    link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(link_results.select("node", "parent")), "node", "left"
    )
    components = skew_safe_join(
        representatives.select("digest", "node", "copies"), linked_nodes, ["node"]
    ).select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("parent", "node").alias("component_id"),
    )
    return (
        skew_safe_join(members, components.filter("n_links > 0"), ["digest"])
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column) == col("component_id"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Input edges point from a ``node`` to a smaller ``parent``. The result has the same columns,
    with one row per non-root node.
    """
    edges = _merge_parents(edges.filter("node > parent"))
    while True:
        endpoints = edges.unionByName(edges.select(col("parent").alias("node")), True)
        internal_nodes = (
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("above"), count("*").alias("degree"))
            .filter("above IS NOT NULL AND degree > 1")
        )
        internal_nodes = materialize(
            internal_nodes.select(col("node").alias("parent"), "above"), "inner-nodes"
        )
        if internal_nodes.isEmpty():
            return edges
        with_grandparents = skew_safe_join(edges, internal_nodes, ["parent"])
        edges = _merge_parents(
            with_grandparents.select(
                "node", coalesce("above", "parent").alias("parent")
            )
        )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Run the small-star step, partitioning by larger endpoint so big stars do not cause skew."""
    prepare_session(edges.sparkSession)
    partitioned = edges.hint("rebalance", "node").sortWithinPartitions("node")
    return materialize(
        partitioned.mapInArrow(_contract_partition, "node long, parent long"), "stars"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_AT_ONCE:
            stars = _contract_to_stars(pa.Table.from_batches(buffer))
            # Carry over the last node, since it may have more edges in the next batch.
            buffer = [stars[-1:].cast(batch.schema)]
            yield stars[:-1]
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[
        _union_pairs(np.arange(len(nodes)), *node_indices.reshape(endpoints.shape))
    ]
    return pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
