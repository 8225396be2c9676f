"""Near-duplicate detection for embeddings: an error-bounded int8 prefilter, then exact cosines.

A unit vector u is represented as ``scale * codes + e``, with int8 codes and the L2 norm of e as
its ``error``. By Cauchy-Schwarz, the dot product of two quantised vectors differs from their cosine
by at most ``error_u + error_v + error_u * error_v``, so the prefilter has no false negatives.

The distinct vectors of each label are hash-partitioned into tiles. Each tile pair is a fixed-size
unit of work, regardless of the label's size. Only quantised vectors are shuffled for the prefilter;
full vectors are joined back for the few candidates that may reach the threshold. As in any exact
search without an index, the work is quadratic in a label's size, so labels should be clusters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cartlens.llm import ragged
from cartlens.llm.classes import LINK_RESULTS_SCHEMA, LinkAccumulator, with_components
from cartlens.llm.joins import skew_safe_join
from cartlens.llm.tasks import prepare_session
from cartlens.sources.workspace import materialize

_CANDIDATES_SCHEMA = "space long, low int, high int, tile int, node long"
_CELLS_AT_ONCE = 1 << 19
# Well above the float64 rounding error incurred when computing the bound itself.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``scales[:, None] * codes``, with residual norms ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 4096
) -> DataFrame:
    """Link vectors with the same ``label`` and float64 cosine similarity of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``, and ignores other columns. Returns one row per
    id: ``n_links`` counts the directly linked vectors, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for the row with that id.

    A vector has no links if it or its label is null, if it is empty or zero, or if it has a null
    or non-finite element. Vectors of different dimensions are not compared, and identical ones
    always link. Rows with a null id are ignored. Duplicate ids are resolved to the valid row with
    the greatest label and vector. Empty input returns no rows.
    """
    prepare_session(vectors.sparkSession)
    hashed_vectors = materialize(_usable_vectors(vectors), "vectors")
    distinct_vectors = materialize(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("row").alias("row"),
        )
        .select("digest", "node", "copies", "row.*"),
        "distinct-vectors",
    )
    candidates = (
        _tile_pairs(distinct_vectors, tile_rows)
        .groupBy("space", "low", "high")
        .applyInArrow(
            lambda tiles: _screen_candidates(tiles, threshold), _CANDIDATES_SCHEMA
        )
    )
    links = (
        candidates.join(distinct_vectors.select("node", "copies", "embedding"), "node")
        .groupBy("space", "low", "high")
        .applyInArrow(
            lambda rows: _verify_candidates(rows, threshold), LINK_RESULTS_SCHEMA
        )
    )
    components = with_components(
        hashed_vectors.select("vec_id", "digest"), "vec_id", distinct_vectors, links
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in float64, avoiding intermediate overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8 with per-vector scales and compute the quantisation errors."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(vectors - scales[:, None] * codes, axis=1)
    )


def candidate_pairs(
    vectors: QuantisedVectors, split: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose cosine similarity may reach ``threshold``.

    Rows before ``split`` are paired with the remaining rows or, if none remain, with each other.
    """
    codes, scales, errors = vectors
    # BLAS has no int8 matmul. Float results are exact as long as the integers fit the mantissa.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    batch_size = max(1, _CELLS_AT_ONCE // len(codes))
    for start in range(0, split, batch_size):
        left = slice(start, min(start + batch_size, split))
        right = slice(start if split == len(codes) else split, None)
        upper_bound = (codes[left] @ codes[right].T) * np.outer(
            scales[left], scales[right]
        )
        upper_bound += np.outer(1 + errors[left], 1 + errors[right]) - 1
        left_idx, right_idx = np.nonzero(upper_bound >= threshold - _ROUNDING_TOLERANCE)
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _usable_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per id, with its label and vector as ``row`` and their 128-bit ``digest``."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest = array(*[xxhash64(lit(seed), "row") for seed in range(2)])
    return (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(when(is_valid, struct("label", "embedding"))).alias("row"))
        .withColumn("digest", when(col("row").isNotNull(), digest))
    )


def _tile_pairs(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Build quantised tiles and replicate each for every tile pair ``low <= high`` it belongs to.

    Vectors with the same label and dimensions form a ``space``, identified by their smallest id.
    """
    with_dimensions = distinct_vectors.withColumn("dimensions", size("embedding"))
    spaces = with_dimensions.groupBy("label", "dimensions").agg(
        F.min("node").alias("space"),
        ceil(count("*") / tile_rows).cast("int").alias("tiles"),
    )
    tiles = (
        skew_safe_join(with_dimensions, spaces, ["label", "dimensions"], "inner")
        .withColumn("tile", pmod(xxhash64("node"), "tiles").cast("int"))
        .select("space", "tiles", "tile", "node", "embedding")
        .groupBy("space", "tile")
        .applyInArrow(
            _pack_tile,
            "space long, tiles int, tile int, "
            "nodes binary, codes binary, scales binary, errors binary",
        )
    )
    other_tile = explode(sequence(lit(0), col("tiles") - 1))
    return tiles.withColumn("other", other_tile).withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )


def _unit_embeddings(rows: pa.Table) -> np.ndarray:
    return unit_vectors(ragged.from_lists(rows["embedding"])[0].reshape(len(rows), -1))


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {
        "nodes": rows["node"].to_numpy(),
        **quantise(_unit_embeddings(rows))._asdict(),
    }
    keys = {name: rows[name][:1] for name in ("space", "tiles", "tile")}
    return pa.table(
        keys | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _screen_candidates(tiles: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes that have a candidate match within one tile or across a tile pair."""
    nodes, offsets = ragged.from_binary(tiles["nodes"], np.int64)
    vectors = QuantisedVectors(
        ragged.from_binary(tiles["codes"], np.int8)[0].reshape(len(nodes), -1),
        ragged.from_binary(tiles["scales"], np.float64)[0],
        ragged.from_binary(tiles["errors"], np.float64)[0],
    )
    is_candidate = np.zeros(len(nodes), bool)
    for left_idx, right_idx in candidate_pairs(vectors, offsets[1], threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    keys = tiles.select(["space", "low", "high", "tile"]).take(
        ragged.parent_indices(offsets)[is_candidate]
    )
    return keys.append_column("node", pa.array(nodes[is_candidate]))


def _verify_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs by exact cosine. Regenerating pairs is cheaper than shuffling them."""
    rows = rows.sort_by("tile")
    vectors = _unit_embeddings(rows)
    accumulator = LinkAccumulator(rows["node"].to_numpy(), rows["copies"].to_numpy())
    split = ragged.run_offsets(rows["tile"].to_numpy())[1]
    batch_size = max(1, _CELLS_AT_ONCE // vectors.shape[1])
    for left_idx, right_idx in candidate_pairs(quantise(vectors), split, threshold):
        for start in range(0, len(left_idx), batch_size):
            left = left_idx[start : start + batch_size]
            right = right_idx[start : start + batch_size]
            is_match = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold
            accumulator.add(left[is_match], right[is_match])
    return accumulator.findings()
