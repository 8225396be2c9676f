"""Helpers for joining a corpus to derived tables while shuffling as little text as possible."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
)

from cartlens.operators.joins import lookup_join
from cartlens.operators.sizing import estimated_bytes
from cartlens.sources.workspace import materialize

# Matches Spark's default spark.sql.autoBroadcastJoinThreshold, using the same size estimate.
BROADCAST_BYTES = 10 << 20

# The Bloom filter has 2^13 to 2^23 64-bit cells (at most 64 MiB). A key's highest bits select its
# cell, and the six bits at each probe offset select a bit within that cell.
_CELL_BITS = range(13, 24)
_PROBES = (16, 22, 28, 34)


def skew_safe_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``side`` using null-safe equality.

    ``side`` is materialized first. It is broadcast if its files total at most ``BROADCAST_BYTES``,
    and shuffled with the hot keys salted otherwise.
    """
    side = materialize(side, "side")
    if estimated_bytes(side) > BROADCAST_BYTES:
        return lookup_join(rows, side, keys, how)
    conditions = [rows[key].eqNullSafe(side[key]) for key in keys]
    joined = rows.join(broadcast(side), conditions, how)
    return (
        joined.drop(*[side[key] for key in keys])
        if how in ("left", "inner")
        else joined
    )


class KeyFilter:
    """A broadcast Bloom filter over a column of 64-bit hashes, for prefiltering rows before a join.

    It has no false negatives. Its size is capped, so a very large number of keys only increases
    the false positive rate.
    """

    def __init__(self, hashes: DataFrame) -> None:
        key = hashes[0]
        index_bits = int(
            np.clip((8 * hashes.count()).bit_length(), _CELL_BITS[0], _CELL_BITS[-1])
        )
        mask = lit(0).cast("long")
        for offset in _PROBES:
            bit = shiftrightunsigned(key, offset).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
        cell_masks = (
            hashes.groupBy(shiftrightunsigned(key, 64 - index_bits))
            .agg(bit_or(mask))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        self._shift = 64 - index_bits
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be present."""
        keys = hashes.view(np.uint64)
        cells = self._cells.value[(keys >> self._shift).view(np.int64)]
        indices = np.flatnonzero(cells)
        for offset in _PROBES:
            indices = indices[
                (cells[indices] >> ((keys[indices] >> offset) & 63)) & 1 == 1
            ]
        return indices
