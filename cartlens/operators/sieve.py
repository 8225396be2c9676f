"""Bloom filter that separates out most non-matching rows without shuffling them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Blocked Bloom filter of at most 2**20 longs, where each key sets four bits in a single long. The
# false positive rate is under 1% at four million keys and about 10% at thirteen million.
_WORD_BITS = 20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other`` and rows whose key definitely is not.

    The split depends only on the key and is null-safe. Only the filter is broadcast, and its
    size is bounded regardless of the number of keys.
    """
    if df.select(*keys).dtypes != other.select(*keys).dtypes:
        # Equal values of different types have different hashes.
        return df, df.limit(0)

    digest = col("_digest")
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(digest, 64 - _WORD_BITS)
    bit_positions = [
        shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    probe_df, build_df = (
        side.withColumn("_digest", xxhash64(*keys)) for side in (df, other)
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = probe_df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)

    def filter_rows(condition: Column) -> DataFrame:
        return joined_df.filter(condition).drop("_digest", "_word", "_bits")

    return filter_rows(might_match), filter_rows(~might_match)
