"""Detect hot keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartlens.functions.conditions import first_match
from cartlens.functions.times import time_slot

# Keys are counted in a fixed number of hash buckets (slots) to bound the data shuffled and
# collected during skew detection. A salt bucket (lane) holds 1/_LANES of all rows, clamped between
# the minimum that justifies a task and the maximum that one task can sort in memory.
_SLOTS = 65_536
_LANES = 4_096
_MIN_LANE_ROWS, _MAX_LANE_ROWS = 500, 2_000_000


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_SLOTS)).cast("int")


class _SkewProfile:
    """The skewed hash buckets of a table for multiple key sets, computed in a single pass."""

    def __init__(self, df: DataFrame, key_sets: Sequence[Sequence[str]]) -> None:
        self._table = df
        self._key_sets = list(key_sets)

    def crowded(self, keys: Sequence[str]) -> list[Row]:
        """Return the hash buckets whose row count exceeds the median by more than ``lane_rows``."""
        return [
            row for row in self._crowded if row.key_set == self._key_sets.index(keys)
        ]

    @cached_property
    def _crowded(self) -> list[Row]:
        buckets = posexplode(array(*map(_hash_bucket, self._key_sets))).alias(
            "key_set", "slot"
        )
        rows_per_salt = least(F.sum("count") / _LANES, lit(_MAX_LANE_ROWS))
        bucket_counts = (
            self._table.select(buckets)
            .groupBy("key_set", "slot")
            .count()
            .groupBy("key_set")
            .agg(
                sort_array(collect_list(struct("count", "slot")), asc=False).alias(
                    "load"
                ),
                greatest(rows_per_salt, lit(_MIN_LANE_ROWS)).alias("lane_rows"),
            )
        )
        median = zeroifnull(get("load", _SLOTS // 2)["count"]).alias("median")
        return (
            bucket_counts.select("key_set", "lane_rows", "load", median)
            .select("key_set", "lane_rows", "median", inline("load"))
            .withColumn("excess", col("count") - col("median"))
            .filter("excess > lane_rows")
            .collect()
        )


class HotKeys:
    """Skew statistics for a table's ``keys``.

    Computed on first use with one scan of the key columns. The statistics only affect how rows
    are partitioned, so any table with a similar key distribution works as well as the exact one.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], profile: _SkewProfile | None = None
    ) -> None:
        self._table = df
        self._keys = keys
        self._census = profile or _SkewProfile(df, [keys])

    @classmethod
    def together(cls, df: DataFrame, *key_sets: Sequence[str]) -> list["HotKeys"]:
        """Create one ``HotKeys`` per key set, all sharing a single scan of ``df``."""
        profile = _SkewProfile(df, key_sets)
        return [cls(df, keys, profile) for keys in key_sets]

    @cached_property
    def _crowded(self) -> list[Row]:
        return self._census.crowded(self._keys)

    def exist(self) -> bool:
        """Return whether any key is hot."""
        return bool(self._crowded)

    def lanes(self) -> Column:
        """Return the salt bucket count for each row's key: a power of 4 if hot, otherwise 1."""
        buckets_by_num_salts: dict[int, list[int]] = {}
        for row in self._crowded:
            num_salts = 4 ** math.ceil(math.log(row.excess / row.lane_rows, 4))
            buckets_by_num_salts.setdefault(num_salts, []).append(row.slot)
        bucket = _hash_bucket(self._keys)
        cases = [
            (bucket.isin(buckets), lit(num_salts))
            for num_salts, buckets in buckets_by_num_salts.items()
        ]
        return first_match(cases).otherwise(1) if cases else lit(1)

    def with_periods(self, time_col: str) -> DataFrame:
        """Add a ``period`` column that splits hot keys into time ranges and is null for other keys.

        As in range partitioning, boundaries are randomly sampled timestamps, two per salt bucket.
        Each period thus holds about half a salt bucket, whether the rows span years or one minute.
        """
        if not self.exist():
            return self._table.withColumn("period", lit(None).cast("double"))
        is_hot = self.lanes() > 1
        timestamped_df = self._table.withColumn(
            "_time", time_slot(col(time_col), 1).cast("double")
        )
        fraction = 2 / self._crowded[0].lane_rows
        samples = (
            timestamped_df.filter(is_hot)
            .select("_time")
            .sample(fraction, seed=0)
            .collect()
        )
        splits = sorted(
            {-math.inf, 0.0, math.inf, *[ts for (ts,) in samples if ts is not None]}
        )
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_time", outputCol="period"
        ).transform(timestamped_df)
        return bucketed_df.withColumn("period", when(is_hot, col("period"))).drop(
            "_time"
        )
