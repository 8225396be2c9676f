"""Join a large table with skewed keys to a dimension table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cartlens.operators.sieve import split_by_bloom_filter
from cartlens.operators.sizing import fits_broadcast
from cartlens.operators.skew import HotKeys


def lookup_join(
    rows: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension table without hot keys, using null-safe equality.

    A dimension under Spark's broadcast threshold is joined directly. Otherwise, hot keys are
    salted: their rows are spread across salt buckets and their dimension rows replicated to each.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass the ``hot`` keys of a materialized upstream table.
    """
    hot = hot or HotKeys(rows, keys)
    if fits_broadcast(dim_df) or not hot.exist():
        return _null_safe_join(rows, dim_df, keys, how)

    # Unlike a random salt, this one is deterministic across task retries. The partition ID
    # spreads identical rows, and two non-key columns spread the rows within a partition.
    salt_cols = [name for name in rows.columns if name not in keys][:2]
    salted_df, replicated_df = salt_join_inputs(
        rows, dim_df, hot.lanes(), spark_partition_id(), *salt_cols
    )
    return _null_safe_join(salted_df, replicated_df, [*keys, "_lane"], how).drop(
        "_lane"
    )


def salt_join_inputs(
    rows: DataFrame, dim_df: DataFrame, num_salts: Column, *salt_cols: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_lane`` salt hashed from ``salt_cols`` and replicate ``dim_df`` per salt value."""
    return (
        rows.withColumn("_lane", pmod(xxhash64(*salt_cols), num_salts).cast("int")),
        dim_df.withColumn("_lane", explode(sequence(lit(0), num_salts - 1))),
    )


def _null_safe_join(
    rows: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_dimension_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(other)) for key, other in aliases.items()]
    return rows.join(dim_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to the keys in ``other`` without shuffling ``rows``. May keep false positives."""
    keys_df = other.select(*keys).distinct()
    if fits_broadcast(keys_df):
        return _null_safe_join(rows, broadcast(keys_df), keys, "left_semi")
    return split_by_bloom_filter(rows, other, keys)[0]


def having_keys_of(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``other`` on ``keys``, shuffling only candidate matches."""
    keys_df = other.select(*keys).distinct()
    candidates_df = (
        rows if fits_broadcast(keys_df) else split_by_bloom_filter(rows, other, keys)[0]
    )
    return lookup_join(candidates_df, keys_df, keys, "left_semi")


def without_keys_of(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` to ``other`` on ``keys``, shuffling only candidate matches."""
    keys_df = other.select(*keys).distinct()
    if fits_broadcast(keys_df):
        return lookup_join(rows, keys_df, keys, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, other, keys)
    return unmatched_df.unionByName(
        lookup_join(candidates_df, keys_df, keys, "left_anti")
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing all existing rows for each matching key."""
    return without_keys_of(target, changes, keys).unionByName(changes)
