"""Size-based join and partitioning optimizations. None of them affects query results."""

from pyspark.sql import DataFrame

from cartlens.sources.workspace import materialize

_MIN_TASK_BYTES = 128 << 10
_FULL_TASK_BYTES = 32 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, capped at the input size because joins multiply estimates."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return min(plan.stats().sizeInBytes(), input_bytes(df))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` stays under ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_for_join(agg_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of a large table so that joins are planned using its actual size.

    Otherwise Spark shuffles the large side before detecting that a broadcast join would suffice.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df, label)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row processing.

    A small file is often a single row group, read by one task. Large inputs are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if not 2 * _MIN_TASK_BYTES <= size_bytes <= 2 * _FULL_TASK_BYTES:
        return df
    return df.repartition(min(parallelism, size_bytes // _MIN_TASK_BYTES))


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Cluster rows by output partition so that each is written as a few well-sized files.

    Rebalancing splits oversized partitions across tasks. Small tables are repartitioned instead,
    as rebalancing would coalesce them into one task that creates every directory sequentially.
    """
    if estimated_bytes(df) <= _FULL_TASK_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    return df.hint("rebalance", partition_by)
