"""SparkSession setup for the CLI and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("cartlens").config(map=config).getOrCreate()


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap the session's partition discovery at two tasks per core, unless already configured.

    By default Spark starts one task per directory, which is many times slower for a thousand
    daily partitions.
    """
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(2 * spark.sparkContext.defaultParallelism))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle.

    Returns results in submission order. Waits for all jobs before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
