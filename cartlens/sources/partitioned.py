"""Read and write Hive-style partitioned tables, with one folder per partition value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.operators.sizing import rebalance_for_write
from cartlens.session import limit_listing_tasks
from cartlens.sources.filesystem import drafting, archive_existing_path


def read_partitioned(
    spark: SparkSession, root: str, schema: StructType, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read the Parquet ``folders`` under ``root``, deriving partition columns from their paths."""
    limit_listing_tasks(spark)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*[f"{root}/{folder}" for folder in folders])


def write_clustered(
    df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitioned table at ``path`` and read it back.

    Filters on ``partition_by`` get partition pruning. Each file is sorted by ``cluster_by``,
    so filters on those columns can skip most of it using Parquet's min/max statistics.
    """
    sorted_df = rebalance_for_write(df, partition_by).sortWithinPartitions(
        partition_by, *cluster_by
    )
    archive_existing_path(df.sparkSession, path)
    sorted_df.write.partitionBy(partition_by).parquet(path)
    return read_partitioned(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``df``, leaving the others untouched."""
    with drafting(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(partition_by).parquet(staging_dir)
