"""Key constraint checks. Each returns the violations, so an empty result means it passed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key`` with their ``row_count``."""
    return _count_rows_per_key(df, key).filter(col("row_count") > 1)


def find_null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows where ``key`` is null."""
    return df.filter(col(key).isNull())


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``child`` keys missing from ``parent``, with their ``row_count``."""
    return _count_rows_per_key(child, key).join(parent.select(key), key, "left_anti")


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
