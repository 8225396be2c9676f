"""Named queries on the raw feeds of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.reshape import union_with_labels
from cartlens.operators.sizing import spread
from cartlens.sources.api_feed import MessageStore
from cartlens.sources.csv_drops import audit_drops
from cartlens.sources.csv_records import split_files_into_records
from cartlens.sources.formats import export_copies
from cartlens.sources.tables import read_table
from cartlens.sources.workspace import new_scratch_path


def csv_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed CSV file for missing and unknown columns and for malformed records."""
    files_df = read_table(spark, data_dir, "csv_drops")
    return audit_drops(files_df, split_files_into_records(spread(files_df)))


def ingest_api_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON feed into a new store and return its records, one per well-formed message."""
    store = MessageStore(spark, new_scratch_path(spark, "messages"))
    store.ingest(read_table(spark, data_dir, "api_messages"))
    return store.records()


def export_three_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse source as CSV, JSON and Parquet, then read back and union all three."""
    activity_df = spread(read_table(spark, data_dir, "user_activity"))
    dfs_by_format = export_copies(
        activity_df, f"{new_scratch_path(spark, 'export')}/user_activity"
    )
    return union_with_labels("format", dfs_by_format)
