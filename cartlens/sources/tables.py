"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens import schemas

TABLE_SCHEMAS = {
    "activity_raw": schemas.RAW_SCHEMA,
    "csv_drops": schemas.FILE_SCHEMA,
    "api_messages": schemas.MESSAGE_SCHEMA,
    "user_activity": schemas.ACTIVITY_SCHEMA,
    "activity_loads": schemas.LOAD_SCHEMA,
    "report_files": schemas.FILE_SCHEMA,
    "raw_agents": schemas.AGENT_SCHEMA,
    "user_agent_rules": schemas.AGENT_RULE_SCHEMA,
}

# Default reference time ("now") for named queries, fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2025, 7, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids inferring it from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    # A file stream requires a folder or a glob; the braces turn a single file path into a glob.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
