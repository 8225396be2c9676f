"""Named data quality queries over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.cleaning.records import clean
from cartlens.functions.keys import session_keys
from cartlens.quality import drift, integrity, profiles, source
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.sources.workspace import materialize
from cartlens.warehouse.queries import fresh_star_schema
from cartlens.warehouse.star import derive_sessions


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned export: null counts, exact price and duration statistics, and devices."""
    cleaned_df = clean(read_table(spark, data_dir, "activity_raw"))
    return profiles.quality_profile(
        materialize(profiles.select_profile_inputs(cleaned_df), "profiled")
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode of each string column in the source."""
    return profiles.text_profile(read_table(spark, data_dir, "user_activity"))


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run its five key constraint tests against the stored tables."""
    star = fresh_star_schema(spark, data_dir)
    return integrity.key_tests(star.session_fact, star.dim_user)


def duplicate_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that fail the fact table's uniqueness test and show which columns conflict."""
    columns = ["user_id", "login_time", "product_name", "purchase_status", "price"]
    sessions_df = derive_sessions(read_table(spark, data_dir, "user_activity"), columns)
    fact_df = sessions_df.withColumns(session_keys()).drop("user_id", "transact_id")
    return integrity.duplicate_sessions(materialize(fact_df, "sessions"))


def orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users missing from the user dimension, with their session counts and revenue."""
    return integrity.orphan_users(read_table(spark, data_dir, "user_activity"))


def join_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star join for fan-out and dropped rows."""
    return integrity.join_diagnostics(read_table(spark, data_dir, "user_activity"))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row count and age of the latest update for the history and load tables."""
    table_names = ("user_activity", "activity_loads")
    return source.measure_freshness(
        {name: read_table(spark, data_dir, name) for name in table_names}, as_of
    )


def account_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows with out-of-order timestamps or conflicting active and deletion status."""
    return source.account_consistency(read_table(spark, data_dir, "user_activity"))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's drift from history in status, product, platform and band distribution."""
    history_df = read_table(spark, data_dir, "user_activity")
    return drift.load_drift(history_df, read_table(spark, data_dir, "activity_loads"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily session counts with the preceding four weeks and flag outages and spikes."""
    return drift.daily_volume_anomalies(read_table(spark, data_dir, "user_activity"))


def platform_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored device, OS and browser labels that disagree with the current rules."""
    return drift.platform_label_drift(read_table(spark, data_dir, "user_activity"))
