"""Named cleaning and enrichment queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cartlens.cleaning import enrichment, losses, records
from cartlens.cleaning.agent_families import (
    RuleBase,
    rules_from_table,
    with_agent_families,
)
from cartlens.functions.agents import coarse_labels
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.sources.formats import store
from cartlens.sources.tables import read_table
from cartlens.sources.workspace import new_scratch_path


def _read_raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_raw")


def _read_agent_rules(spark: SparkSession, data_dir: str) -> RuleBase:
    return rules_from_table(read_table(spark, data_dir, "user_agent_rules"))


def parse_activity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's timestamp and numeric fields, and count parse failures."""
    return records.parse_types(_read_raw_activity(spark, data_dir))


def basic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw record per email, trimmed and projected to the canonical columns."""
    return records.basic_clean(_read_raw_activity(spark, data_dir))


def cleaned_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully cleaned, typed and labelled records without writing them to storage."""
    return records.clean(_read_raw_activity(spark, data_dir))


def rejected_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by cleaning, and return each with its rejection reason."""
    rejected = losses.rejected_records(_read_raw_activity(spark, data_dir))
    quarantine = store(rejected, new_scratch_path(spark, "quarantine"))
    email = records.stripped_email().alias("email")
    return quarantine.select("row_id", "reason", email, "first_row_id")


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate emails with the valid records and revenue lost to deduplication."""
    return losses.duplicate_emails(_read_raw_activity(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each cleaning rule."""
    return losses.cleaning_audit(_read_raw_activity(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source invariant violation counts and statistics for the accepted raw records."""
    return losses.source_summary(_read_raw_activity(spark, data_dir))


def accepted_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ID and validated columns of records that satisfy the source invariants."""
    accepted = losses.filter_by_invariants(_read_raw_activity(spark, data_dir))
    timestamp_cols = ["login_time", "logout_time", "account_created", "account_updated"]
    return accepted.select("row_id", *timestamp_cols, "price")


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device, OS and browser of each raw record."""
    return records.with_platform(_read_raw_activity(spark, data_dir)).select(
        "row_id", *PLATFORM_COLUMNS
    )


def coarse_platform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each combination of legacy coarse labels and current platform labels."""
    coarse_cols = coarse_labels(col("user_agent"))
    labelled = records.with_platform(_read_raw_activity(spark, data_dir)).withColumns(
        coarse_cols
    )
    return labelled.groupBy(*coarse_cols, *PLATFORM_COLUMNS).agg(
        count("*").alias("records")
    )


def full_user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw record's user agent with the rules table, including bots and handsets."""
    agents = _read_raw_activity(spark, data_dir).select("row_id", "user_agent")
    return with_agent_families(agents, _read_agent_rules(spark, data_dir))


def long_tail_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the high-cardinality user agents in ``raw_agents`` with the rules table."""
    agents = read_table(spark, data_dir, "raw_agents")
    return with_agent_families(agents, _read_agent_rules(spark, data_dir))


def price_quartile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each historical session a price tier based on exact quartiles across all sessions."""
    activity = read_table(spark, data_dir, "user_activity")
    sessions = activity.select("user_id", "login_time", "product_name", "price")
    return enrichment.with_price_tier(sessions)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical session with its user's lifetime value."""
    activity = read_table(spark, data_dir, "user_activity")
    sessions = activity.select("user_id", "login_time", "purchase_status", "price")
    return enrichment.with_lifetime_value(sessions)
