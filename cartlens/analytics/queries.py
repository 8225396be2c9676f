"""Named behavioural analytics queries over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.analytics import (
    accounts,
    concurrency,
    customers,
    estimates,
    journeys,
    retention,
)
from cartlens.sources.tables import DEFAULT_AS_OF, read_table


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_activity")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly login retention rate of each sign-up cohort."""
    return retention.cohort_retention(_read_activity(spark, data_dir))


def monthly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    return retention.monthly_user_growth(_read_activity(spark, data_dir))


def account_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the account survival curve for each sign-up year."""
    return retention.account_survival(_read_activity(spark, data_dir), as_of)


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart with the purchase that recovered it within a week, if any."""
    return journeys.cart_recovery(_read_activity(spark, data_dir))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over users' product-to-product transitions."""
    return journeys.product_journey_rank(_read_activity(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of each pair of products bought by the same users."""
    return journeys.product_affinity(_read_activity(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return concurrency.peak_concurrent_sessions(_read_activity(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw accounts that are transitively linked by shared email addresses."""
    return accounts.linked_accounts(read_table(spark, data_dir, "activity_raw"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and session duration quartiles for each product."""
    return estimates.numeric_quartiles(_read_activity(spark, data_dir))


def approx_platform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users by device, OS and browser, with subtotals."""
    return estimates.platform_users(_read_activity(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return estimates.rolling_active_users(_read_activity(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent user IDs, IP addresses and user agents."""
    columns = ["user_id", "ip_address", "user_agent"]
    return estimates.frequent_values(_read_activity(spark, data_dir), columns)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score each buyer by recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_read_activity(spark, data_dir), as_of)


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per sign-up month who convert within a day, a week, a month or at any time."""
    return customers.time_to_first_purchase(_read_activity(spark, data_dir))
