"""Named report queries that run against a data directory.

Each query derives only the session fact columns it needs from the warehouse source. To run
several reports, build the star schema once and pass its fact table to the report functions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.skew import HotKeys
from cartlens.reports import archive, churn, engagement, sales, suite
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.sources.workspace import materialize, new_scratch_path
from cartlens.warehouse.dimensions import dim_user
from cartlens.warehouse.queries import fresh_star_schema
from cartlens.warehouse.star import derive_identified_sessions, derive_sessions

_PURCHASE_COLUMNS = ("purchase_status", "price")
_ACCOUNT_COLUMNS = ("is_active", "account_created", "account_deleted")
_DURATION_COLUMN = "session_duration_minutes"


def _sessions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return derive_sessions(read_table(spark, data_dir, "user_activity"), columns)


def _load_identified_sessions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return derive_identified_sessions(
        read_table(spark, data_dir, "user_activity"), columns
    )


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_user(read_table(spark, data_dir, "user_activity"))


def lifecycle_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the shares of active and churned accounts, and the average account lifetime."""
    fact = _sessions(spark, data_dir, *_ACCOUNT_COLUMNS)
    return churn.lifecycle(fact, as_of)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, purchases, revenue and conversion rate by product."""
    fact = _sessions(spark, data_dir, "product_name", *_PURCHASE_COLUMNS)
    return sales.product_performance(fact)


def job_title_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten job titles by revenue."""
    fact = _sessions(spark, data_dir, "user_id", *_PURCHASE_COLUMNS)
    return sales.job_title_impact(fact, _load_users(spark, data_dir))


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by product, with growth rate, running total and monthly share."""
    fact = _sessions(spark, data_dir, "product_name", "login_time", *_PURCHASE_COLUMNS)
    return sales.product_revenue_trend(fact)


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten active users by revenue in each state."""
    fact = _sessions(spark, data_dir, "user_id", *_PURCHASE_COLUMNS)
    return sales.top_customers_by_state(fact, _load_users(spark, data_dir))


def platform_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session duration, unique users and conversion rate by device, OS and browser."""
    fact = _load_identified_sessions(
        spark, data_dir, *PLATFORM_COLUMNS, _DURATION_COLUMN, *_PURCHASE_COLUMNS
    )
    return engagement.platform_behavior(fact)


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 24 calendar hours by session count."""
    fact = _load_identified_sessions(
        spark, data_dir, "login_time", _DURATION_COLUMN, *_PURCHASE_COLUMNS
    )
    return engagement.hourly_engagement(fact)


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count, conversion rate and revenue by weekday and hour."""
    return engagement.weekly_rhythm(
        _sessions(spark, data_dir, "login_time", _DURATION_COLUMN, *_PURCHASE_COLUMNS)
    )


def session_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 valid sessions of active users, sorted by state."""
    fact = _sessions(spark, data_dir, "user_id", "login_time", "logout_time")
    hot_keys = HotKeys(read_table(spark, data_dir, "user_activity"), ["user_id"])
    return engagement.session_detail(fact, _load_users(spark, data_dir), hot=hot_keys)


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and time to churn by monthly sign-up cohort."""
    fact = _sessions(spark, data_dir, *_ACCOUNT_COLUMNS)
    return churn.churn_by_cohort(fact)


def churn_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by price band."""
    fact = _sessions(spark, data_dir, "is_active", "price")
    return churn.churn_by_price(fact)


def churn_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by session duration band."""
    fact = _sessions(spark, data_dir, "is_active", _DURATION_COLUMN)
    return churn.churn_by_engagement(fact)


def churn_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by device, OS and browser."""
    fact = _sessions(spark, data_dir, "is_active", *PLATFORM_COLUMNS, _DURATION_COLUMN)
    return churn.churn_by_platform(fact)


def churn_by_purchase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by purchase status."""
    fact = _sessions(spark, data_dir, "is_active", _DURATION_COLUMN, *_PURCHASE_COLUMNS)
    return churn.churn_by_purchase_status(fact)


def platform_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device, OS and browser subtotals with weighted churn."""
    return churn.platform_rollup(churn_by_platform(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals shared by the reports of a single run."""
    sessions = _load_identified_sessions(
        spark,
        data_dir,
        "product_name",
        _DURATION_COLUMN,
        *_PURCHASE_COLUMNS,
        *_ACCOUNT_COLUMNS
    )
    fact = materialize(sessions, "sessions")
    return suite.reconcile(suite.reconcilable_reports(fact, DEFAULT_AS_OF))


def report_suite(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the warehouse, save the ten standard reports, and return a summary of the output."""
    star = fresh_star_schema(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    reports = suite.standard_reports(star.session_fact, star.dim_user, run_time)
    suite.save_reports(spark, reports, output_dir, run_time)
    return archive.describe_run(spark, output_dir, run_time)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the warehouse, save all thirteen reports, and read the dashboard metrics from them."""
    star = fresh_star_schema(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    reports = suite.standard_reports(star.session_fact, star.dim_user, run_time)
    suite.save_reports(
        spark, reports | suite.churn_reports(star.session_fact), output_dir, run_time
    )
    return archive.churn_dashboard(
        archive.read_latest_reports(spark, output_dir, [*archive.CHURN_DASHBOARD])
    )


def latest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved version of each report."""
    return archive.latest_reports(read_table(spark, data_dir, "report_files"))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the dashboard's tiles and charts."""
    return archive.dashboard_feed(read_table(spark, data_dir, "report_files"))


def lifecycle_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in accounts and churn between consecutive saved lifecycle reports."""
    return archive.lifecycle_history(read_table(spark, data_dir, "report_files"))
