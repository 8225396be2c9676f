"""Named streaming queries. Each streams a table's available data into a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.tables import read_table, stream_table
from cartlens.sources.workspace import new_scratch_path
from cartlens.streaming import activity, feed, loads

_SESSION_AND_PURCHASE_COLUMNS = """
    message_id user_id transact_id email is_active login_time logout_time
    session_duration_minutes product_name price purchase_status device_type os browser
""".split()


def stream_clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned session, purchase and platform columns of each valid feed message."""
    job = feed.CleanActivity(spark, new_scratch_path(spark, "clean-activity"))
    return job.catch_up(stream_table(spark, data_dir, "api_messages")).select(
        _SESSION_AND_PURCHASE_COLUMNS
    )


def stream_first_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest feed message for each email address."""
    job = feed.FirstPerEmail(spark, new_scratch_path(spark, "first-per-email"))
    return job.catch_up(stream_table(spark, data_dir, "api_messages"))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed redeliveries, malformed payloads, validation failures and late sessions."""
    job = feed.FeedQuality(spark, new_scratch_path(spark, "feed-quality"))
    return job.catch_up(stream_table(spark, data_dir, "api_messages"))


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count, distinct users, average duration and revenue per login hour."""
    job = activity.HourlyEngagement(spark, new_scratch_path(spark, "hourly-engagement"))
    return job.catch_up(stream_table(spark, data_dir, "user_activity"))


def stream_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts, lifetime value and latest purchase status per user."""
    job = activity.UserFunnel(spark, new_scratch_path(spark, "user-funnel"))
    return job.catch_up(stream_table(spark, data_dir, "user_activity"))


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping or closely spaced sessions into visits."""
    job = activity.UserVisits(spark, new_scratch_path(spark, "user-visits"))
    return job.catch_up(stream_table(spark, data_dir, "user_activity"))


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrow activity fact table after upserting the streamed loads."""
    history_df = read_table(spark, data_dir, "user_activity")
    job = loads.SessionUpsert(
        spark, new_scratch_path(spark, "session-upsert"), history_df
    )
    return job.catch_up(stream_table(spark, data_dir, "activity_loads"))


def stream_job_title_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from the streamed loads, grouped by the user dimension's job title."""
    history_df = read_table(spark, data_dir, "user_activity")
    job = loads.JobTitleRevenue(
        spark, new_scratch_path(spark, "job-title-revenue"), history_df
    )
    return job.catch_up(stream_table(spark, data_dir, "activity_loads"))
