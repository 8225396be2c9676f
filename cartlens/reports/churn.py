"""Account lifecycle and churn reports.

"Users" and "accounts" in these reports count fact rows, not distinct users. The lifecycle report
treats a row as churned if it has a deletion timestamp; the others use the ``is_active`` flag.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    when,
)

from cartlens.functions.bands import ENGAGEMENT_CAPTIONS, engagement_level, price_band
from cartlens.functions.measures import is_active, is_churned, mean, percentage, rate
from cartlens.functions.times import calendar_days_between, month_of, time_literal
from cartlens.operators.reshape import rollup_hierarchy
from cartlens.schemas import PLATFORM_COLUMNS


def lifecycle(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with active and churn rates and mean lifetime until deletion or ``as_of``."""
    deleted = col("account_deleted")
    lifetime_end = coalesce(deleted, time_literal(as_of))
    return fact.agg(
        count("*").alias("total_accounts"),
        count_if(is_active()).alias("active_accounts"),
        rate(is_active()).alias("active_percentage"),
        count(deleted).alias("churned_accounts"),
        rate(deleted.isNotNull()).alias("churn_rate"),
        mean(calendar_days_between(col("account_created"), lifetime_end)).alias(
            "avg_account_lifetime_days"
        ),
    )


def _aggregate_churn(
    fact: DataFrame, *keys: Column | str, **avg_columns: Column
) -> DataFrame:
    return fact.groupBy(*keys).agg(
        count("*").alias("total_users"),
        count_if(is_churned()).alias("churned_users"),
        rate(is_churned()).alias("churn_rate"),
        *[mean(column).alias(name) for name, column in avg_columns.items()],
    )


def _sort_in_single_partition(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort a small aggregate in one task to avoid the sampling and shuffle of a global sort."""
    return df.coalesce(1).sortWithinPartitions(*order_by)


def churn_by_cohort(fact: DataFrame) -> DataFrame:
    """Compute churn and mean calendar days to churn per sign-up month."""
    created = col("account_created")
    days_to_churn = when(
        is_churned(), calendar_days_between(created, col("account_deleted"))
    )
    cohorts_df = _aggregate_churn(
        fact, month_of(created).alias("cohort_month"), avg_days_to_churn=days_to_churn
    )
    return _sort_in_single_partition(cohorts_df, asc_nulls_last("cohort_month"))


def churn_by_price(fact: DataFrame) -> DataFrame:
    """Compute churn per session price band, sorted by ascending average price."""
    price = col("price")
    bands_df = _aggregate_churn(
        fact, price_band(price).alias("price_tier"), avg_price=price
    )
    return _sort_in_single_partition(
        bands_df, asc_nulls_last("avg_price"), col("price_tier")
    )


def churn_by_engagement(fact: DataFrame) -> DataFrame:
    """Compute churn per session duration band."""
    minutes = col("session_duration_minutes")
    level = engagement_level(minutes, ENGAGEMENT_CAPTIONS).alias("engagement_level")
    return _aggregate_churn(fact, level, avg_session_duration=minutes)


def churn_by_platform(fact: DataFrame, min_rows: int = 6) -> DataFrame:
    """Compute churn per device, OS and browser with at least ``min_rows`` rows, highest first."""
    minutes = col("session_duration_minutes")
    platforms_df = _aggregate_churn(
        fact, *PLATFORM_COLUMNS, avg_session_duration=minutes
    )
    order_by = desc("churn_rate"), *map(asc_nulls_last, PLATFORM_COLUMNS)
    return platforms_df.filter(col("total_users") >= min_rows).orderBy(*order_by)


def churn_by_purchase_status(fact: DataFrame) -> DataFrame:
    """Compute churn per purchase status as stored, sorted by descending churn rate."""
    statuses_df = _aggregate_churn(
        fact,
        "purchase_status",
        avg_price=col("price"),
        avg_session_duration=col("session_duration_minutes"),
    )
    return statuses_df.orderBy(desc("churn_rate"), asc_nulls_last("purchase_status"))


def platform_rollup(platform_churn_df: DataFrame) -> DataFrame:
    """Roll up ``churn_by_platform`` for a sunburst chart, recomputing rates from summed counts."""
    total_users = F.sum("total_users")
    churned_users = F.sum("churned_users")
    return rollup_hierarchy(
        platform_churn_df,
        PLATFORM_COLUMNS,
        total_users.alias("total_users"),
        churned_users.alias("churned_users"),
        percentage(churned_users, total_users).alias("churn_rate"),
    )
