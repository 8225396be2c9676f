"""Engagement reports: session duration and activity by time and platform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    lit,
    weekday,
)

from cartlens.functions.measures import (
    is_completed,
    mean,
    money_sum,
    rate,
    ratio,
    revenue,
    round_amount,
)
from cartlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    day_of,
    hour_of,
    micros_between,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.skew import HotKeys
from cartlens.schemas import PLATFORM_COLUMNS


def platform_behavior(fact: DataFrame, min_sessions: int = 11) -> DataFrame:
    """Aggregate session metrics by device, OS and browser, sorted by unique users descending."""
    platform_metrics = fact.groupBy(*PLATFORM_COLUMNS).agg(
        mean(col("session_duration_minutes")).alias("avg_session_duration"),
        count_distinct("user_id").alias("unique_users"),
        count("*").alias("total_sessions"),
        rate(is_completed()).alias("conversion_rate"),
        mean(revenue(), money_sum(fact)).alias("avg_purchase_value"),
    )
    sort_order = desc("unique_users"), *map(asc_nulls_last, PLATFORM_COLUMNS)
    return platform_metrics.filter(col("total_sessions") >= min_sessions).orderBy(
        *sort_order
    )


def hourly_engagement(fact: DataFrame, top: int = 24) -> DataFrame:
    """Return the ``top`` calendar hours by session count.

    ``hour_of_day`` is a timestamp truncated to the hour, not an integer from 0 to 23.
    """
    hourly = fact.groupBy(hour_of(col("login_time")).alias("hour_of_day")).agg(
        count("*").alias("total_sessions"),
        count_distinct("user_id").alias("unique_users"),
        mean(col("session_duration_minutes")).alias("avg_session_duration"),
        count_if(is_completed()).alias("completed_purchases"),
        round_amount(money_sum(fact)(revenue())).alias("revenue"),
    )
    return hourly.orderBy(desc("total_sessions"), asc_nulls_last("hour_of_day")).limit(
        top
    )


def weekly_rhythm(fact: DataFrame) -> DataFrame:
    """Aggregate session metrics and revenue by ISO weekday (1 is Monday) and hour (0 to 23)."""
    login = col("login_time")
    group_keys = (weekday(day_of(login)) + 1).alias("weekday"), hour(login).alias(
        "hour"
    )
    grouped = fact.filter(login.isNotNull()).groupBy(*group_keys)
    return grouped.agg(
        count("*").alias("total_sessions"),
        mean(col("session_duration_minutes")).alias("avg_session_duration"),
        rate(is_completed()).alias("conversion_rate"),
        round_amount(money_sum(fact)(revenue())).alias("revenue"),
    )


def session_detail(
    fact: DataFrame, users: DataFrame, top: int = 50, hot: HotKeys | None = None
) -> DataFrame:
    """Return the first ``top`` valid sessions of active users, sorted by state, email and time.

    Durations are computed from the login and logout times, in microseconds, hours (one decimal
    place) and minutes. Pass ``hot`` to avoid recomputing an unmaterialized fact table to detect
    skewed user IDs.
    """
    login = col("login_time")
    logout = col("logout_time")
    name_parts = [coalesce(col(name), lit("")) for name in ("first_name", "last_name")]
    full_name = concat_ws(" ", *name_parts).alias("full_name")
    profiles = users.select("user_id", full_name, "email", "state")
    sessions = fact.filter(login <= logout).select("user_id", login, logout)
    sort_order = map(
        asc_nulls_last, ["state", "email", "login_time", "logout_time", "full_name"]
    )
    sorted_df = lookup_join(sessions, profiles, ["user_id"], "inner", hot).orderBy(
        *sort_order
    )
    duration_micros = micros_between(login, logout)
    return sorted_df.limit(top).select(
        "full_name",
        "email",
        "state",
        login,
        logout,
        duration_micros.alias("session_duration"),
        ratio(duration_micros, lit(MICROS_PER_HOUR), places=1).alias(
            "session_duration_hours"
        ),
        (duration_micros / MICROS_PER_MINUTE).alias("session_duration_minutes"),
    )
