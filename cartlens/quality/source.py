"""Freshness and consistency checks for the warehouse source tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from cartlens.functions.measures import sum_or_zero
from cartlens.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    time_literal,
    whole_units_between,
)
from cartlens.operators.reshape import explode_named_rows, union_with_labels

# Allow the reported session duration to be off by up to 0.01 minutes.
_DURATION_TOLERANCE_MICROS = MICROS_PER_MINUTE // 100


def measure_freshness(sources: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return total, undated and future-dated row counts and the latest update's age, per source."""
    updated = col("account_updated")
    as_of_col = time_literal(as_of)
    agg_exprs = [
        count("*").alias("row_count"),
        count_if(updated.isNull()).alias("undated_rows"),
        count_if(updated > as_of_col).alias("future_rows"),
        F.max(updated).alias("max_loaded_at"),
        whole_units_between(F.max(updated), as_of_col, MICROS_PER_SECOND).alias(
            "age_seconds"
        ),
    ]
    summaries = {name: df.agg(*agg_exprs) for name, df in sources.items()}
    return union_with_labels("source_name", summaries)


def consistency_rules() -> dict[str, Column]:
    """Return row-level validation rules. A rule evaluates to null if a required input is null."""
    login = col("login_time")
    logout = col("logout_time")
    created = col("account_created")
    updated = col("account_updated")
    deleted = col("account_deleted")
    reported_micros = col("session_duration_minutes") * MICROS_PER_MINUTE
    error_micros = F.abs(reported_micros - micros_between(login, logout))
    expected_flag = when(deleted.isNull(), "yes").otherwise("no")
    return {
        "created_before_updated": created <= updated,
        "updated_before_deleted": updated <= deleted,
        "created_before_login": created <= login,
        "login_before_deleted": login <= deleted,
        "login_before_logout": login < logout,
        "duration_matches": error_micros <= _DURATION_TOLERANCE_MICROS,
        "flag_matches_deletion": col("is_active") == expected_flag,
    }


def account_consistency(activity_df: DataFrame) -> DataFrame:
    """Count checked rows, failing rows and affected users for each consistency rule."""
    rules = consistency_rules()
    user_counts_df = (
        activity_df.withColumns(rules)
        .groupBy("user_id")
        .agg(
            *[count(name).alias(f"checked_{name}") for name in rules],
            *[count_if(~col(name)).alias(f"failing_{name}") for name in rules],
        )
    )
    has_user_id = col("user_id").isNotNull()
    agg_exprs = [
        struct(
            sum_or_zero(col(f"checked_{name}")).alias("checked_rows"),
            sum_or_zero(col(f"failing_{name}")).alias("failing_rows"),
            count_if(has_user_id & (col(f"failing_{name}") > 0)).alias("failing_users"),
        ).alias(name)
        for name in rules
    ]
    rule_rows = explode_named_rows(
        "rule_name", {name: {"totals": col(name)} for name in rules}
    )
    return (
        user_counts_df.agg(*agg_exprs).select(rule_rows).select("rule_name", "totals.*")
    )
