"""Integrity checks for the star schema's keys and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from cartlens.functions.keys import key_text
from cartlens.functions.measures import is_active, revenue, sum_or_zero
from cartlens.operators.constraints import (
    find_orphan_keys,
    find_duplicate_keys,
    find_null_key_rows,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.reshape import union_with_labels
from cartlens.operators.sizing import materialize_for_join
from cartlens.operators.skew import HotKeys
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.warehouse.dimensions import (
    STAGED_COLUMNS,
    dim_platform,
    dim_product,
    dim_user,
)


def key_tests(fact_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Count failures for the five key constraint tests. A failing test does not stop the rest."""
    violations = {
        "dim_user_user_id_unique": find_duplicate_keys(users_df, "user_id"),
        "dim_user_user_id_not_null": find_null_key_rows(users_df, "user_id"),
        "fact_session_id_unique": find_duplicate_keys(fact_df, "session_id"),
        "fact_session_id_not_null": find_null_key_rows(fact_df, "session_id"),
    }
    failures = {
        name: df.agg(count("*").alias("failures")) for name, df in violations.items()
    }
    failures["fact_user_id_in_dim_user"] = find_orphan_keys(
        fact_df, users_df, "user_id"
    ).agg(sum_or_zero(col("row_count")).alias("failures"))
    return union_with_labels("test_name", failures).withColumn(
        "passed", col("failures") == 0
    )


def duplicate_sessions(fact_df: DataFrame) -> DataFrame:
    """Find sessions with multiple fact rows and count distinct products, statuses and prices."""
    columns_by_alias = {
        "products": "product_name",
        "statuses": "purchase_status",
        "prices": "price",
    }
    sessions_df = fact_df.select("session_id", "login_time", *columns_by_alias.values())
    duplicate_keys_df = materialize_for_join(
        find_duplicate_keys(fact_df, "session_id"), "repeated-sessions"
    )
    duplicates_df = lookup_join(
        sessions_df, duplicate_keys_df, ["session_id"], "left_semi"
    )
    return duplicates_df.groupBy("session_id", "login_time").agg(
        count("*").alias("fact_rows"),
        *[
            count_distinct(name).alias(alias)
            for alias, name in columns_by_alias.items()
        ],
    )


def orphan_users(activity_df: DataFrame) -> DataFrame:
    """Find users with no active rows, whose fact rows therefore do not resolve to a user."""
    users_df = (
        activity_df.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count_if(is_active()).alias("active_rows"),
            count("*").alias("staged_rows"),
            F.max("login_time").alias("last_login"),
            F.max("account_deleted").alias("account_deleted"),
            sum_or_zero(revenue()).cast("double").alias("revenue"),
        )
    )
    return users_df.filter(col("active_rows") == 0).drop("active_rows")


def join_diagnostics(activity_df: DataFrame) -> DataFrame:
    """Return a one-row summary of star join fan-out and unmatched rows per dimension."""
    products_df = dim_product(activity_df).select("product_name")
    dimensions = {
        "platform": (
            "user_agent",
            materialize_for_join(dim_platform(activity_df), "dim-platform"),
        ),
        "product": ("product_name", materialize_for_join(products_df, "dim-product")),
        "user": ("user_id", dim_user(activity_df).select("user_id")),
    }
    joined_df = activity_df.select(*STAGED_COLUMNS).drop(*PLATFORM_COLUMNS)
    for name, (join_key, dim_df) in dimensions.items():
        flagged_dim_df = dim_df.withColumn(f"has_{name}", lit(True))
        joined_df = lookup_join(
            joined_df, flagged_dim_df, [join_key], hot=HotKeys(activity_df, [join_key])
        )

    deduplicated_df = joined_df.groupBy(*joined_df.drop("user_agent").columns).count()
    row_count = col("count")
    totals_df = deduplicated_df.agg(
        sum_or_zero(row_count).alias("total_rows"),
        count_distinct("user_id").alias("distinct_users"),
        count_distinct(key_text("user_id"), key_text("login_time")).alias(
            "distinct_sessions"
        ),
        *[
            sum_or_zero(when(col(f"has_{name}").isNull(), row_count)).alias(
                f"rows_without_{name}"
            )
            for name in ("user", "product", "platform")
        ],
        count("*").alias("fact_rows"),
    )
    return totals_df.select(
        activity_df.agg(count("*")).scalar().alias("source_rows"), "*"
    )
