"""Staging and the user, product and platform dimensions.

Each dimension is built with map-side partial aggregation, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cartlens.functions.bands import product_tier
from cartlens.functions.conditions import present
from cartlens.functions.keys import session_keys
from cartlens.functions.measures import is_active
from cartlens.operators.ordered import (
    max_preceding,
    min_following,
    sum_preceding,
    with_running_aggregates,
)
from cartlens.operators.skew import HotKeys
from cartlens.schemas import PLATFORM_COLUMNS

STAGED_COLUMNS = """
    user_id product_name login_time logout_time session_duration_minutes price purchase_status
    device_type user_agent is_active account_created account_updated account_deleted ip_address
    os browser
""".split()

USER_ATTRIBUTES = """
    first_name last_name email date_of_birth address state country company job_title is_active
""".split()

TRACKED_ATTRIBUTES = ["state", "company", "job_title", "is_active"]


def stage(activity: DataFrame) -> DataFrame:
    """Select the fact table's source columns and add the hashed session and transaction keys."""
    return activity.select(*STAGED_COLUMNS).withColumns(session_keys())


def active_rows(activity: DataFrame) -> DataFrame:
    """Return rows with a non-null ``user_id`` and an active account."""
    return activity.filter(col("user_id").isNotNull() & is_active())


def dim_user(
    activity: DataFrame, attributes: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Return one row per user who was ever active, with the maximum value of each attribute.

    Attributes are aggregated independently, so they may come from different rows.
    """
    max_exprs = [F.max(name).alias(name) for name in attributes]
    return active_rows(activity).groupBy("user_id").agg(*max_exprs)


def dim_product(activity: DataFrame) -> DataFrame:
    """Return one row per product, with its maximum price and alphabetically last price tier."""
    tiers_df = (
        activity.filter(col("product_name").isNotNull())
        .groupBy("product_name", product_tier(col("price")).alias("price_tier"))
        .agg(F.max("price").alias("price"))
    )
    return tiers_df.groupBy("product_name").agg(
        F.max("price").alias("price"), F.max("price_tier").alias("price_tier")
    )


def dim_platform(activity: DataFrame) -> DataFrame:
    """Return each user agent's platform at its latest login, breaking ties by maximum value."""
    # Taking the max of strings needs a sort aggregate, so reduce rows with a hash aggregate first.
    platforms_df = (
        activity.filter(col("user_agent").isNotNull())
        .groupBy("user_agent", *PLATFORM_COLUMNS)
        .agg(F.max("login_time").alias("login_time"))
    )
    latest = F.max(struct("login_time", *PLATFORM_COLUMNS)).alias("latest")
    platform_fields = [f"latest.{name}" for name in PLATFORM_COLUMNS]
    return (
        platforms_df.groupBy("user_agent")
        .agg(latest)
        .select("user_agent", *platform_fields)
    )


def user_profile_history(activity: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's tracked attributes, with validity periods.

    A new version starts whenever the profile differs from the previous one, ordered by
    ``account_updated``. A user's current version has a null ``valid_to``.
    """
    valid_df = activity.filter(present("user_id", "account_updated"))
    updates_df = (
        HotKeys(valid_df, ["user_id"])
        .with_periods("account_updated")
        .groupBy("user_id", col("account_updated").alias("valid_from"), "period")
        .agg(
            struct(*[F.max(name).alias(name) for name in TRACKED_ATTRIBUTES]).alias(
                "profile"
            )
        )
    )
    window_args = (["user_id"], ["valid_from"], col("period"))
    with_previous_df = with_running_aggregates(
        updates_df,
        *window_args,
        previous=max_preceding(struct("valid_from", "profile")),
    )
    changes_df = with_previous_df.filter(
        ~col("profile").eqNullSafe(col("previous.profile"))
    )
    versions_df = with_running_aggregates(
        changes_df.drop("previous"),
        *window_args,
        earlier=sum_preceding(lit(1)),
        valid_to=min_following(col("valid_from")),
    )
    version = (col("earlier") + 1).cast("int").alias("version")
    return versions_df.select("user_id", version, "valid_from", "valid_to", "profile.*")
