"""RFM scoring and time to first purchase. A purchase is a distinct completed attempt."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from cartlens.functions.conditions import present
from cartlens.functions.measures import is_completed, sum_or_zero
from cartlens.functions.times import (
    MICROS_PER_DAY,
    calendar_days_between,
    micros_between,
    month_of,
    time_literal,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.quantiles import exact_quantiles
from cartlens.schemas import ATTEMPT_KEY
from cartlens.sources.workspace import materialize

_QUINTILES = (0.2, 0.4, 0.6, 0.8)


def rfm_scores(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Score each buyer's recency, frequency and spend up to ``as_of`` from 1 to 5.

    Scores use exact quintiles across all buyers, and 5 is best. Ties get the same score.
    """
    login = col("login_time")
    as_of_time = time_literal(as_of)
    purchases = (
        activity.filter(is_completed() & present(*ATTEMPT_KEY) & (login <= as_of_time))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.max("price").alias("price"))
    )
    buyers = purchases.groupBy("user_id").agg(
        calendar_days_between(F.max(login), as_of_time).alias("days_since_purchase"),
        count("*").alias("purchases"),
        sum_or_zero(col("price")).cast("double").alias("spend"),
    )
    buyers = materialize(buyers, "buyers")
    quintile_ranks = {
        name: sum(((col(name) > edge.lower).cast("int") for edge in bin_edges), lit(1))
        for name, bin_edges in exact_quantiles(
            buyers, buyers.columns[1:], _QUINTILES
        ).items()
    }
    return buyers.withColumns(
        {
            "recency_score": 6 - quintile_ranks["days_since_purchase"],
            "frequency_score": quintile_ranks["purchases"],
            "spend_score": quintile_ranks["spend"],
        }
    )


def time_to_first_purchase(
    activity: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count users, buyers within each horizon (in days) and total buyers per sign-up month.

    Purchases dated before account creation are ignored, so each user's earliest creation time is
    joined to all their purchases rather than compared only with the first one.
    """
    created = col("created")
    login = col("login_time")
    users = (
        activity.filter(present("user_id", "account_created"))
        .groupBy("user_id")
        .agg(F.min("account_created").alias("created"))
    )
    purchases = activity.filter(is_completed()).select("user_id", login)
    days_to_purchase = (
        lookup_join(purchases, users, ["user_id"], "inner")
        .filter(login >= created)
        .groupBy("user_id")
        .agg((F.min(micros_between(created, login)) / MICROS_PER_DAY).alias("days"))
    )
    cohorts = users.join(days_to_purchase, "user_id", "left").groupBy(
        month_of(created).alias("cohort_month")
    )
    return cohorts.agg(
        count("*").alias("users"),
        *[count_if(col("days") <= days).alias(f"buyers_{days}d") for days in horizons],
        count("days").alias("buyers"),
        avg("days").alias("avg_days_to_purchase"),
    )
