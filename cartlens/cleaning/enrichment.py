"""Derived analytics columns for the published activity table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cartlens.functions.bands import PRICE_TIERS, engagement_level, right_closed_band
from cartlens.functions.times import MICROS_PER_DAY, month_text, whole_units_between
from cartlens.operators.joins import lookup_join
from cartlens.operators.quantiles import exact_quantiles

# Fallback tier for all rows when the price quartile boundaries are not distinct.
UNIFORM_TIER = "Standard"


def with_price_tier(activity: DataFrame) -> DataFrame:
    """Add ``price_tier`` based on the exact quartiles of all prices. Equal prices share a tier.

    Computing the quartiles scans the price column about twice; the input rows are not shuffled.
    """
    bin_edges = exact_quantiles(activity, ["price"], (0, 0.25, 0.5, 0.75, 1))["price"]
    if len({edge.exact for edge in bin_edges}) <= len(PRICE_TIERS):
        return activity.withColumn("price_tier", lit(UNIFORM_TIER))
    # The nearest price at or below each quartile gives the same bins and needs no rounding.
    upper_bounds = [edge.lower for edge in bin_edges[1:-1]]
    tier = right_closed_band(col("price").cast("double"), upper_bounds, PRICE_TIERS)
    return activity.withColumn("price_tier", tier)


def with_lifetime_value(activity: DataFrame) -> DataFrame:
    """Add ``customer_lifetime_value``: the sum of a user's prices, regardless of purchase status.

    Rows with a null user ID are not aggregated together; their value is 0.
    """
    output_col = "customer_lifetime_value"
    users = activity.filter(col("user_id").isNotNull()).groupBy("user_id")
    totals = users.agg(F.sum("price").cast("double").alias(output_col))
    return lookup_join(activity, totals, ["user_id"]).fillna({output_col: 0.0})


def enrich(cleaned: DataFrame) -> DataFrame:
    """Add sign-up cohort, account age, engagement level, price tier and lifetime value.

    ``cleaned`` is scanned several times, so it should be a materialized table.
    """
    created = col("account_created")
    age_days = whole_units_between(created, col("login_time"), MICROS_PER_DAY)
    enriched = cleaned.withColumns(
        {
            "cohort_date": month_text(created),
            "user_age_days": coalesce(age_days, lit(0)),
            "engagement_level": engagement_level(col("session_duration_minutes")),
        }
    )
    return with_lifetime_value(with_price_tier(enriched))
