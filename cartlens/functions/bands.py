"""Bucket prices and session durations into labelled bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from cartlens.functions.conditions import first_match

# Price tiers in ascending order, and the catalogue price thresholds between them.
PRICE_TIERS = ("Budget", "Standard", "Premium", "Luxury")
CATALOGUE_TIER_LIMITS = (500, 1000, 2500)

# Upper bounds of the session duration bands in minutes, with short labels and report labels.
ENGAGEMENT_EDGES = (30, 60, 120)
ENGAGEMENT_LEVELS = ("Very Low", "Low", "Medium", "High")
ENGAGEMENT_CAPTIONS = (
    "Very Low (<30 mins)",
    "Low (30-60 mins)",
    "Medium (1-2 hours)",
    "High (>2 hours)",
)


def right_closed_band(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first edge >= ``value``, else the last label. Nulls stay null."""
    rules = [(value <= edge, label) for edge, label in zip(edges, labels)]
    return first_match([*rules, (value.isNotNull(), labels[-1])])


def engagement_level(
    minutes: Column, labels: Sequence[str] = ENGAGEMENT_LEVELS
) -> Column:
    """Return the band for a session duration; null if the duration is null, zero or negative."""
    return when(minutes > 0, right_closed_band(minutes, ENGAGEMENT_EDGES, labels))


def product_tier(price: Column) -> Column:
    """Return the catalogue tier for a price. Null prices fall into the top tier."""
    rules = [
        (price < limit, tier) for limit, tier in zip(CATALOGUE_TIER_LIMITS, PRICE_TIERS)
    ]
    return first_match(rules).otherwise(PRICE_TIERS[-1])


def price_band(price: Column) -> Column:
    """Return the price band used by the churn report.

    The bands are defined in whole dollars, so prices strictly between 1000 and 1001 fall into
    the last band, as do null prices. Saved reports rely on this.
    """
    return (
        when(price < 500, "Low (<$500)")
        .when(price.between(500, 1000), "Medium ($500-$1000)")
        .when(price.between(1001, 2500), "High ($1001-$2500)")
        .otherwise("Premium (>$2500)")
    )
