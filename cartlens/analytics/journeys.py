"""Cross-session user journeys: cart recovery, product transitions and product affinity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    nullif,
    struct,
    when,
)

from cartlens.functions.conditions import present
from cartlens.functions.measures import is_completed, is_in_cart
from cartlens.functions.times import MICROS_PER_HOUR, micros_between
from cartlens.operators.cooccurrence import cooccurrences, with_item_totals
from cartlens.operators.ordered import (
    max_preceding,
    min_following,
    with_running_aggregates,
)
from cartlens.operators.random_walk import walk_scores
from cartlens.operators.skew import HotKeys
from cartlens.schemas import ATTEMPT_KEY
from cartlens.sources.workspace import materialize


def _user_timelines(activity: DataFrame) -> DataFrame:
    """Keep rows with a user, login and product, and add a ``period`` to split skewed user keys."""
    return HotKeys(activity.filter(present(*ATTEMPT_KEY)), ["user_id"]).with_periods(
        "login_time"
    )


def cart_recovery(activity: DataFrame, within_hours: int = 168) -> DataFrame:
    """Return each cart with the user's next purchase of that product, if in ``within_hours``."""
    login = col("login_time")
    attempts = (
        _user_timelines(activity.filter(is_in_cart() | is_completed()))
        .groupBy(*ATTEMPT_KEY, "period")
        .agg(
            bool_or(is_in_cart()).alias("carted"),
            bool_or(is_completed()).alias("bought"),
            F.max(when(is_in_cart(), col("price"))).alias("cart_price"),
        )
    )
    with_next_purchase = with_running_aggregates(
        attempts,
        ["user_id", "product_name"],
        ["login_time"],
        col("period"),
        next_purchase=min_following(when(col("bought"), login)),
    )
    elapsed_micros = micros_between(login, col("next_purchase"))
    is_recovered = elapsed_micros <= within_hours * MICROS_PER_HOUR
    return with_next_purchase.filter("carted").select(
        "user_id",
        "product_name",
        login.alias("cart_time"),
        "cart_price",
        when(is_recovered, col("next_purchase")).alias("recovered_at"),
        when(is_recovered, elapsed_micros / MICROS_PER_HOUR).alias("hours_to_recover"),
    )


def product_journey_rank(activity: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each product's inbound and outbound transition counts and PageRank ``score``.

    A transition is a pair of consecutive sessions in which a user views different products.
    """
    order_by = ["login_time", "product_name"]
    views = _user_timelines(activity).select(*ATTEMPT_KEY, "period").distinct()
    previous = max_preceding(struct(*order_by))
    journeys = with_running_aggregates(
        views, ["user_id"], order_by, col("period"), previous=previous
    )
    source = col("source")
    target = col("target")
    weight = col("weight")
    # Keep non-transition views with a null source, so products without transitions still appear.
    view_counts = journeys.groupBy(
        nullif(col("previous.product_name"), col("product_name")).alias("source"),
        col("product_name").alias("target"),
    ).agg(count("*").alias("weight"))
    view_counts = materialize(view_counts, "moves")
    edges = view_counts.filter(source.isNotNull())
    products = view_counts.groupBy(target.alias("node")).agg(
        F.sum(when(source.isNotNull(), weight).otherwise(0)).alias("moves_in")
    )
    outbound_counts = edges.groupBy(source.alias("node")).agg(
        F.sum(weight).alias("moves_out")
    )
    return (
        products.join(outbound_counts, "node", "left")
        .fillna(0)
        .join(walk_scores(products.select("node"), edges, damping), "node")
        .withColumnRenamed("node", "product_name")
    )


def product_affinity(activity: DataFrame) -> DataFrame:
    """Compute co-purchase ``lift`` for each pair of products with a buyer in common."""
    key_cols = ["user_id", "product_name"]
    purchases = (
        activity.filter(is_completed() & present(*key_cols))
        .select(*key_cols)
        .distinct()
    )
    total_buyers = purchases.agg(count_distinct("user_id")).scalar()
    pairs = with_item_totals(cooccurrences(purchases, *key_cols))
    lift_denominator = col("owners_a").cast("double") * col("owners_b")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("owners_a").alias("buyers_a"),
        col("owners_b").alias("buyers_b"),
        col("owners").alias("buyers_both"),
        (col("owners").cast("double") * total_buyers / lift_denominator).alias("lift"),
    )
