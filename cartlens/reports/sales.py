"""Revenue by product, job title and customer.

Reports that need the user dimension pre-aggregate by user before joining, so both sides have one
row per join key and high-volume accounts cannot skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    when,
)

from cartlens.functions.conditions import present
from cartlens.functions.measures import (
    is_completed,
    mean,
    money_sum,
    percentage,
    rate,
    ratio,
    revenue,
    round_amount,
    sum_or_zero,
    unrounded_percentage,
)
from cartlens.functions.times import month_of
from cartlens.operators.ordered import top_n_per_group


def product_performance(fact: DataFrame) -> DataFrame:
    """Aggregate views, purchases, revenue and conversion rate by product, highest revenue first.

    ``avg_purchase_value`` is revenue per view: views without a purchase count as 0.
    """
    sum_amount = money_sum(fact)
    products = fact.groupBy("product_name").agg(
        count("*").alias("total_views"),
        count_if(is_completed()).alias("completed_purchases"),
        mean(revenue(), sum_amount).alias("avg_purchase_value"),
        round_amount(sum_amount(revenue())).alias("total_revenue"),
        rate(is_completed()).alias("conversion_rate"),
    )
    return products.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("product_name")
    )


def job_title_impact(
    fact: DataFrame, users: DataFrame, min_users: int = 6, top: int = 10
) -> DataFrame:
    """Return the ``top`` job titles by revenue that have at least ``min_users`` active users."""
    sum_amount = money_sum(fact)
    user_metrics = fact.groupBy("user_id").agg(
        count("*").alias("sessions"),
        count_if(is_completed()).alias("purchases"),
        sum_amount(revenue()).alias("revenue"),
        sum_amount(col("price")).alias("cart_value"),
        count("price").alias("carts"),
    )
    title_metrics = (
        user_metrics.join(users.select("user_id", "job_title"), "user_id")
        .groupBy("job_title")
        .agg(
            count("*").alias("unique_users"),
            ratio(sum_amount(col("cart_value")), F.sum("carts")).alias(
                "avg_cart_value"
            ),
            F.sum("purchases").alias("completed_purchases"),
            round_amount(sum_amount(col("revenue"))).alias("total_revenue"),
            percentage(F.sum("purchases"), F.sum("sessions")).alias("conversion_rate"),
        )
    )
    sort_order = desc_nulls_last("total_revenue"), asc_nulls_last("job_title")
    return (
        title_metrics.filter(col("unique_users") >= min_users)
        .orderBy(*sort_order)
        .limit(top)
    )


def product_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return monthly revenue by product, with unrounded growth, running total and monthly share."""
    monthly = (
        fact.filter(present("product_name", "login_time"))
        .groupBy("product_name", month_of(col("login_time")).alias("month_start"))
        .agg(sum_or_zero(revenue()).alias("revenue"))
    )
    month_totals = monthly.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue")
    )
    window = Window.partitionBy("product_name").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    previous = when(is_consecutive, lag("revenue").over(window)).otherwise(0)
    current = col("revenue")
    # One row per calendar month, so the size of this broadcast does not grow with the data.
    return monthly.join(broadcast(month_totals), "month_start").select(
        "product_name",
        "month_start",
        current.cast("double"),
        previous.cast("double").alias("previous_revenue"),
        unrounded_percentage(current - previous, previous).alias("growth_rate"),
        F.sum(current).over(window).cast("double").alias("running_revenue"),
        unrounded_percentage(current, col("month_revenue")).alias("month_share"),
    )


def top_customers_by_state(
    fact: DataFrame, users: DataFrame, top: int = 10
) -> DataFrame:
    """Return each state's ``top`` active users by revenue, with their unrounded revenue share."""
    customers = (
        fact.filter(is_completed() & col("price").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .join(users.select("user_id", "state"), "user_id")
    )
    top_users = top_n_per_group(
        customers, ["state"], [desc("revenue"), asc("user_id")], top
    )
    state_totals = customers.groupBy(col("state").alias("total_of")).agg(
        F.sum("revenue").alias("state_revenue")
    )
    return top_users.join(
        state_totals, col("state").eqNullSafe(col("total_of"))
    ).select(
        "state",
        "place",
        "user_id",
        "purchases",
        col("revenue").cast("double"),
        unrounded_percentage(col("revenue"), col("state_revenue")).alias("state_share"),
    )
