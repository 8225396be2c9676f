"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlens.functions.conditions import present
from cartlens.functions.times import day_of
from cartlens.operators.reshape import rollup_hierarchy
from cartlens.schemas import NUMBER_FIELDS, PLATFORM_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Per-task sketches are first merged into this many groups, so no task has to merge them all.
_MERGE_GROUPS = 256


def _user_sketch() -> Column:
    # Hash IDs first: the sketch ignores empty strings, but they count as valid IDs here.
    user_id = col("user_id")
    return hll_sketch_agg(when(user_id.isNotNull(), xxhash64(user_id)), _REGISTER_BITS)


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def numeric_quartiles(activity: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Return exact count, min, max and approximate quartiles of price and duration per product."""
    value = col("value")
    unpivoted = activity.unpivot("product_name", NUMBER_FIELDS, "measure", "value")
    accuracy = math.ceil(1 / rank_error)
    stats = (
        unpivoted.filter(value.isNotNull())
        .withColumn("value", value.cast("double"))
        .groupBy("product_name", "measure")
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
            F.max(value).alias("max_value"),
        )
    )
    quartiles = [
        col("quartiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))
    ]
    return stats.select(
        "product_name", "measure", "value_count", "min_value", *quartiles, "max_value"
    )


def platform_users(activity: DataFrame) -> DataFrame:
    """Roll up exact session counts and approximate distinct users by device, OS and browser."""
    platform_sketches = activity.groupBy(*PLATFORM_COLUMNS).agg(
        count("*").alias("sessions"), _user_sketch().alias("users")
    )
    return rollup_hierarchy(
        platform_sketches,
        PLATFORM_COLUMNS,
        F.sum("sessions").alias("total_sessions"),
        _merged_estimate(col("users")).alias("approx_users"),
    )


def rolling_active_users(
    activity: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over each trailing window (in days) for every day with a login.

    Each day is sketched once, and only the sketch, not the rows, is replicated to later days.
    """
    daily_sketches = (
        activity.filter(present("user_id", "login_time"))
        .groupBy(day_of(col("login_time")).alias("login_day"))
        .agg(count("*").alias("sessions"), _user_sketch().alias("users"))
    )
    day_offset = col("age")
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(windows) - 1)))
    )
    estimates = exploded.groupBy(
        date_add("login_day", day_offset).alias("activity_day")
    ).agg(
        F.sum(when(day_offset == 0, col("sessions"))).alias("total_sessions"),
        *[
            _merged_estimate(when(day_offset < days, col("users"))).alias(
                f"users_{days}d"
            )
            for days in windows
        ],
    )
    return estimates.filter(col("total_sessions").isNotNull())


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return approximate counts of values making up at least ``min_support`` of a string column.

    Values below ``min_support - error`` are never reported, and counts are off by less than
    ``error`` times the non-null count. A frequent-items sketch bounds memory at any cardinality.
    """
    # Sketch error is at most 3.5 / sketch_size of the total; this keeps it under error / 2.
    sketch_size = math.ceil(8 / error)
    threshold = min_support - error / 2
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    partial_sketches = (
        unpivoted.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("values"),
            expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("values").alias("column_total"),
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_support - error))})"
    )
    return merged_sketches.select(
        "column_name", inline(top_k).alias("value", "approx_count"), "column_total"
    ).filter(col("approx_count") >= threshold * col("column_total"))
