"""Source drift detection: distribution shifts, daily volume anomalies and stale labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cartlens.functions.agents import platform_labels
from cartlens.functions.bands import engagement_level, product_tier
from cartlens.functions.conditions import present
from cartlens.functions.measures import sum_or_zero
from cartlens.functions.times import day_of
from cartlens.operators.reshape import explode_named_rows
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.sources.workspace import materialize


def _monitored_features() -> dict[str, Column]:
    source_columns = (
        "purchase_status",
        "is_active",
        "product_name",
        "state",
        *PLATFORM_COLUMNS,
    )
    price = col("price")
    return {
        **{name: col(name) for name in source_columns},
        "price_tier": when(price.isNotNull(), product_tier(price)),
        "engagement_level": engagement_level(col("session_duration_minutes")),
    }


def _count_feature_values(df: DataFrame, *keys: str) -> DataFrame:
    features = _monitored_features()
    unpivoted_df = df.withColumns(features).unpivot(
        list(keys), list(features), "feature", "value"
    )
    return unpivoted_df.groupBy(*keys, "feature", "value").count()


def load_drift(history_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Measure distribution drift from the historical baseline, per load and feature.

    ``distance`` is the total variation distance: the share of the load's rows that would have to
    change value for the distributions to match. Null counts as a value, so a column that stops
    being populated is also detected.
    """
    history_share = col("count") / history_df.agg(F.count("*")).scalar()
    baseline_df = _count_feature_values(history_df).select(
        "feature", "value", history_share.alias("usual_share")
    )
    # Safe to broadcast: there is only one row per load date.
    load_sizes_df = broadcast(
        loads_df.groupBy("load_date").agg(F.count("*").alias("load_rows"))
    )
    observed_df = _count_feature_values(loads_df, "load_date").join(
        load_sizes_df, "load_date"
    )
    join_condition = (observed_df["feature"] == baseline_df["feature"]) & observed_df[
        "value"
    ].eqNullSafe(baseline_df["value"])
    share_diff = col("count") / col("load_rows") - zeroifnull("usual_share")
    return (
        observed_df.join(baseline_df, join_condition, "left")
        .groupBy("load_date", observed_df["feature"], "load_rows")
        .agg(
            F.sum(greatest(share_diff, lit(0.0))).alias("distance"),
            count_if(col("usual_share").isNull()).alias("new_values"),
        )
    )


def daily_volume_anomalies(
    activity_df: DataFrame, window_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Compare daily session counts with the mean and stddev of the preceding ``window_days`` days.

    Days without sessions count as 0, so both outages and spikes are detected. The output covers
    the first day with a full lookback window through the last login, however long an outage lasts.
    """
    day = col("day")
    day_offset = col("age")
    count = col("count")
    login_day = day_of(col("login_time")).alias("day")
    daily_df = materialize(
        activity_df.filter(present("login_time")).groupBy(login_day).count(), "days"
    )
    prior_count = when(day_offset > 0, count).otherwise(0).cast("decimal(15,0)")
    total = F.sum(prior_count)
    sum_squares = F.sum(prior_count * prior_count)
    date_spine_df = daily_df.agg(sequence(F.min(day), F.max(day)).alias("days")).select(
        explode("days").alias("day"), lit(0).alias("count"), lit(0).alias("age")
    )
    rolling_stats_df = (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(window_days))))
        .unionByName(date_spine_df)
        .groupBy(date_add(day, day_offset).alias("activity_day"))
        .agg(
            sum_or_zero(when(day_offset == 0, count)).alias("sessions"),
            (total.cast("double") / window_days).alias("expected"),
            (sqrt(sum_squares * window_days - total * total) / window_days).alias(
                "deviation"
            ),
        )
    )
    first_day = daily_df.agg(F.min(day)).scalar()
    last_day = daily_df.agg(F.max(day)).scalar()
    residual = col("sessions") - col("expected")
    return rolling_stats_df.filter(
        col("activity_day").between(date_add(first_day, window_days), last_day)
    ).withColumns(
        {
            "z_score": try_divide(residual, "deviation"),
            "is_anomaly": F.abs(residual) > z_threshold * col("deviation"),
        }
    )


def platform_label_drift(activity_df: DataFrame) -> DataFrame:
    """Find stored platform labels that disagree with the current rules, and when they were used."""
    current_labels = platform_labels(col("user_agent"))
    label_pairs = {
        name: {"stored": col(name), "current": label}
        for name, label in current_labels.items()
    }
    comparison_df = activity_df.select(
        explode_named_rows("label", label_pairs), "login_time"
    )
    return (
        comparison_df.filter(~col("stored").eqNullSafe(col("current")))
        .groupBy("label", "stored", "current")
        .agg(
            F.count("*").alias("sessions"),
            F.min("login_time").alias("first_login"),
            F.max("login_time").alias("last_login"),
        )
    )
