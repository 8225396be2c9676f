"""Segment users by session and purchase behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from cartlens.functions.measures import is_completed, unrounded_mean
from cartlens.operators.dedup import deduplicate_rows
from cartlens.session import run_concurrently
from cartlens.sources.workspace import materialize


def user_habits(activity_df: DataFrame) -> DataFrame:
    """Deduplicate, then compute per-user sessions, mean duration and price, and completion rate."""
    valid_df = activity_df.filter(F.col("user_id").isNotNull())
    deduped_df = deduplicate_rows(
        valid_df, ["user_id", "session_duration_minutes", "price", "purchase_status"]
    )
    return deduped_df.groupBy("user_id").agg(
        count("*").alias("sessions"),
        zeroifnull(unrounded_mean(F.col("session_duration_minutes"))).alias(
            "avg_minutes"
        ),
        zeroifnull(unrounded_mean(F.col("price"))).alias("avg_price"),
        (count_if(is_completed()) / count("*")).alias("completed_share"),
    )


def _standardized_features(users_df: DataFrame) -> Column:
    """Return each user's features as an array of z-scores. Constant features map to 0."""
    features = [
        log("sessions"),
        *map(F.col, ("avg_minutes", "avg_price", "completed_share")),
    ]
    stddev_exprs = [when(F.min(col) < F.max(col), stddev_pop(col)) for col in features]
    means, stddevs = users_df.agg(
        array(*map(avg, features)), array(*stddev_exprs)
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, mean, stddev in zip(features, means, stddevs)
    ]
    return array(*z_scores)


def _fill_empty_segments(df: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one point to each empty segment, while another has multiple distinct points.

    K-means leaves segments empty when there are very few points or they are nearly identical.
    """
    point, segment = F.col("point"), F.col("segment")
    while True:
        candidate = when(F.min(point) < F.max(point), F.max(point))
        candidate_by_segment = dict(df.groupBy(segment).agg(candidate).collect())
        empty_segments = set(range(num_segments)) - set(candidate_by_segment)
        if not empty_segments or not any(candidate_by_segment.values()):
            return df
        should_move = point == lit(max(filter(None, candidate_by_segment.values())))
        df = df.withColumn(
            "segment", when(should_move, min(empty_segments)).otherwise(segment)
        )


def user_segments(
    activity_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's features and ``segment`` from the lowest-cost seeded k-means run."""
    users_df = materialize(user_habits(activity_df), "user-habits")
    if users_df.isEmpty():
        return users_df.withColumn("segment", lit(0))
    points_df = users_df.withColumn("point", _standardized_features(users_df))
    points_df = points_df.withColumn("features", array_to_vector("point"))
    kmeans = partial(
        KMeans, k=num_segments, predictionCol="segment", maxIter=100, tol=0.01
    )
    fit_tasks = [partial(kmeans(seed=seed).fit, points_df) for seed in range(num_runs)]
    models = run_concurrently(activity_df.sparkSession, *fit_tasks)
    best = min(models, key=lambda model: model.summary.trainingCost)
    return _fill_empty_segments(best.transform(points_df), num_segments).drop(
        "point", "features"
    )
