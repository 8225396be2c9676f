"""Named queries that run the models on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.learning import propensity, segments, suggestions
from cartlens.sources.tables import read_table

# Default train/test split: logins before this time are used for training, the rest for testing.
DEFAULT_CUTOFF = datetime(2024, 10, 1)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability of each user."""
    return propensity.churn_model(read_table(spark, data_dir, "user_activity"))


def conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the conversion probability of each purchase attempt."""
    return propensity.conversion_model(
        read_table(spark, data_dir, "user_activity"), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return segments.user_segments(read_table(spark, data_dir, "user_activity"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend three products that each user has not yet viewed."""
    return suggestions.product_suggestions(
        read_table(spark, data_dir, "user_activity"), cutoff
    )
