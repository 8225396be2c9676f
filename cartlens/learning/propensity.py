"""Propensity models for user churn and purchase conversion.

Features are aggregated once and materialized. MLlib then fits a logistic regression on the
training split, and every row is scored with a native column expression.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    md5,
    unix_date,
    zeroifnull,
)

from cartlens.functions.conditions import present
from cartlens.functions.measures import is_churned, is_completed, is_engaged
from cartlens.functions.times import calendar_days_between, time_literal
from cartlens.schemas import ATTEMPT_KEY
from cartlens.sources.workspace import materialize

_COMPUTERS = ("Desktop", "Mac")


def _log_amount(value: Column) -> Column:
    """Apply ``log1p``, treating null and negative values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _as_features(features: Mapping[str, Column]) -> list[Column]:
    return [
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    ]


def fit_predict_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the boolean ``label_col`` on rows not ``held_out`` and return a probability expression.

    Returns 0.5 if the training set is empty, or the label itself if there is only one class.
    """
    train_df = df.filter("NOT held_out").withColumn(
        "label", col(label_col).cast("double")
    )
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return lit(0.5 if positive_rate is None else positive_rate)
    vec_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(vec_df)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def churn_model(activity_df: DataFrame) -> DataFrame:
    """Predict each user's churn probability from their browsing and purchase behaviour.

    A quarter of users, selected by ID hash, are held out for evaluation. The account's active
    flag and its update and deletion times are excluded from the features to avoid target leakage.
    """
    login_time = col("login_time")
    minutes = col("session_duration_minutes")
    features = {
        "sessions": _log_amount(count("*")),
        "typical_minutes": avg(_log_amount(minutes)),
        "mean_minutes": _log_amount(avg(minutes)),
        "typical_price": avg(_log_amount(col("price"))),
        "engaged_share": _share(is_engaged()),
        "completed_share": _share(is_completed()),
        "failed_share": _share(col("purchase_status") == "failed"),
        "days_seen": _log_amount(
            calendar_days_between(F.min(login_time), F.max(login_time))
        ),
        "last_login_day": unix_date(F.max(login_time).cast("date")),
    }
    sessions_df = (
        activity_df.filter(col("user_id").isNotNull())
        .groupBy(*ATTEMPT_KEY, minutes, "price", "purchase_status")
        .agg(count_if(is_churned()).alias("closed_rows"))
    )
    users_df = sessions_df.groupBy("user_id").agg(
        (md5("user_id") < "4").alias("held_out"),
        (F.sum("closed_rows") > 0).alias("churned"),
        *_as_features(features),
    )
    users_df = materialize(users_df, "churn-features")
    probability = fit_predict_probability(users_df, list(features), "churned")
    return users_df.select(
        "user_id", "held_out", "churned", probability.alias("churn_probability")
    )


def conversion_model(activity_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each purchase attempt's conversion probability from price, duration and device.

    Attempts at or after ``cutoff`` are held out from training. Status is never used as a feature.
    """
    price = F.max("price")
    minutes = F.max("session_duration_minutes")
    features = {
        "price": _log_amount(price),
        "has_price": price > 0,
        "minutes": _log_amount(minutes),
        "has_minutes": minutes > 0,
        "engaged": bool_or(is_engaged()),
        "handheld": bool_or(~col("device_type").isin(*_COMPUTERS)),
    }
    attempts_df = (
        activity_df.filter(present(*ATTEMPT_KEY))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            (col("login_time") >= time_literal(cutoff)).alias("held_out"),
            (count_if(is_completed()) > 0).alias("converted"),
            *_as_features(features),
        )
    )
    attempts_df = materialize(attempts_df, "conversion-features")
    probability = fit_predict_probability(
        attempts_df, list(features), "converted"
    ).alias("conversion_probability")
    return attempts_df.select(*ATTEMPT_KEY, "held_out", "converted", probability)
