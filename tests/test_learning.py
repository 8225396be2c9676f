import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, when

from cartlens.functions.times import time_literal
from cartlens.learning import propensity, queries, segments, suggestions
from cartlens.schemas import ACTIVITY_SCHEMA
from cartlens.sources.tables import read_table
from tests.by_hand import area_under_curve
from tests.support import activity_row, assert_same_rows, make_df, run_sql, tuples

CUTOFF = queries.DEFAULT_CUTOFF


def check_probabilities(actual, expected, must_beat_baseline):
    """Check prediction coverage, range, training calibration and, optionally, holdout AUC.

    Rows in ``actual`` end with the holdout flag, label and predicted probability. Rows in
    ``expected`` have a baseline score in place of the probability.
    """
    baseline_scores = {row[:-1]: row[-1] for row in expected}
    assert Counter(row[:-1] for row in actual) == Counter(baseline_scores.keys())
    assert all(0 <= row[-1] <= 1 for row in actual)
    train_residuals = [row[-1] - row[-2] for row in actual if not row[-3]]
    assert not train_residuals or abs(np.mean(train_residuals)) < 0.01
    if must_beat_baseline:
        holdout_rows = [row for row in actual if row[-3]]
        labels = [row[-2] for row in holdout_rows]
        baseline_auc = area_under_curve(
            [baseline_scores[row[:-1]] for row in holdout_rows], labels
        )
        assert (
            area_under_curve([row[-1] for row in holdout_rows], labels)
            > baseline_auc + 0.02
        )


def test_churn_model_beats_session_duration_baseline(spark, any_dir, sample_dir):
    baseline_sql = """
        SELECT user_id, md5(user_id)[1] IN ('0', '1', '2', '3'), bool_or(is_active = 'no') IS TRUE,
            -coalesce(avg(session_duration_minutes), 0)
        FROM (SELECT DISTINCT * FROM user_activity) WHERE user_id IS NOT NULL GROUP BY user_id"""
    actual = tuples(queries.churn_model(spark, any_dir))
    check_probabilities(
        actual, run_sql(any_dir, baseline_sql)[1], any_dir == sample_dir
    )


def test_conversion_model_beats_price_baseline(spark, any_dir, sample_dir):
    baseline_sql = """
        SELECT user_id, login_time, product_name, login_time >= '2024-10-01',
            bool_or(purchase_status = 'completed') IS TRUE, -coalesce(max(price), 0)
        FROM user_activity WHERE COLUMNS('user_id|login_time|product_name') IS NOT NULL
        GROUP BY 1, 2, 3"""
    actual = tuples(queries.conversion_model(spark, any_dir))
    check_probabilities(
        actual, run_sql(any_dir, baseline_sql)[1], any_dir == sample_dir
    )


def assert_same_predictions(left, right, num_key_columns):
    left, right = (
        {row[:num_key_columns]: row[-1] for row in tuples(df)} for df in (left, right)
    )
    assert left == pytest.approx(right, abs=1e-6)


def test_holdout_labels_do_not_leak_into_models(spark, sample_dir):
    activity_df = read_table(spark, sample_dir, "user_activity")
    is_active = when(md5("user_id") < "4", "no").otherwise(col("is_active"))
    churned_df = activity_df.withColumns(
        {"is_active": is_active, "account_deleted": col("login_time")}
    )
    assert_same_predictions(
        propensity.churn_model(activity_df), propensity.churn_model(churned_df), 1
    )

    masked_status = when(
        col("login_time") < time_literal(CUTOFF), col("purchase_status")
    )
    masked_df = activity_df.withColumn("purchase_status", masked_status)
    prediction_dfs = [
        propensity.conversion_model(df, CUTOFF) for df in (activity_df, masked_df)
    ]
    assert_same_predictions(*prediction_dfs, 3)


@pytest.mark.parametrize(("user", "expected"), [("a", 0.5), ("b", 0.0)])
def test_churn_model_handles_empty_or_single_class_training_set(spark, user, expected):
    is_holdout = hashlib.md5(user.encode()).hexdigest() < "4"
    result_df = propensity.churn_model(
        make_df(spark, [activity_row(user)], ACTIVITY_SCHEMA)
    )
    assert tuples(result_df) == [(user, is_holdout, False, expected)]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(200):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_reference_kmeans(spark, any_dir):
    features_sql = """
        SELECT user_id, count(*), coalesce(avg(session_duration_minutes), 0),
            coalesce(avg(price), 0), count(*) FILTER (purchase_status = 'completed') / count(*)
        FROM (SELECT DISTINCT * FROM user_activity) WHERE user_id IS NOT NULL GROUP BY user_id"""
    actual = tuples(queries.user_segments(spark, any_dir))
    assert_same_rows([row[:-1] for row in actual], run_sql(any_dir, features_sql)[1])
    if actual:
        points = np.array([(np.log(row[1]), *row[2:5]) for row in actual])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        labels = np.array([row[-1] for row in actual])
        assert set(labels) == set(range(5))
        distances = squared_distances(
            points, np.array([points[labels == n].mean(axis=0) for n in range(5)])
        )
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        assert distances[
            range(len(labels)), labels
        ].sum() <= 1.15 * reference_kmeans_cost(points)


@pytest.mark.parametrize(
    "prices", [["1"], ["1", "2", "3"], ["1", "1.01", "50", "90000", "90000000"]]
)
def test_few_distinct_feature_vectors_get_separate_segments(spark, prices):
    rows = [
        activity_row(f"u{n}", price=price)
        for n, price in enumerate(prices + prices[:1] * 300)
    ]
    result_df = segments.user_segments(make_df(spark, rows, ACTIVITY_SCHEMA))
    pairs = set(tuples(result_df.select("avg_price", "segment")))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(prices)


def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, any_dir, sample_dir
):
    views_sql = """
        SELECT user_id, product_name, login_time < '2024-10-01' FROM user_activity
        WHERE COLUMNS('user_id|login_time|product_name') IS NOT NULL"""
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_train in run_sql(any_dir, views_sql)[1]:
        (train_views if is_train else holdout_views)[user].add(product)
    for user, *recommendation in sorted(
        tuples(queries.product_recommendations(spark, any_dir))
    ):
        recommendations[user].append(recommendation)
    assert set(recommendations) <= set(train_views)

    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    hits = baseline_hits = 0
    for user, products in train_views.items():
        popular = sorted(
            set(viewer_counts) - products, key=lambda name: (-viewer_counts[name], name)
        )[:3]
        ranks, names, scores = (
            zip(*recommendations[user]) if recommendations[user] else ((), (), ())
        )
        assert ranks == (1, 2, 3)[: len(popular)] and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(names) & set(viewer_counts) - products) == len(popular)
        hits += bool(holdout_views[user] & set(names))
        baseline_hits += bool(holdout_views[user] & set(popular))
    assert any_dir != sample_dir or hits > 1.5 * baseline_hits


def test_recommendations_ignore_views_on_or_after_cutoff(spark):
    train_rows = [
        activity_row(user, product_name=name) for user, name in ["aX", "bY", "bZ", "cZ"]
    ]
    holdout_rows = [
        activity_row(user, "2024-10-01", product_name=name)
        for user, name in ["aY", "dW"]
    ]
    result_df = suggestions.product_suggestions(
        make_df(spark, train_rows + holdout_rows, ACTIVITY_SCHEMA), CUTOFF
    )
    expected = [
        ("a", 1, "Z"),
        ("a", 2, "Y"),
        ("b", 1, "X"),
        ("c", 1, "Y"),
        ("c", 2, "X"),
    ]
    assert sorted(tuples(result_df.drop("score"))) == expected


def test_every_viewed_product_contributes_to_score(spark):
    rows = [activity_row("a", product_name=name) for name in "PPQRST"]
    rows += [activity_row("b", product_name=name) for name in "PQRSTX"]
    result_df = suggestions.product_suggestions(
        make_df(spark, rows, ACTIVITY_SCHEMA), CUTOFF
    )
    assert tuples(result_df) == [("a", 1, "X", pytest.approx(6 / 2**0.5))]
