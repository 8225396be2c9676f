from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartlens.analytics import estimates, queries
from cartlens.schemas import PLATFORM_COLUMNS
from tests import by_hand
from tests.support import (
    activity_row,
    assert_same_rows,
    ts,
    run_sql,
    tuples,
    write_tables,
)


def query_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def test_linked_accounts_match_user_email_connected_components(spark, any_dir):
    edges = []
    for record in query_rows(any_dir, "SELECT user_id, email FROM activity_raw"):
        user, email = map(by_hand.strip, record)
        if user:
            edges.append(
                (("user", user), ("email", email) if email else ("user", user))
            )
    expected = []
    for component in by_hand.groups(edges):
        users = [name for kind, name in component if kind == "user"]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_same_rows(tuples(queries.linked_accounts(spark, any_dir)), expected)


def test_journey_rank_matches_reference_pagerank(spark, any_dir):
    views = query_rows(
        any_dir, "SELECT DISTINCT user_id, login_time, product_name FROM user_activity"
    )
    views = sorted(view for view in views if None not in view)
    transitions = Counter(
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    )
    products = sorted({view[2] for view in views})
    expected = [
        (
            product,
            sum(transitions[source, product] for source in products),
            sum(transitions[product, target] for target in products),
            by_hand.page_rank(products, transitions)[product],
        )
        for product in products
    ]
    assert_same_rows(tuples(queries.product_journey_rank(spark, any_dir)), expected)


def test_sessions_count_on_each_day_spanned_with_exclusive_logout(spark, tmp_path):
    rows = [
        activity_row("long", "2024-01-01 23:00", logout_time="2024-01-04 00:00"),
        activity_row("a", "2024-01-03 09:00", logout_time="2024-01-03 10:00"),
        activity_row("b", "2024-01-03 10:00", logout_time="2024-01-03 11:00"),
    ]
    peaks_df = queries.peak_concurrent_sessions(
        spark, write_tables(tmp_path, user_activity=rows)
    )
    assert [row[1:] for row in sorted(tuples(peaks_df))] == [
        (1, 1, ts("2024-01-01 23:00")),
        (1, 1, ts("2024-01-02 00:00")),
        (3, 2, ts("2024-01-03 09:00")),
    ]


def assert_close_counts(estimated, exact, key_length):
    estimates_by_key = {row[:key_length]: row[key_length:] for row in estimated}
    assert len(estimated) == len(exact)
    for row in exact:
        assert estimates_by_key[row[:key_length]] == pytest.approx(
            row[key_length:], rel=0.05, abs=2
        )


def test_platform_user_estimates(spark, any_dir):
    exact_sql = """
        SELECT 3 - grouping(device_type) - grouping(os) - grouping(browser),
            device_type, os, browser, count(*), count(DISTINCT user_id)
        FROM user_activity GROUP BY ROLLUP (device_type, os, browser) HAVING count(*) > 0"""
    estimated = tuples(queries.approx_platform_users(spark, any_dir))
    assert_close_counts(estimated, query_rows(any_dir, exact_sql), 5)


def test_rolling_user_estimates(spark, any_dir):
    exact_sql = """
        WITH logins AS (SELECT user_id, login_time::DATE AS day FROM user_activity
            WHERE user_id IS NOT NULL)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT user_id) FILTER (day = today),
            count(DISTINCT user_id) FILTER (day > today - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM logins)
        JOIN logins ON day BETWEEN today - 29 AND today GROUP BY today"""
    estimated = tuples(queries.approx_rolling_active_users(spark, any_dir))
    assert_close_counts(estimated, query_rows(any_dir, exact_sql), 2)


def test_user_estimates_are_accurate_at_high_cardinality(spark):
    labels = [(col("id") % 2).cast("string").alias(name) for name in PLATFORM_COLUMNS]
    df = spark.range(400_000).select(
        (col("id") % 150_001).cast("string").alias("user_id"), *labels
    )
    for row in estimates.platform_users(df).collect():
        assert row.approx_users == pytest.approx(150_001, rel=0.03)


def test_quartile_estimates_are_within_rank_error_bound(spark, any_dir):
    values_sql = """
        SELECT product_name, measure, list(value::DOUBLE)
        FROM (
            UNPIVOT user_activity ON price, session_duration_minutes INTO NAME measure VALUE value)
        GROUP BY ALL"""
    values_by_group = {
        (product, measure): np.array(values)
        for product, measure, values in query_rows(any_dir, values_sql)
    }
    for product, measure, count, *quantiles in tuples(
        queries.approx_numeric_quartiles(spark, any_dir)
    ):
        values = values_by_group.pop((product, measure))
        assert (count, quantiles[0], quantiles[-1]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quantiles[1:]):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1
    assert not values_by_group


def assert_frequent_items(actual, exact_counts):
    total = exact_counts.total()
    reported = {
        value: count
        for _, value, count, reported_total in actual
        if reported_total == total
    }
    assert len(reported) == len(actual)
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= set(reported)
    for value, count in reported.items():
        assert (
            exact_counts[value] >= 0.004 * total
            and abs(count - exact_counts[value]) <= 0.001 * total
        )


def test_frequent_values(spark, any_dir):
    actual = tuples(queries.approx_frequent_values(spark, any_dir))
    for name in ("user_id", "ip_address", "user_agent"):
        exact_sql = f"SELECT {name}, count(*) FROM user_activity WHERE {name} IS NOT NULL GROUP BY 1"
        assert_frequent_items(
            [row for row in actual if row[0] == name],
            Counter(dict(query_rows(any_dir, exact_sql))),
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, bucket = col("id"), col("id") % 10_000
    value = (
        when(bucket < 50, "just enough")
        .when(bucket < 89, "too rare")
        .when(bucket < 3_400, "hot")
    )
    df = spark.range(300_000, numPartitions=5).select(
        value.otherwise(row_id.cast("string")).alias("x")
    )
    assert_frequent_items(
        tuples(estimates.frequent_values(df, ["x"])),
        Counter(df.toArrow()["x"].to_pylist()),
    )
