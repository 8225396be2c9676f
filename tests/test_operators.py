import random
from collections import Counter
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from cartlens.functions.times import time_literal
from cartlens.operators.components import connected_components
from cartlens.operators.cooccurrence import cooccurrences
from cartlens.operators.dedup import deduplicate_by_key
from cartlens.operators.joins import (
    having_keys_of,
    lookup_join,
    upsert,
    without_keys_of,
)
from cartlens.operators.ordered import (
    max_preceding,
    min_following,
    top_n_per_group,
    sum_preceding,
    with_running_aggregates,
)
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.random_walk import walk_scores
from cartlens.operators.skew import HotKeys
from tests import by_hand
from tests.support import (
    assert_same_rows,
    ts,
    make_df,
    get_executed_plan,
    count_rows_written,
    settings,
    tuples,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third share one hot key and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1_000)
    return spark.range(30_000, numPartitions=48).select("id", key.alias("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", [[None, *range(0, 900, 2)], range(1, 900, 2)])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how, known):
    labels = {key: f"label {key}" for key in known}
    dim_df = make_df(spark, labels.items(), "key long, label string")
    expected = {
        "left": [(*row, labels.get(row[1])) for row in tuples(skewed)],
        "inner": [(*row, labels[row[1]]) for row in tuples(skewed) if row[1] in labels],
        "left_semi": [row for row in tuples(skewed) if row[1] in labels],
        "left_anti": [row for row in tuples(skewed) if row[1] not in labels],
    }
    assert sorted(tuples(lookup_join(skewed, dim_df, ["key"], how))) == expected[how]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("shape", ["identical rows", "one partition"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, shape):
    skewed = skewed.drop("id") if shape == "identical rows" else skewed.coalesce(1)
    dim_df = spark.range(1_000).select(col("id").alias("key"), col("id").alias("label"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = lookup_join(skewed, dim_df, ["key"]).select(
            "label", spark_partition_id()
        )
        assert (
            max(Counter(partition for _, partition in tuples(joined_df)).values())
            < 30_000 / 10
        )


def test_with_periods_splits_only_hot_keys_and_handles_bursts(skewed):
    offset_micros = when(col("id") < 20_000, col("id")).otherwise(col("id") * 10**9)
    event_time = (
        time_literal(ts("2024-01-01")) + lit(timedelta(microseconds=1)) * offset_micros
    )
    periods_df = HotKeys(skewed.withColumn("time", event_time), ["key"]).with_periods(
        "time"
    )
    row_counts = Counter(
        tuples(periods_df.filter("period IS NOT NULL").select("key", "period"))
    )
    assert {key for key, _ in row_counts} == {0, None}
    assert row_counts.total() == skewed.filter("key = 0 OR key IS NULL").count()
    assert max(row_counts.values()) < 1_500
    assert not HotKeys(skewed, ["id"]).exist()


def test_salt_bucket_size_is_capped_regardless_of_table_size(spark, monkeypatch):
    monkeypatch.setattr("cartlens.operators.skew._SLOTS", 16)
    monkeypatch.setattr("cartlens.operators.skew._LANES", 2)
    monkeypatch.setattr("cartlens.operators.skew._MAX_LANE_ROWS", 600)
    df = spark.range(100_000).select(greatest("id", lit(2_000)).alias("key"))
    buckets_per_key = dict(tuples(df.select("key", HotKeys(df, ["key"]).lanes())))
    assert buckets_per_key[2_000] == 4
    assert Counter(buckets_per_key.values())[1] > 90_000


def test_upsert_replaces_all_rows_for_matching_keys(spark):
    target_df = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    updates_df = make_df(
        spark, [("a", 5), (None, 6), ("c", 7), ("c", 8)], "key string, value int"
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert_same_rows(tuples(merged_df), [("b", 3), *tuples(updates_df)])
    assert_same_rows(tuples(upsert(merged_df, updates_df, ["key"])), tuples(merged_df))


@pytest.mark.parametrize("select", [having_keys_of, without_keys_of])
def test_semi_and_anti_joins_avoid_full_shuffle_without_broadcast(
    spark, no_broadcast, select
):
    left_keys = [None, 0, *range(20_000)]
    right_keys = [None, 0, *range(-100, 20_000, 100)]
    actual = []
    left_df, right_df = (
        make_df(spark, zip(values), "key long") for values in (left_keys, right_keys)
    )
    assert (
        count_rows_written(
            spark, lambda: actual.extend(tuples(select(left_df, right_df, ["key"])))
        )
        < 2_000
    )
    is_semi_join = select is having_keys_of
    assert_same_rows(
        actual, [(key,) for key in left_keys if (key in right_keys) == is_semi_join]
    )


def test_semi_and_anti_joins_match_keys_of_different_types(spark, no_broadcast):
    left_df = spark.range(3)
    right_df = make_df(spark, [(1,)], "id int")
    assert tuples(having_keys_of(left_df, right_df, ["id"])) == [(1,)]
    assert sorted(tuples(without_keys_of(left_df, right_df, ["id"]))) == [(0,), (2,)]


def test_deduplicate_by_key_is_independent_of_input_order(spark, skewed):
    deduped_df = deduplicate_by_key(skewed.orderBy(desc("id")), col("key"), ["id"])
    expected = {key: row_id for row_id, key in reversed(tuples(skewed))}
    assert {key: row_id for row_id, key in tuples(deduped_df)} == expected


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_running_aggregates_are_independent_of_period_width(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.choice("abc"), t, rng.choice([None, None, rng.randrange(50)]))
        for t in range(200)
    ]
    value = col("value")
    period = when(col("key") != "c", floor(col("t") / width))
    result_df = with_running_aggregates(
        make_df(spark, rng.sample(rows, len(rows)), "key string, t int, value int"),
        ["key"],
        ["t"],
        period,
        greatest=max_preceding(value),
        least=min_following(value),
        total=sum_preceding(value),
    )
    expected = []
    for key, t, current in rows:
        preceding = [v for k, u, v in rows if k == key and u < t and v is not None]
        following = [v for k, u, v in rows if k == key and u > t and v is not None]
        expected.append(
            (
                key,
                t,
                current,
                max(preceding, default=None),
                min(following, default=None),
                sum(preceding),
            )
        )
    assert_same_rows(tuples(result_df), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_n_per_group(skewed, ["key"], [desc("id")], 2))
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [1, 1, 1, 1, 9],
        [-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e308],
        (1 + np.arange(20_001) * 2.0**-52).tolist(),
        np.random.default_rng(1).normal(size=5_002).tolist(),
        np.random.default_rng(2).integers(10_000, 10_100, 3_000).tolist()
        + [10_050] * 1_500,
    ],
    ids=["one", "ties", "extremes", "adjacent doubles", "signed", "hot value"],
)
def test_quantiles_are_exact(spark, values):
    probs = [0, 0.25, 0.5, 0.75, 1]
    rows = [(float(value), -float(value), None) for value in values] + [
        (None, float("nan"), None)
    ]
    actual = exact_quantiles(
        make_df(spark, rows, "x double, y double, z double"), "xyz", probs
    )
    assert actual["z"] == []
    for name, column in (("x", np.array(values)), ("y", -np.array(values))):
        assert [q.lower for q in actual[name]] == list(
            np.quantile(column, probs, method="lower")
        )
        assert [q.upper for q in actual[name]] == list(
            np.quantile(column, probs, method="higher")
        )
        assert [float(q.exact) for q in actual[name]] == pytest.approx(
            np.quantile(column, probs)
        )


def collect_components(spark, edges):
    nodes_by_component = {}
    for node, component in tuples(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    return sorted(sorted(nodes) for nodes in nodes_by_component.values())


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(3_000)] + [
        (5_000, n) for n in range(4_000, 4_900)
    ]
    edges += [tuple(rng.sample(range(6_000, 7_000), 2)) for _ in range(600)]
    assert collect_components(spark, edges) == sorted(
        map(sorted, by_hand.groups(edges))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_on_linked_hubs_without_broadcast(spark):
    edges = [(hub, 1_000 * hub + n) for hub in (1, 2, 3) for n in range(900)] + [
        (1_000, 2_000)
    ]
    assert collect_components(spark, edges) == sorted(
        map(sorted, by_hand.groups(edges))
    )


def test_connected_components_ignore_self_loops_and_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None), (None, None)]) == []


@pytest.mark.parametrize(
    "moves",
    [{("a", "b"): 3, ("a", "c"): 9, ("b", "a"): 1, ("b", "c"): 2, ("d", "a"): 5}, {}],
    ids=["some moves", "only dead ends"],
)
def test_walk_scores_match_reference_pagerank(spark, moves):
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in moves.items()],
        "source string, target string, weight long",
    )
    nodes_df = make_df(spark, [(name,) for name in "abcde"], "node string")
    expected = by_hand.page_rank(list("abcde"), moves)
    assert dict(tuples(walk_scores(nodes_df, edges_df))) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_cooccurrences_count_all_pairs_in_large_baskets(spark, block_size):
    rng = random.Random(9)
    baskets = [list(range(40))] + [
        sorted(rng.sample(range(9), rng.randrange(5))) for _ in range(300)
    ]
    basket_items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(baskets) for item in items],
        "o int, i int",
    )
    expected = Counter(
        pair for items in baskets for pair in combinations_with_replacement(items, 2)
    )
    actual = tuples(cooccurrences(basket_items_df, "o", "i", block_size))
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
