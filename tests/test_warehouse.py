from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from cartlens.plain_sql import build_statement
from cartlens.schemas import ACTIVITY_SCHEMA, LOAD_SCHEMA
from cartlens.sources import filesystem
from cartlens.sources.tables import read_table
from cartlens.sources.workspace import materialize
from cartlens.warehouse import dimensions, incremental, star
from tests.support import (
    SimulatedFailure,
    activity_row,
    assert_same_rows,
    ts,
    make_df,
    get_executed_plan,
    run_sql,
    settings,
    fail_before_write,
    tuples,
)


def create_activity_df(spark, *rows):
    return make_df(spark, rows, ACTIVITY_SCHEMA)


def test_dim_product_uses_alphabetically_last_tier(spark):
    activity_df = create_activity_df(
        spark, activity_row("a", price="600"), activity_row("a", price="3000")
    )
    assert tuples(dimensions.dim_product(activity_df)) == [("Lamp", 3000, "Standard")]


def test_dim_platform_uses_labels_from_single_row_including_nulls(spark):
    activity_df = create_activity_df(
        spark,
        activity_row("a", "2024-01-01", user_agent="x", device_type="Old", os="Old"),
        activity_row("a", "2024-01-02", user_agent="x", os="New"),
        activity_row("a", None, user_agent="x", device_type="Undated"),
        activity_row("a", None, user_agent="", device_type="Undated"),
    )
    expected = [("x", None, "New", None), ("", "Undated", None, None)]
    assert_same_rows(tuples(dimensions.dim_platform(activity_df)), expected)


def test_fact_keeps_never_active_users_with_null_user_id_and_email(spark):
    activity_df = create_activity_df(
        spark,
        activity_row("stayed", "2024-01-01", email="s@example.com"),
        activity_row("stayed", "2024-01-02", is_active="no", email="z@example.com"),
        activity_row("left", is_active="no", email="l@example.com"),
        activity_row("gone", is_active="no"),
        activity_row("gone", is_active="no"),
    )
    expected = [("stayed", "s@example.com")] * 2 + [(None, None)] * 2
    assert_same_rows(
        tuples(star.derive_fact(activity_df).select("user_id", "email")), expected
    )


def test_fact_with_large_dimensions_shuffles_twice_and_avoids_guest_skew(spark):
    template_row = create_activity_df(spark, activity_row("a")).first().asDict()
    activity_df = spark.range(30_000, numPartitions=4).select(
        "id",
        *[
            lit(template_row[c.name]).cast(c.dataType).alias(c.name)
            for c in ACTIVITY_SCHEMA
        ],
    )
    column_overrides = {
        "user_id": expr("if(id % 3 = 0, 'guest', md5(string(id)))"),
        "user_agent": expr("md5(string(id % 9000))"),
        "login_time": expr("login_time + make_dt_interval(0, 0, id)"),
    }
    activity_df = materialize(activity_df.withColumns(column_overrides), "activity")
    builders = (
        dimensions.stage,
        dimensions.dim_user,
        dimensions.dim_product,
        dimensions.dim_platform,
    )
    tables = [materialize(build(activity_df), "table") for build in builders]
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        fact_df = star.session_fact(*tables)
        # Two shuffles for the fact, plus one each for the user and platform dimensions.
        assert get_executed_plan(fact_df).count("Exchange hashpartitioning") == 2 + 2
        partition_sizes = [
            size for _, size in tuples(fact_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_rebuild_fully_overwrites_star_schema_tables(spark, tmp_path):
    stale_file = tmp_path / "staging" / "part-00000-of-a-stopped-build.parquet"
    stale_file.parent.mkdir()
    stale_file.write_text("cut off")
    for user in ("first", "second"):
        star.build_star_schema(
            create_activity_df(spark, activity_row(user)), "rebuilt", str(tmp_path)
        )
    star_schema = star.open_star_schema(spark, "rebuilt")
    for table_df in (
        star_schema.staging,
        star_schema.dim_user,
        star_schema.session_fact,
    ):
        assert tuples(table_df.select("user_id")) == [("second",)]


def test_store_by_login_day_sorts_prunes_and_overwrites_partitions(
    spark, awkward_dir, tmp_path
):
    fact_df = star.derive_fact(read_table(spark, awkward_dir, "user_activity"))
    partitioned_df = star.store_by_login_day(fact_df, str(tmp_path))
    assert_same_rows(tuples(partitioned_df.drop("login_day")), tuples(fact_df))
    for path in tmp_path.glob("*/part-*"):
        rows = pq.ParquetFile(path).read(["user_id", "product_name"]).to_pylist()
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
    plan = get_executed_plan(partitioned_df.filter("login_day = DATE '2024-02-29'"))
    assert "PartitionFilters: [isnotnull(login_day" in plan

    star.store_by_login_day(
        star.derive_fact(create_activity_df(spark, activity_row("a"))), str(tmp_path)
    )
    assert [path.name for path in tmp_path.glob("login_day=*")] == [
        "login_day=2024-01-02"
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    history_df = create_activity_df(
        spark,
        *[activity_row("a", login) for login in ("2024-01-01", "2024-01-02", None)],
    )
    correction = activity_row("a", "2024-01-02", price="7", load_date="2025-01-08")
    store = incremental.SessionStore(spark, str(tmp_path))
    incremental.upsert_sessions(
        store, history_df, make_df(spark, [correction], LOAD_SCHEMA)
    )
    rewritten_partitions = [
        path.name for path in Path(tmp_path, "version=20250108").glob("login_day=*")
    ]
    assert rewritten_partitions == ["login_day=2024-01-02"]
    actual = sorted(tuples(store.read().select("price", "load_date")))
    assert actual == [(7, date(2025, 1, 8)), (100, None), (100, None)]


def test_empty_target_accepts_all_rows_then_only_logins_after_watermark(
    spark, tmp_path
):
    load_rows = [
        activity_row("undated", None, load_date="2025-01-01"),
        activity_row("first", "2024-05-01", load_date="2025-01-08"),
        activity_row("first", "2024-05-01", price="1", load_date="2025-01-15"),
        activity_row("equal", "2024-05-01", load_date="2025-01-15"),
        activity_row("undated again", None, load_date="2025-01-15"),
        activity_row("later", "2024-05-01 00:00:00.000001", load_date="2025-01-15"),
    ]
    inputs = create_activity_df(spark), make_df(spark, load_rows, LOAD_SCHEMA)
    store = incremental.SessionStore(spark, str(tmp_path))
    incremental.load_new_sessions(store, *inputs)
    assert sorted(row.user_id for row in store.read().collect()) == [
        "first",
        "later",
        "undated",
    ]
    assert sorted(tuples(incremental.late_load_audit(*inputs))) == [
        (date(2025, 1, 1), None, 1, 1, 0, 0, 0, None),
        (date(2025, 1, 8), None, 1, 1, 0, 0, 0, None),
        (date(2025, 1, 15), ts("2024-05-01"), 4, 1, 1, 1, 1, ts("2024-05-01")),
    ]


@pytest.mark.parametrize(
    ("open_store", "load", "stated_as"),
    [
        (incremental.SessionDeltaStore, incremental.upsert_sessions, "upsert_sessions"),
        (incremental.SessionStore, incremental.upsert_sessions, "upsert_sessions"),
        (
            incremental.SessionStore,
            incremental.load_new_sessions,
            "incremental_fact_load",
        ),
        (
            incremental.user_store,
            incremental.load_updated_users,
            "incremental_user_load",
        ),
    ],
)
def test_failed_load_leaves_target_unchanged_and_completes_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch, open_store, load, stated_as
):
    history_df = read_table(spark, awkward_dir, "user_activity")
    loads_df = read_table(spark, awkward_dir, "activity_loads")
    target = open_store(spark, str(tmp_path))
    load(target, history_df, loads_df.filter("load_date < DATE '2025-02-01'"))
    rows_before = tuples(target.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(filesystem, "create_text", fail_before_write("_versions"))
        load(target, history_df, loads_df)
    assert_same_rows(tuples(target.read()), rows_before)

    # Restarts do not re-read the history, and the second restart is a no-op.
    for _ in range(2):
        load(open_store(spark, str(tmp_path)), None, loads_df)
    assert_same_rows(
        tuples(target.read()), run_sql(awkward_dir, build_statement(stated_as))[1]
    )


@pytest.mark.parametrize(
    "late_date", ["2025-01-08", "2025-01-15"], ids=["delayed", "second piece"]
)
def test_late_load_raises_instead_of_being_skipped(spark, tmp_path, late_date):
    on_time_row = activity_row("a", load_date="2025-01-15")
    late_row = activity_row("b", load_date=late_date)
    store = incremental.SessionDeltaStore(spark, str(tmp_path))
    incremental.upsert_sessions(
        store, create_activity_df(spark), make_df(spark, [on_time_row], LOAD_SCHEMA)
    )
    with pytest.raises(incremental.LateLoadError, match=late_date):
        incremental.upsert_sessions(
            store, None, make_df(spark, [on_time_row, late_row], LOAD_SCHEMA)
        )
