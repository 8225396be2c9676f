"""Tests for the persistent warehouse: standalone pipeline steps and incremental loads."""

from dataclasses import fields

import pytest

from cartlens import cli
from cartlens.plain_sql import build_statement
from cartlens.plans import queries, steps
from cartlens.reports.archive import DASHBOARD
from cartlens.schemas import ACTIVITY_SCHEMA, LOAD_SCHEMA
from cartlens.sources import filesystem
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.warehouse.maintained import IncrementalWarehouse
from cartlens.warehouse.star import StarSchema, WarehouseNotBuiltError
from tests.support import (
    SimulatedFailure,
    activity_row,
    assert_same_rows,
    ts,
    make_df,
    count_rows_written,
    run_sql,
    settings,
    fail_before_write,
    tuples,
    write_tables,
)

SQL_STATEMENT_BY_TABLE = {
    "staging": "stage_activity",
    "session_fact": "build_star_schema",
}


def write_source_from_query(data_dir, folder, query):
    """Create a data folder with the result of ``query`` as user_activity and return its path."""
    folder.mkdir()
    run_sql(
        data_dir,
        f"COPY ({query}) TO '{write_tables(folder)}/user_activity.parquet'; SELECT 1",
    )
    return str(folder)


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_downstream_commands_populate_dashboard_from_warehouse_path(
    spark, sample_dir, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    reports_dir = f"{tmp_path}/reports"
    cli.main(["build", f"{sample_dir}/user_activity.parquet", str(warehouse_dir)])
    mtimes_after_build = get_file_mtimes(warehouse_dir)
    assert (
        steps.run_key_tests(spark.newSession(), str(warehouse_dir))
        .filter("passed")
        .count()
        == 4
    )
    for kind in steps.REPORT_KINDS:
        cli.main(
            [
                "report",
                str(warehouse_dir),
                reports_dir,
                "--only",
                kind,
                "--run-time",
                "2025-01-01",
            ]
        )
    cli.main(["dashboard", reports_dir, "--save", f"{tmp_path}/feed"])
    report_names_df = spark.read.parquet(f"{tmp_path}/feed").select("report").distinct()
    assert {report for (report,) in tuples(report_names_df)} == set(DASHBOARD)
    assert get_file_mtimes(warehouse_dir) == mtimes_after_build


def test_key_tests_and_reports_raise_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(WarehouseNotBuiltError):
        steps.run_key_tests(spark, f"{tmp_path}/none")
    with pytest.raises(WarehouseNotBuiltError):
        steps.report(spark, f"{tmp_path}/none", f"{tmp_path}/reports", DEFAULT_AS_OF)
    assert list(tmp_path.iterdir()) == []


def test_load_propagates_dimension_changes_and_writes_only_affected_sessions(
    spark, tmp_path
):
    history_rows = [
        activity_row("leaves", "2024-01-01", email="l@example.com"),
        activity_row("leaves", "2024-01-02", is_active="no"),
        activity_row("joins", "2024-01-03", is_active="no"),
        activity_row(
            "shares", "2024-01-04", user_agent="x", os="Old", product_name="Desk"
        ),
        activity_row("untouched", "2024-01-05"),
    ]
    load_fields = {"load_date": "2025-01-08"}
    load_rows = [
        activity_row("leaves", "2024-01-01", is_active="no", **load_fields),
        activity_row(
            "joins",
            "2024-01-06",
            user_agent="x",
            os="New",
            email="j@example.com",
            **load_fields,
        ),
        activity_row(
            None, "2024-01-07", product_name="Desk", price="600", **load_fields
        ),
    ]
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.create(make_df(spark, history_rows, ACTIVITY_SCHEMA))
    warehouse.apply(make_df(spark, load_rows, LOAD_SCHEMA))
    fact_df = steps.open_warehouse(spark, str(tmp_path)).session_fact.orderBy(
        "login_time"
    )
    assert tuples(fact_df.select("user_id", "email", "os", "price_tier")) == [
        (None, None, None, "Budget"),
        (None, None, None, "Budget"),
        ("joins", "j@example.com", None, "Budget"),
        ("shares", None, "New", "Standard"),
        ("untouched", None, None, "Budget"),
        ("joins", "j@example.com", "New", "Budget"),
        (None, None, None, "Standard"),
    ]
    assert spark.read.parquet(f"{tmp_path}/session_fact/version=20250108").count() == 6


def test_load_too_large_to_broadcast_does_not_shuffle_history(spark, tmp_path):
    history_rows = [
        activity_row(f"u{n % 500}", f"{1980 + n // 500}-01-01") for n in range(20_000)
    ]
    load_rows = [
        activity_row(
            "u7", "1980-01-01", email="new@example.com", load_date="2025-01-08"
        )
    ]
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.create(make_df(spark, history_rows, ACTIVITY_SCHEMA))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_rows_written(
                spark, lambda: warehouse.apply(make_df(spark, load_rows, LOAD_SCHEMA))
            )
            < 20_000
        )
    fact_df = warehouse.read().session_fact
    assert dict(tuples(fact_df.groupBy("email").count())) == {
        "new@example.com": 40,
        None: 19_960,
    }


def test_load_is_atomic_and_retries_match_full_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def assert_matches_rebuild(source_dir):
        for table in fields(StarSchema):
            columns, expected = run_sql(
                source_dir,
                build_statement(SQL_STATEMENT_BY_TABLE.get(table.name, table.name)),
            )
            assert_same_rows(
                tuples(getattr(warehouse.read(), table.name).select(columns)), expected
            )

    warehouse = IncrementalWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.create(read_table(spark, awkward_dir, "user_activity"))
    loads_df = read_table(spark, awkward_dir, "activity_loads")
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            filesystem, "create_text", fail_before_write("session_fact/_versions")
        )
        warehouse.apply(loads_df)
    assert_matches_rebuild(awkward_dir)

    for _ in range(2):
        warehouse.create(None)
        warehouse.apply(loads_df)
    latest_records_sql = f"""
        SELECT * EXCLUDE (load_date, session_id, transact_id) FROM ({build_statement("keyed_activity")})
        QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY session_id)"""
    assert_matches_rebuild(
        write_source_from_query(awkward_dir, tmp_path / "held", latest_records_sql)
    )
