import os
from datetime import date

import pytest

from cartlens.cleaning.records import clean
from cartlens.plain_sql import build_statement
from cartlens.plans import batch
from cartlens.plans.metrics import MetricsStore
from cartlens.schemas import RAW_SCHEMA
from cartlens.sources import formats
from cartlens.sources.csv_drops import LandingFolder
from cartlens.sources.formats import write_export
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.sources.workspace import materialize
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    make_df,
    raw_record,
    count_rows_written,
    run_sql,
    stop,
    tuples,
    write_tables,
)

RUN_TIME = DEFAULT_AS_OF


def expected_manifest(data_dir, tmp_dir):
    """Compute the expected manifest in SQL, using the cleaned rows as the warehouse source."""
    cleaned_dir = write_tables(tmp_dir)
    cleaned_sql = f"SELECT * EXCLUDE (row_id, transact_id) FROM ({build_statement('cleaned_activity')})"
    run_sql(
        data_dir,
        f"COPY ({cleaned_sql}) TO '{cleaned_dir}/user_activity.parquet'; SELECT 1",
    )
    totals_sql = "SELECT count(*), coalesce(sum(price) FILTER (purchase_status = 'completed'), 0) FROM "
    (source_totals,) = run_sql(cleaned_dir, f"{totals_sql} user_activity")[1]
    (fact_totals,) = run_sql(
        cleaned_dir, f"{totals_sql} ({build_statement('build_star_schema')})"
    )[1]
    users = run_sql(cleaned_dir, build_statement("dim_user"))[1]
    reports = run_sql(cleaned_dir, build_statement("report_suite"))[1]
    output_names = "cleaned_csv cleaned_json cleaned_parquet staging published_json published_parquet"
    return [
        *[(name, *source_totals) for name in output_names.split()],
        ("dim_user", len(users), None),
        ("session_fact", *fact_totals),
        *[(name, row_count, amount) for name, _, _, row_count, amount in reports],
    ]


def write_landing_folder(spark, data_dir, folder):
    write_export(
        read_table(spark, data_dir, "activity_raw").repartition(3), str(folder), "csv"
    )
    return str(folder)


def test_edge_case_records_round_trip_through_csv(spark, awkward_dir, tmp_path):
    raw_df = batch.read_raw_export(
        spark, write_landing_folder(spark, awkward_dir, tmp_path / "in")
    )
    exports = batch.prepare(
        raw_df, batch.Outputs.under(f"{tmp_path}/out"), RUN_TIME.date()
    )
    _, expected = run_sql(awkward_dir, build_statement("cleaned_activity"))
    assert_same_rows(tuples(exports["parquet"]), expected)
    assert_same_rows(tuples(exports["json"]), expected)
    expected_csv = [
        tuple(None if value == "" else value for value in row) for row in expected
    ]
    assert_same_rows(tuples(exports["csv"]), expected_csv)

    metrics = MetricsStore(spark, f"{tmp_path}/out/metrics")
    for stored_df, name in (
        (metrics.audits(), "cleaning_audit"),
        (metrics.profiles(), "quality_profile"),
    ):
        assert_same_rows(
            tuples(stored_df.drop("run_date")),
            run_sql(awkward_dir, build_statement(name))[1],
        )


def test_prepare_writes_similar_row_counts_for_split_and_whole_files(
    spark, sample_dir, tmp_path
):
    folder = write_landing_folder(spark, sample_dir, tmp_path / "in")
    cleaned_dfs = []

    def prepare(whole_file_bytes):
        raw_df = LandingFolder(spark, folder, whole_file_bytes).raw_export()
        outputs = batch.Outputs.under(f"{tmp_path}/out-{whole_file_bytes}")
        cleaned_dfs.append(batch.prepare(raw_df, outputs, RUN_TIME.date())["parquet"])

    assert count_rows_written(spark, lambda: prepare(0)) < 1.2 * count_rows_written(
        spark, lambda: prepare(1 << 30)
    )
    assert_same_rows(*map(tuples, cleaned_dfs))


def test_metrics_rerun_overwrites_only_its_run_date(spark, tmp_path):
    metrics = MetricsStore(spark, str(tmp_path))
    for day, record_count in ((1, 1), (2, 2), (2, 3)):
        raw_df = make_df(spark, map(raw_record, range(record_count)), RAW_SCHEMA)
        metrics.record(
            date(2025, 1, day), raw_df, materialize(clean(raw_df), "cleaned")
        )
    overview_df = metrics.overview().select(
        "run_date", "initial_records", "cleaned_records"
    )
    assert sorted(tuples(overview_df)) == [
        (date(2025, 1, 1), 1, 1),
        (date(2025, 1, 2), 3, 3),
    ]


def test_republish_overwrites_both_formats_without_leftover_directories(
    spark, tmp_path
):
    location = tmp_path / "new" / "bucket"
    for record_count in (5, 2):
        cleaned_df = clean(
            make_df(spark, map(raw_record, range(record_count)), RAW_SCHEMA)
        )
        exports = batch.publish(materialize(cleaned_df, "cleaned"), location.as_uri())
    assert_same_rows(tuples(exports["json"]), tuples(exports["parquet"]))
    assert exports["json"].count() == 2
    folders = sorted(path.name for path in location.rglob("*") if path.is_dir())
    assert folders == ["cleaned_data.json", "cleaned_data.parquet"]


@pytest.mark.parametrize("failing", ["parquet", "json"])
def test_failed_write_preserves_previously_published_data(
    spark, tmp_path, monkeypatch, failing
):
    def make_cleaned_df(record_count):
        raw_df = make_df(spark, map(raw_record, range(record_count)), RAW_SCHEMA)
        return materialize(clean(raw_df), "cleaned")

    def write_then_fail(df, path, file_format):
        write_export(df, path, file_format)
        if file_format == failing:
            stop()

    location = tmp_path / "published"
    batch.publish(make_cleaned_df(5), str(location))
    snapshot = {
        path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
    }
    monkeypatch.setattr(formats, "write_export", write_then_fail)
    with pytest.raises(SimulatedFailure):
        batch.publish(make_cleaned_df(2), str(location))
    assert {
        path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
    } == snapshot
