"""Tests for reports against hand-computed results, and for saving and reading the report suite."""

from contextlib import suppress
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from cartlens.plain_sql import build_statement
from cartlens.reports import archive, churn, engagement, queries, sales, suite
from cartlens.schemas import ACTIVITY_SCHEMA, FILE_SCHEMA
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.sources.workspace import materialize
from cartlens.warehouse.dimensions import dim_user
from cartlens.warehouse.star import derive_fact
from tests import by_hand
from tests.support import (
    activity_row,
    assert_same_rows,
    ts,
    make_df,
    run_sql,
    settings,
    tuples,
)


def model(spark, *rows):
    activity_df = make_df(spark, rows, ACTIVITY_SCHEMA)
    return derive_fact(activity_df), dim_user(activity_df)


def test_mean_purchase_value_includes_views_without_purchase(spark):
    fact_df, _ = model(
        spark,
        activity_row("a"),
        activity_row("b", price="300", purchase_status="failed"),
    )
    assert tuples(sales.product_performance(fact_df)) == [
        ("Lamp", 2, 1, 50.0, 100.0, 50.0)
    ]


def test_large_revenue_does_not_overflow_and_rounds_half_up(spark):
    fact_df, _ = model(
        spark, activity_row("a", price="99999999.99"), activity_row("b", price="1.02")
    )
    assert tuples(sales.product_performance(fact_df)) == [
        ("Lamp", 2, 2, 50000000.51, 100000001.01, 100)
    ]


def test_reports_enforce_minimum_group_sizes(spark):
    rows = [
        activity_row(
            f"{size}-{n}", user_agent=str(size), os=str(size), job_title=str(size)
        )
        for size in (5, 6, 10, 11)
        for n in range(size)
    ]
    fact_df, users_df = model(spark, *rows)
    assert [row.os for row in engagement.platform_behavior(fact_df).collect()] == ["11"]
    assert [row.os for row in churn.churn_by_platform(fact_df).collect()] == [
        "10",
        "11",
        "6",
    ]
    assert [
        row.job_title for row in sales.job_title_impact(fact_df, users_df).collect()
    ] == ["11", "10", "6"]


def test_session_detail_keeps_separator_when_first_name_is_null(spark):
    row = activity_row(
        "a", "2024-01-02 10:00", logout_time="2024-01-02 11:09", last_name="Doe"
    )
    detail = engagement.session_detail(*model(spark, row)).first()
    assert (detail.full_name, *detail[-3:]) == (" Doe", 69 * 60_000_000, 1.2, 69.0)


def test_reconciliation_detects_mismatched_totals(spark):
    fact_df, _ = model(spark, activity_row("a"), activity_row("b", product_name="Desk"))
    reports = suite.reconcilable_reports(fact_df, DEFAULT_AS_OF)
    desks_df = fact_df.filter("product_name = 'Desk'")
    reports["purchase_analysis"] = partial(sales.product_performance, desks_df)
    mismatches_df = suite.reconcile(reports).filter("NOT agrees").drop("agrees")
    assert sorted(tuples(mismatches_df)) == [("revenue", 100, 200), ("visits", 1, 2)]


def test_saved_reports_preserve_row_order_in_dashboard_feed(
    spark, sample_dir, tmp_path
):
    fact_df = materialize(
        derive_fact(read_table(spark, sample_dir, "user_activity")), "fact"
    )
    report_df = sales.product_performance(fact_df)
    save = partial(suite.save_reports, spark, folder=str(tmp_path))
    save({"purchase_analysis": lambda: report_df.limit(1)}, run_time=ts("2025-06-30"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        save({"purchase_analysis": lambda: report_df}, run_time=ts("2025-07-01"))
    (tmp_path / "lifecycle_analysis_20250101_000000.csv").write_text(
        "total_accounts\n7\n"
    )
    assert len(list(tmp_path.glob("purchase_analysis_20250701_000000.csv/part-*"))) > 1
    assert (
        archive.describe_run(spark, str(tmp_path), ts("2025-06-30")).first().row_count
        == 1
    )

    feed_df = archive.dashboard_feed(
        archive.read_latest_reports(spark, str(tmp_path), [*archive.DASHBOARD])
    )
    views_df = (
        feed_df.filter("measure = 'total_views'")
        .orderBy("record_no")
        .select("label", "value")
    )
    assert tuples(views_df) == [
        (row.product_name or "", row.total_views) for row in report_df.collect()
    ]
    assert feed_df.filter("measure = 'total_accounts'").first().value == 7


def test_saved_reports_avoid_scientific_notation_and_allow_special_chars_in_names(
    spark, tmp_path
):
    report_df = make_df(
        spark, [("a", 123456789.5), ("b", None)], "name string, revenue double"
    )
    suite.save_reports(
        spark, {"sales [eu+uk]": lambda: report_df}, str(tmp_path), DEFAULT_AS_OF
    )
    actual = tuples(
        archive.read_latest_reports(spark, str(tmp_path), ["sales [eu+uk]"])
    )
    assert actual == [
        ("sales [eu+uk]_20250701_000000.csv", "name,revenue\na,123456789.50\nb,\n")
    ]
    assert archive.describe_run(spark, str(tmp_path), ts("2020-01-01")).isEmpty()


def test_save_reports_raises_and_leaves_no_output_when_a_report_fails(spark, tmp_path):
    reports = {
        "sound": lambda: spark.range(1),
        "broken": lambda: spark.range(1).filter(raise_error("no").isNull()),
    }
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        suite.save_reports(spark, reports, str(tmp_path), DEFAULT_AS_OF)
    assert list(tmp_path.iterdir()) == []


def test_refresh_dashboard_matches_sql_reference(spark, awkward_dir):
    statement_by_report = {
        "lifecycle_analysis": "lifecycle_report",
        "purchase_analysis": "product_performance",
        "engagement_analysis": "hourly_engagement",
        "churn_analysis_by_platform": "churn_by_platform",
        "churn_analysis_time_based_churn": "churn_by_cohort",
        "churn_analysis_by_engagement_level": "churn_by_engagement",
        "churn_analysis_by_purchase_behavior": "churn_by_purchase_status",
    }
    expected = []
    for report, (labels, measures) in archive.CHURN_DASHBOARD.items():
        columns, rows = run_sql(
            awkward_dir, build_statement(statement_by_report[report])
        )
        filename = f"{report}_20250701_000000.csv"
        for row in (dict(zip(columns, row)) for row in rows):
            label = "/".join(str(row[name] or "") for name in labels)
            values = {
                name: None if row[name] is None else float(row[name])
                for name in measures
            }
            expected += [
                (report, filename, label, *metric) for metric in values.items()
            ]
    assert_same_rows(tuples(queries.refresh_dashboard(spark, awkward_dir)), expected)


# Synthetic, deliberately malformed report files. All are newer than those in the sample tables.
MALFORMED_REPORTS = {
    "lifecycle_analysis_20300101_000000.csv": "churn_rate,total_accounts\n\n 1.5 ,12.0\n9,9\n",
    "lifecycle_analysis_20290101_000000.csv": "total_accounts\n",
    "lifecycle_analysis_20280101_000001.csv": "total_accounts,churn_rate\nNaN",
    "lifecycle_analysis_20280101_000000.csv": "total_accounts,churn_rate\n5,\n",
    "lifecycle_analysis_20310230_000000.csv": "total_accounts\n1\n",
    "lifecycle_analysis_old_20310101_000000.csv": "total_accounts\n1\n",
    "purchase_analysis_20300101_000000.csv": (
        'total_views,product_name\r\n3,"a,\n""b"""\r\nx\r\n1,c,2'
    ),
    "engagement_analysis_20300101_000000.csv": "",
    "churn_analysis_by_platform_20300101_000000.csv": "os,total_users\niOS,4\n,\n",
}


@pytest.fixture(params=["sample", "damaged"])
def saved(request, sample_dir):
    files = dict(run_sql(sample_dir, "FROM report_files")[1])
    return files | MALFORMED_REPORTS if request.param == "damaged" else files


def versions(files, report):
    runs = []
    for filename, content in files.items():
        with suppress(ValueError):
            run_time = datetime.strptime(filename, f"{report}_%Y%m%d_%H%M%S.csv")
            runs.append((run_time, by_hand.parse_csv_dicts(content)))
    return sorted(runs)


def test_dashboard_feed_matches_python_reference(spark, saved):
    expected = []
    for report, (labels, measures) in archive.DASHBOARD.items():
        _, records = versions(saved, report)[-1]
        for record_no, record in enumerate(records if labels else records[:1], 1):
            label = "/".join(record.get(name, "") for name in labels)
            expected += [
                (report, record_no, m, label, by_hand.parse_number(record.get(m)))
                for m in measures
            ]
    assert_same_rows(
        tuples(archive.dashboard_feed(make_df(spark, saved.items(), FILE_SCHEMA))),
        expected,
    )


def test_lifecycle_history_matches_python_reference(spark, saved):
    measures = ["total_accounts", "churn_rate", "avg_account_lifetime_days"]
    runs = [
        (run_time, *[by_hand.parse_number(records[0].get(name)) for name in measures])
        for run_time, records in versions(saved, "lifecycle_analysis")
        if records
    ]
    expected = [
        (
            *run,
            prev[0],
            None if None in (run[1], prev[1]) else run[1] - prev[1],
            prev[2],
        )
        for prev, run in zip([(None,) * 3, *runs], runs)
    ]
    result_df = archive.lifecycle_history(make_df(spark, saved.items(), FILE_SCHEMA))
    assert_same_rows(tuples(result_df), expected)
