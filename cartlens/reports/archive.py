"""Readers for saved reports: latest versions, dashboard metrics and run history.

The functions take a DataFrame of files with ``file_name`` and ``content`` columns. Files are
filtered by name alone, so only the selected files are parsed or shuffled.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from cartlens.functions.conditions import first_match
from cartlens.functions.csv_text import get_cell_by_name, split_cells
from cartlens.functions.measures import stable_sum
from cartlens.functions.text import parse_number, parse_time, unescape_uri
from cartlens.functions.times import day_of
from cartlens.operators.ordered import max_preceding, with_running_aggregates
from cartlens.operators.sizing import materialize_for_join
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.sources import filesystem
from cartlens.sources.csv_records import split_files_into_records

_REPORT_FILE_PATTERN = (
    r"(?s)\A(.+)_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\.csv\z"
)
REVENUE_COLUMNS = ["total_revenue", "revenue"]


class Panel(NamedTuple):
    """Report columns shown on the dashboard. A panel without labels is a row of KPI tiles."""

    labels: list[str]
    measures: list[str]


DASHBOARD = {
    "lifecycle_analysis": Panel(
        [],
        [
            "total_accounts",
            "active_accounts",
            "churn_rate",
            "avg_account_lifetime_days",
        ],
    ),
    "purchase_analysis": Panel(
        ["product_name"], ["total_views", "completed_purchases"]
    ),
    "engagement_analysis": Panel(["hour_of_day"], ["total_sessions", "unique_users"]),
    "churn_analysis_by_platform": Panel(
        PLATFORM_COLUMNS, ["total_users", "churn_rate"]
    ),
    "churn_analysis_time_based_churn": Panel(
        ["cohort_month"], ["total_users", "churn_rate"]
    ),
}

_CHURN_MEASURES = ["total_users", "churned_users", "churn_rate", "avg_session_duration"]
# Extends the dashboard with all measures from the three additional churn reports.
CHURN_DASHBOARD = {
    **DASHBOARD,
    "churn_analysis_by_platform": Panel(PLATFORM_COLUMNS, _CHURN_MEASURES),
    "churn_analysis_by_engagement_level": Panel(["engagement_level"], _CHURN_MEASURES),
    "churn_analysis_by_purchase_behavior": Panel(
        ["purchase_status"], [*_CHURN_MEASURES, "avg_price"]
    ),
}


def format_report_file_name(report: str, run_time: datetime) -> str:
    """Return the timestamped file name for one run of a report."""
    return f"{report}_{run_time:%Y%m%d_%H%M%S}.csv"


def read_run_reports(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Read the reports one run saved in ``folder`` as a DataFrame of files."""
    entries = filesystem.list_names(
        spark, folder, format_report_file_name("*", run_time)
    )
    return _read_entries(spark, folder, entries)


def read_latest_reports(
    spark: SparkSession, folder: str, reports: Sequence[str]
) -> DataFrame:
    """Read the latest version of each of ``reports`` in ``folder`` without opening other files."""
    listing_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    file_names_df = filesystem.input_files(listing_df).select(_entry_name(col("path")))
    versions_df = report_versions(file_names_df).filter(col("report").isin(*reports))
    latest_rows = (
        versions_df.groupBy("report").agg(max_by("file_name", "run_time")).collect()
    )
    return _read_entries(spark, folder, [entry for _, entry in latest_rows])


def _entry_name(uri: Column) -> Column:
    return unescape_uri(regexp_extract(uri, r"([^/]+)(?:/part-[^/]+)?\z", 1)).alias(
        "file_name"
    )


def _read_entries(
    spark: SparkSession, folder: str, entries: Sequence[str]
) -> DataFrame:
    """Read reports saved as single files or as Spark part files, dropping repeated headers."""
    paths = [f"{folder}/{filesystem.escape_glob(entry)}" for entry in entries]
    parts_df = spark.read.text(paths, wholetext=True).select(
        _entry_name(col("_metadata.file_path")),
        struct("_metadata.file_name", "value").alias("part"),
    )
    part_contents = transform(
        sort_array(collect_list("part"))["value"],
        lambda text, index: when(index == 0, text).otherwise(
            regexp_replace(text, r"\A[^\n]*+\n?", "")
        ),
    )
    return parts_df.groupBy("file_name").agg(
        array_join(part_contents, "").alias("content")
    )


def report_versions(files_df: DataFrame) -> DataFrame:
    """Filter to ``<report>_<yyyyMMdd>_<HHmmss>.csv`` files and add ``report`` and ``run_time``."""
    file_name = col("file_name")
    versions_df = files_df.filter(file_name.rlike(_REPORT_FILE_PATTERN)).select(
        regexp_extract(file_name, _REPORT_FILE_PATTERN, 1).alias("report"),
        parse_time(
            regexp_replace(file_name, _REPORT_FILE_PATTERN, "$2-$3-$4 $5:$6:$7")
        ).alias("run_time"),
        "*",
    )
    return versions_df.filter(col("run_time").isNotNull())


def latest_reports(files_df: DataFrame) -> DataFrame:
    """Return the latest file for each report, even if empty, with the report's version count."""
    latest_df = (
        report_versions(files_df)
        .groupBy("report")
        .agg(
            F.max("run_time").alias("run_time"),
            max_by("file_name", "run_time").alias("file_name"),
            count("*").alias("versions"),
            F.min("run_time").alias("first_run_time"),
        )
    )
    return files_df.join(
        materialize_for_join(latest_df, "latest-reports"), "file_name"
    ).select("report", "run_time", "file_name", "content", "versions", "first_run_time")


def _parse_data_records(files_df: DataFrame) -> DataFrame:
    records_df = split_files_into_records(files_df).filter(col("record_no") > 0)
    return records_df.withColumn("cells", split_cells(col("record")))


def _get_cell(name: Column | str) -> Column:
    return get_cell_by_name(col("header"), col("cells"), name)


def dashboard_feed(files_df: DataFrame) -> DataFrame:
    """Return one labelled value per record and measure from each dashboard report's latest file.

    A missing or empty report produces no rows, and an unparseable cell produces null.
    """
    return _extract_panel_values(files_df, DASHBOARD).drop("file_name")


def churn_dashboard(files_df: DataFrame) -> DataFrame:
    """Like ``dashboard_feed``, but for ``CHURN_DASHBOARD``, with file names and formatted hours."""
    label = col("label")
    hour_label = when(
        col("report") == "engagement_analysis", parse_time(label).cast("string")
    )
    return _extract_panel_values(files_df, CHURN_DASHBOARD).select(
        "report",
        col("file_name").alias("saved_as"),
        coalesce(hour_label, label).alias("label"),
        "measure",
        "value",
    )


def _extract_panel_values(
    files_df: DataFrame, panels: Mapping[str, Panel]
) -> DataFrame:
    label_cases, measure_cases = [], []
    for report, panel in panels.items():
        matches_panel = col("report") == report
        if not panel.labels:
            matches_panel &= col("record_no") == 1
        label_cells = [coalesce(_get_cell(name), lit("")) for name in panel.labels]
        label_cases.append((matches_panel, concat_ws("/", *label_cells)))
        measure_cases.append((matches_panel, lit(panel.measures)))
    latest_df = latest_reports(files_df).filter(col("report").isin(*panels))
    records_df = _parse_data_records(latest_df.select("report", "file_name", "content"))
    return records_df.withColumn("measure", explode(first_match(measure_cases))).select(
        "report",
        "file_name",
        col("record_no").cast("long"),
        "measure",
        first_match(label_cases).alias("label"),
        parse_number(_get_cell(col("measure"))).alias("value"),
    )


def lifecycle_history(files_df: DataFrame) -> DataFrame:
    """Return the key metrics of each saved lifecycle report, compared with the previous run."""
    report = "lifecycle_analysis"
    versions_df = report_versions(files_df.filter(col("file_name").startswith(report)))
    metric_columns = ["total_accounts", "churn_rate", "avg_account_lifetime_days"]
    runs_df = (
        _parse_data_records(versions_df.filter(col("report") == report))
        .filter(col("record_no") == 1)
        .select(
            "run_time",
            *[parse_number(_get_cell(name)).alias(name) for name in metric_columns],
        )
    )
    previous_run = max_preceding(struct("run_time", "total_accounts", "churn_rate"))
    history_df = with_running_aggregates(
        runs_df, [], ["run_time"], day_of(col("run_time")), previous=previous_run
    )
    return history_df.select(
        "run_time",
        *metric_columns,
        col("previous.run_time").alias("previous_run_time"),
        (col("total_accounts") - col("previous.total_accounts")).alias(
            "accounts_change"
        ),
        col("previous.churn_rate").alias("previous_churn_rate"),
    )


def describe_run(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Read back a run's saved reports and return the header, row count and revenue of each."""
    records_df = split_files_into_records(
        report_versions(read_run_reports(spark, folder, run_time))
    )
    is_data_row = col("record_no") > 0
    header = col("header")
    row_revenue = parse_number(coalesce(*map(_get_cell, REVENUE_COLUMNS)))
    summary_df = (
        records_df.withColumn("cells", split_cells(col("record")))
        .groupBy("report", "file_name", header)
        .agg(
            count_if(is_data_row).alias("row_count"),
            stable_sum(row_revenue).alias("revenue"),
        )
    )
    has_revenue = arrays_overlap(header, lit(REVENUE_COLUMNS))
    return summary_df.select(
        "report",
        col("file_name").alias("saved_as"),
        array_join(header, ",").alias("header"),
        "row_count",
        when(has_revenue, col("revenue")).alias("revenue"),
    )
