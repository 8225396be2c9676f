"""Named batch jobs over a data directory. Each writes to a new shared scratch directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens.cleaning.records import clean
from cartlens.functions.times import time_literal
from cartlens.operators.reshape import union_with_labels
from cartlens.plans import steps
from cartlens.plans.batch import publish
from cartlens.plans.metrics import MetricsStore
from cartlens.sources.tables import DEFAULT_AS_OF, read_table
from cartlens.sources.workspace import materialize, new_scratch_path

# Two run dates; the second is repeated to exercise a rerun.
DEFAULT_RUN_DATES = (date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 1))


def publish_enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the raw export, publish it, and return the published Parquet copy."""
    cleaned_df = materialize(
        clean(read_table(spark, data_dir, "activity_raw")), "cleaned"
    )
    return publish(cleaned_df, new_scratch_path(spark, "published"))["parquet"]


def daily_metrics_snapshot(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = DEFAULT_RUN_DATES
) -> DataFrame:
    """Run the metrics job for each of ``run_dates`` and return one row per daily snapshot."""
    raw_df = read_table(spark, data_dir, "activity_raw")
    cleaned_df = materialize(clean(raw_df), "cleaned")
    metrics_store = MetricsStore(spark, new_scratch_path(spark, "metrics"))
    for run_date in run_dates:
        metrics_store.record(run_date, raw_df, cleaned_df)
    return metrics_store.overview()


def lasting_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and report on one warehouse, then repeat with the incremental loads appended."""
    history_df = read_table(spark, data_dir, "user_activity")
    combined_df = history_df.unionByName(
        read_table(spark, data_dir, "activity_loads").drop("load_date")
    )
    root = new_scratch_path(spark, "warehouse")
    reports_dir = new_scratch_path(spark, "reports")
    cycle_dfs = []
    second_run_time = DEFAULT_AS_OF + timedelta(hours=12)
    for run_time, source_df in (
        (DEFAULT_AS_OF, history_df),
        (second_run_time, combined_df),
    ):
        build_df = steps.build(source_df, root).withColumnRenamed("output", "item")
        tests_df = steps.run_key_tests(spark, root).select(
            "test_name", "failures", lit(None)
        )
        # Materialize both results, since the next cycle overwrites the tables they read.
        results_df = union_with_labels(
            "step", {"build": build_df, "test": tests_df.toDF(*build_df.columns)}
        )
        results_df = materialize(results_df, "cycle")
        reports_df = steps.report(spark, root, reports_dir, run_time)
        results_df = results_df.union(
            reports_df.select(lit("report"), "report", "row_count", "revenue")
        )
        cycle_dfs.append(
            results_df.select(time_literal(run_time).alias("run_time"), "*")
        )
    return cycle_dfs[0].union(cycle_dfs[1])
