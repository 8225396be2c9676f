"""Standalone build, test and report steps for a warehouse.

Each step needs only the warehouse path, so it can run independently or in a later session. The
test and report steps never modify the tables, and raise ``WarehouseNotBuiltError`` if none exist.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartlens.functions.measures import revenue, stable_sum
from cartlens.operators.reshape import union_with_labels
from cartlens.quality.integrity import key_tests
from cartlens.reports.archive import describe_run
from cartlens.reports.suite import churn_reports, save_reports, standard_reports
from cartlens.sources.versioned import NO_VERSION
from cartlens.warehouse.maintained import IncrementalWarehouse
from cartlens.warehouse.star import StarSchema, build_star_schema, read_star_schema

REPORT_KINDS = ("standard", "churn")


def open_warehouse(spark: SparkSession, root: str) -> StarSchema:
    """Read the current tables at ``root``, whether fully refreshed or loaded incrementally."""
    warehouse = IncrementalWarehouse(spark, root)
    if warehouse.version() == NO_VERSION:
        return read_star_schema(spark, root)
    return warehouse.read()


def build(activity_df: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Run a full refresh of every warehouse table and return ``warehouse_totals``."""
    if IncrementalWarehouse(activity_df.sparkSession, root).version() != NO_VERSION:
        raise ValueError(
            f"The warehouse at {root} is kept current by loads; build elsewhere"
        )
    return warehouse_totals(build_star_schema(activity_df, database, root))


def run_key_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the five key constraint tests and return their failure counts."""
    star = open_warehouse(spark, root)
    return key_tests(star.session_fact, star.dim_user)


def report(
    spark: SparkSession,
    root: str,
    folder: str,
    run_time: datetime,
    kinds: Sequence[str] = ("standard",),
) -> DataFrame:
    """Save the given ``REPORT_KINDS`` and summarize all reports with this run's timestamp."""
    star = open_warehouse(spark, root)
    reports_by_kind = {
        "standard": standard_reports(star.session_fact, star.dim_user, run_time),
        "churn": churn_reports(star.session_fact),
    }
    reports = {name: df for kind in kinds for name, df in reports_by_kind[kind].items()}
    save_reports(spark, reports, folder, run_time)
    return describe_run(spark, folder, run_time)


def warehouse_totals(star: StarSchema) -> DataFrame:
    """Return row counts and revenue for the staging, user dimension and fact tables."""
    table_names = ("staging", "dim_user", "session_fact")
    return table_totals({name: getattr(star, name) for name in table_names})


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` per ``output``, plus ``revenue`` for tables with a price column."""
    row_count = count("*").alias("row_count")
    total_revenue = stable_sum(revenue()).alias("revenue")
    null_revenue = lit(None).cast("double").alias("revenue")
    totals = {
        name: df.agg(
            row_count, total_revenue if "price" in df.columns else null_revenue
        )
        for name, df in tables.items()
    }
    return union_with_labels("output", totals)
