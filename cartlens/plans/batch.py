"""End-to-end batch pipeline, from the raw export to the published files.

Every stage is idempotent: it overwrites its own outputs and reads only what upstream stages wrote.
To recover an interrupted run without creating duplicates, rerun it with the same run time.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.cleaning.agent_families import RuleBase
from cartlens.cleaning.enrichment import enrich
from cartlens.cleaning.records import clean
from cartlens.plans.metrics import MetricsStore
from cartlens.plans.steps import table_totals
from cartlens.reports.archive import describe_run
from cartlens.reports.suite import churn_reports, save_reports, standard_reports
from cartlens.sources.csv_drops import FILE_ORDER, LandingFolder
from cartlens.sources.filesystem import drafting
from cartlens.sources.formats import export_copies, read_export, store
from cartlens.warehouse.star import build_star_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Output paths for a run. ``published`` may be a separate location, such as a bucket."""

    cleaned: str
    metrics: str
    warehouse: str
    reports: str
    published: str

    @classmethod
    def under(cls, root: str, published: str | None = None) -> "Outputs":
        """Return the standard directory layout under ``root``."""
        paths = [
            f"{root}/{name}" for name in ("data", "metrics", "warehouse", "reports")
        ]
        return cls(*paths, published or f"{root}/published")


def read_raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw export: CSV files with a header and ``row_id`` as the first column."""
    return LandingFolder(spark, folder).raw_export()


def prepare(
    raw_df: DataFrame,
    outputs: Outputs,
    run_date: date,
    order_by: Sequence[str] = ("row_id",),
    agent_rules: RuleBase | None = None,
) -> dict[str, DataFrame]:
    """Clean ``raw_df``, export it in three formats and save daily metrics; return the exports."""
    exports = export_copies(
        clean(raw_df, order_by, agent_rules), f"{outputs.cleaned}/cleaned_data"
    )
    MetricsStore(raw_df.sparkSession, outputs.metrics).record(
        run_date, raw_df, exports["parquet"]
    )
    return exports


def clean_landing_folder(landing: LandingFolder, path: str) -> DataFrame:
    """Clean a landing folder's well-formed records in file order and write them to ``path``."""
    return store(clean(landing.raw_activity(), FILE_ORDER), path)


def publish(cleaned_df: DataFrame, location: str) -> dict[str, DataFrame]:
    """Enrich a materialized cleaned table and publish it as JSON and Parquet; return both exports.

    Both are staged next to the previous output and swapped in only once fully written, so a
    failure leaves the previous output intact. ``location`` is created if it does not exist.
    """
    spark = cleaned_df.sparkSession
    enriched_df = enrich(cleaned_df)
    with drafting(spark, location) as staging_dir:
        exports = export_copies(enriched_df, f"{staging_dir}/cleaned_data", ["json"])
    return {
        fmt: read_export(
            spark, f"{location}/cleaned_data.{fmt}", fmt, enriched_df.schema
        )
        for fmt in exports
    }


def run_batch(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    run_time: datetime,
    *,
    database: str = "cartlens",
    publish_to: str | None = None,
    file_order: bool = False,
    agent_rules: RuleBase | None = None,
    with_churn_reports: bool = False,
) -> DataFrame:
    """Run all stages and return a manifest of row counts and revenue, read back from each output.

    With ``file_order``, the input is a landing folder of files without ``row_id``. ``agent_rules``
    replaces the simple built-in platform classification. ``with_churn_reports`` saves three extra
    reports, one of which feeds the dashboard. Publishing runs last, so a failure in an upstream
    stage raises before anything is published.
    """
    outputs = Outputs.under(output_root, publish_to)
    if file_order:
        raw_df = LandingFolder(spark, input_folder).raw_activity()
        order_by = FILE_ORDER
    else:
        raw_df = read_raw_export(spark, input_folder)
        order_by = ("row_id",)

    log.info(
        "Cleaning %s for the run of %s",
        input_folder,
        run_time.isoformat(timespec="seconds"),
    )
    cleaned_exports = prepare(raw_df, outputs, run_time.date(), order_by, agent_rules)
    log.info("Building the star schema in %s", database)
    star = build_star_schema(cleaned_exports["parquet"], database, outputs.warehouse)
    log.info("Saving reports to %s", outputs.reports)
    reports = standard_reports(star.session_fact, star.dim_user, run_time)
    reports |= churn_reports(star.session_fact) if with_churn_reports else {}
    save_reports(spark, reports, outputs.reports, run_time)
    log.info("Publishing to %s", outputs.published)
    published_exports = publish(cleaned_exports["parquet"], outputs.published)

    tables = {
        **{f"cleaned_{fmt}": df for fmt, df in cleaned_exports.items()},
        "staging": star.staging,
        "dim_user": star.dim_user,
        "session_fact": star.session_fact,
        **{f"published_{fmt}": df for fmt, df in published_exports.items()},
    }
    report_totals_df = describe_run(spark, outputs.reports, run_time).select(
        "report", "row_count", "revenue"
    )
    return table_totals(tables).union(report_totals_df)
