"""Define, save and reconcile the reports of a run."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from cartlens.functions.measures import stable_sum
from cartlens.operators.reshape import explode_named_rows, union_with_labels
from cartlens.reports import churn, engagement, funnel, sales
from cartlens.reports.archive import REVENUE_COLUMNS, format_report_file_name
from cartlens.session import run_concurrently
from cartlens.sources.filesystem import drafting
from cartlens.sources.formats import write_export

# Report builders keyed by output name. Each query plan is built only when its builder is called.
Reports = dict[str, Callable[[], DataFrame]]

# Each check sums a column of a detailed report and compares it with a one-row report.
RECONCILIATIONS = {
    "visits": (
        ("purchase_analysis", "total_views"),
        ("funnel_analysis_overall_funnel", "total_visits"),
    ),
    "revenue": (
        ("purchase_analysis", "total_revenue"),
        ("funnel_analysis_overall_funnel", "total_revenue"),
    ),
    "carts": (
        ("funnel_analysis_product_breakdown", "cart_adds"),
        ("funnel_analysis_overall_funnel", "cart_additions"),
    ),
    "purchases": (
        ("funnel_analysis_product_breakdown", "purchases"),
        ("funnel_analysis_overall_funnel", "completed_purchases"),
    ),
    "accounts": (
        ("churn_analysis_time_based_churn", "total_users"),
        ("lifecycle_analysis", "total_accounts"),
    ),
    "churned": (
        ("churn_analysis_time_based_churn", "churned_users"),
        ("lifecycle_analysis", "churned_accounts"),
    ),
}


def reconcilable_reports(fact: DataFrame, as_of: datetime) -> Reports:
    """Return builders for the five standard reports that share totals."""
    return {
        "lifecycle_analysis": partial(churn.lifecycle, fact, as_of),
        "purchase_analysis": partial(sales.product_performance, fact),
        "churn_analysis_time_based_churn": partial(churn.churn_by_cohort, fact),
        "funnel_analysis_overall_funnel": partial(funnel.funnel_overall, fact),
        "funnel_analysis_product_breakdown": partial(funnel.funnel_by_product, fact),
    }


def standard_reports(fact: DataFrame, users: DataFrame, as_of: datetime) -> Reports:
    """Return builders for the ten reports included in every run."""

    def build_session_report() -> DataFrame:
        return engagement.session_detail(fact, users).drop("session_duration_minutes")

    return {
        "demographics_analysis": partial(engagement.platform_behavior, fact),
        "business_analysis": partial(sales.job_title_impact, fact, users),
        "engagement_analysis": partial(engagement.hourly_engagement, fact),
        **reconcilable_reports(fact, as_of),
        "churn_analysis_price_based_churn": partial(churn.churn_by_price, fact),
        "session_analysis": build_session_report,
    }


def churn_reports(fact: DataFrame) -> Reports:
    """Return builders for three additional churn reports. The dashboard uses churn by platform."""
    return {
        "churn_analysis_by_platform": partial(churn.churn_by_platform, fact),
        "churn_analysis_by_engagement_level": partial(churn.churn_by_engagement, fact),
        "churn_analysis_by_purchase_behavior": partial(
            churn.churn_by_purchase_status, fact
        ),
    }


def save_reports(
    spark: SparkSession, reports: Reports, folder: str, run_time: datetime
) -> None:
    """Save each report as CSV with a shared run timestamp, preserving row order across part files.

    Reports are planned and executed concurrently. If any report fails, the call raises and none
    are published to ``folder``. Output from other runs is unaffected.
    """
    with drafting(spark, folder) as staging_dir:

        def save_report(name: str) -> None:
            path = f"{staging_dir}/{format_report_file_name(name, run_time)}"
            write_export(_format_revenue(reports[name]()), path, "csv", replace=False)

        run_concurrently(spark, *[partial(save_report, name) for name in reports])


def _format_revenue(df: DataFrame) -> DataFrame:
    """Format revenue columns to two decimal places to avoid scientific notation like ``1.0E7``."""
    amounts = {name: col(name) for name in df.columns if name in REVENUE_COLUMNS}
    formatted = {
        name: when(x.isNotNull(), format_string("%.2f", x))
        for name, x in amounts.items()
    }
    return df.withColumns(formatted) if formatted else df


def reconcile(reports: Reports) -> DataFrame:
    """Return one row per check in ``RECONCILIATIONS``, with both totals and whether they match.

    Only ``churned`` can differ when the reports are correct: one side uses the account's active
    flag and the other uses its deletion timestamp.
    """
    checks_by_report: dict[str, dict] = {}
    for check, sides in RECONCILIATIONS.items():
        for position, (report, column) in enumerate(sides):
            metric = {
                "is_left": lit(position == 0),
                "value": col(column).cast("double"),
            }
            checks_by_report.setdefault(report, {})[check] = metric
    metrics_by_report = {
        report: reports[report]().select(explode_named_rows("check_name", checks))
        for report, checks in checks_by_report.items()
    }
    is_left, value = col("is_left"), col("value")
    totals = (
        union_with_labels("report", metrics_by_report)
        .groupBy("check_name")
        .agg(
            stable_sum(when(is_left, value)).alias("left_value"),
            stable_sum(when(~is_left, value)).alias("right_value"),
        )
    )
    return totals.withColumn(
        "agrees", F.round("left_value", 2) == F.round("right_value", 2)
    )
