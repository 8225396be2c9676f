"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from cartlens.cli import named_queries
from cartlens.sources.tables import read_table
from cartlens.warehouse.dimensions import STAGED_COLUMNS
from cartlens.warehouse.incremental import filter_after_watermark
from tests.support import ts, get_executed_plan, settings

QUERIES = named_queries()


def scanned_columns(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        schemas = re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("classify_user_agents", "row_id user_agent"),
        ("cleaning_audit", "email login_time logout_time price purchase_status"),
        ("dim_product", "product_name price"),
        ("cohort_retention", "user_id account_created login_time"),
        ("account_survival", "user_id account_created account_deleted"),
        ("cart_recovery", "user_id login_time product_name price purchase_status"),
        ("approx_frequent_values", "user_id ip_address user_agent"),
        ("source_freshness", "account_updated"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert scanned_columns(QUERIES[name](spark, sample_dir)) == set(columns.split())


def test_report_prunes_unused_profile_columns(spark, sample_dir):
    actual = scanned_columns(QUERIES["job_title_impact"](spark, sample_dir))
    assert actual == {*STAGED_COLUMNS, "job_title"}


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_activity_types", 0),
        ("stage_activity", 0),
        ("price_quartile_tiers", 0),
        ("cleaned_activity", 1),
        ("dim_user", 1),
        ("orphan_users", 1),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, shuffles):
    assert (
        get_executed_plan(QUERIES[name](spark, sample_dir)).count("Exchange")
        == shuffles
    )


def test_predicates_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(is_active,yes)" in get_executed_plan(
        QUERIES["dim_user"](spark, sample_dir)
    )
    loads_df = read_table(spark, sample_dir, "activity_loads")
    assert "GreaterThan(login_time" in get_executed_plan(
        filter_after_watermark(loads_df, "login_time", ts("2025-01-01"))
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    """customer_lifetime_value duplicate_emails hourly_engagement session_detail cart_recovery
    top_customers_by_state join_diagnostics user_profile_history product_recommendations""".split(),
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )
