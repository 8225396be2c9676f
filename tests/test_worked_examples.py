"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from cartlens.cli import named_queries
from cartlens.quality.integrity import key_tests
from tests.support import (
    activity_row,
    assert_same_rows,
    ts,
    make_df,
    raw_record,
    tuples,
    write_tables,
)

QUERIES = named_queries()
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
FIREFOX = "Mozilla/5.0 (Windows NT 10.0; rv:99.0) Gecko/20100101 Firefox/99.0"


def session(user_id, login_time, **overrides):
    """Build an activity row, defaulting to a ten-minute session and a 2024-01-01 signup."""
    defaults = {
        "logout_time": ts(login_time) + timedelta(minutes=10),
        "account_created": "2024-01-01",
        "account_updated": "2024-01-01",
        "state": "North",
        "user_agent": FIREFOX,
        "device_type": "Desktop",
        "os": "Windows",
        "browser": "Firefox",
    }
    return activity_row(user_id, login_time, **(defaults | overrides))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the sample shop tables and return their directory.

    Ann recovers a cart and returns in April, Bob has two rows for one session, and Cy churns.
    """
    purchase = session("ann", "2024-01-02 10:00")
    history_rows = [
        session("ann", "2024-01-01 10:00", purchase_status="pending", price="90"),
        purchase,
        purchase,
        session(
            "ann",
            "2024-04-01 10:00",
            price="50",
            state="South",
            account_updated="2024-03-01",
        ),
        session("bob", "2024-02-05 10:00", price="300"),
        session("bob", "2024-02-05 10:00", price="100", product_name="Desk"),
        session(
            "cy",
            "2024-02-05 10:30",
            is_active="no",
            purchase_status="failed",
            session_duration_minutes="5",
            account_created="2024-02-01",
            account_deleted="2024-02-04",
            user_agent=None,
        ),
    ]
    load_rows = [
        session(
            "ann", "2025-01-02", account_updated="2025-01-01", load_date="2025-01-08"
        ),
        session(
            None,
            "2025-01-03",
            account_updated="2025-07-02",
            state="West",
            load_date="2025-01-08",
        ),
    ]
    shared_email = {"email": "shared@example.com"}
    raw_rows = [
        raw_record(1, price="-1", **shared_email),
        raw_record(2, price="20", **shared_email),
        raw_record(
            3, user_id="u2", purchase_status="pending", email=" shared@example.com"
        ),
        raw_record(4),
    ]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_tables(
        data_dir,
        user_activity=history_rows,
        activity_loads=load_rows,
        activity_raw=raw_rows,
    )


# Query name -> [expected rows, optional filter condition, *columns to drop before comparing].
EXPECTED = {
    "lifecycle_report": [[(6, 5, 83.33, 1, 16.67, 456.33)]],
    "hourly_engagement": [
        [
            (ts("2024-02-05 10:00"), 3, 1, 8.33, 2, 400.0),
            (ts("2024-01-01 10:00"), 1, 1, 10.0, 0, 0.0),
            (ts("2024-01-02 10:00"), 1, 1, 10.0, 1, 100.0),
            (ts("2024-04-01 10:00"), 1, 1, 10.0, 1, 50.0),
        ]
    ],
    "weekly_rhythm": [[(1, 10, 5, 9.0, 60.0, 450.0), (2, 10, 1, 10.0, 100.0, 100.0)]],
    "churn_by_cohort": [[(JANUARY, 5, 0, 0.0, None), (FEBRUARY, 1, 1, 100.0, 3.0)]],
    "product_revenue_trend": [
        [
            ("Lamp", JANUARY, 100.0, 0.0, None, 100.0, 100.0),
            ("Lamp", FEBRUARY, 300.0, 100.0, 200.0, 400.0, 75.0),
            ("Lamp", APRIL, 50.0, 0.0, None, 450.0, 100.0),
            ("Desk", FEBRUARY, 100.0, 0.0, None, 100.0, 25.0),
        ]
    ],
    "top_customers_by_state": [
        [("North", 1, "bob", 2, 400.0, 100.0), ("South", 1, "ann", 2, 150.0, 100.0)]
    ],
    "cohort_retention": [
        [
            (JANUARY, 0, 2, 1, 50.0),
            (JANUARY, 1, 2, 1, 50.0),
            (JANUARY, 3, 2, 1, 50.0),
            (FEBRUARY, 0, 1, 1, 100.0),
        ]
    ],
    "monthly_user_growth": [
        [
            (JANUARY, 1, 1, 0, 0, 0),
            (FEBRUARY, 2, 2, 0, 0, 1),
            (MARCH, 0, 0, 0, 0, 2),
            (APRIL, 1, 0, 0, 1, 0),
        ]
    ],
    "account_survival": [[(2024, 3, 3, 1, 0, 2 / 3), (2024, 547, 2, 0, 2, 2 / 3)]],
    "cart_recovery": [
        [("ann", "Lamp", ts("2024-01-01 10:00"), 90, ts("2024-01-02 10:00"), 24.0)]
    ],
    "user_profile_history": [
        [
            ("ann", 1, ts("2024-01-01"), ts("2024-03-01"), "North", None, None, "yes"),
            ("ann", 2, ts("2024-03-01"), ts("2025-01-01"), "South", None, None, "yes"),
            ("ann", 3, ts("2025-01-01"), None, "North", None, None, "yes"),
            ("bob", 1, ts("2024-01-01"), None, "North", None, None, "yes"),
            ("cy", 1, ts("2024-01-01"), None, "North", None, None, "no"),
        ]
    ],
    "duplicate_emails": [[("shared@example.com", 3, 2, 1, False, 2, 20.0)]],
    "duplicate_session_keys": [
        [(ts("2024-02-05 10:00"), 2, 2, 1, 2)],
        "true",
        "session_id",
    ],
    "orphan_users": [[("cy", 1, ts("2024-02-05 10:30"), ts("2024-02-04"), 0.0)]],
    "join_diagnostics": [[(7, 7, 3, 5, 1, 0, 1, 6)]],
    "source_freshness": [
        [
            ("user_activity", 7, 0, 0, ts("2024-03-01"), 487 * 86_400),
            ("activity_loads", 2, 0, 1, ts("2025-07-02"), -86_400),
        ]
    ],
    "account_consistency": [
        [
            ("created_before_updated", 7, 1, 1),
            ("updated_before_deleted", 1, 0, 0),
            ("created_before_login", 7, 0, 0),
            ("login_before_deleted", 1, 1, 1),
            ("login_before_logout", 7, 0, 0),
            ("duration_matches", 7, 1, 1),
            ("flag_matches_deletion", 7, 0, 0),
        ]
    ],
    "warehouse_column_profile": [
        [
            ("user_id", 7, 0, 3, "ann", 4),
            ("user_agent", 7, 1, 1, FIREFOX, 6),
            ("email", 7, 7, 0, None, 0),
        ],
        "column_name IN ('user_id', 'user_agent', 'email')",
    ],
    "rfm_scores": [[("ann", 456, 2, 150.0, 5, 1, 1), ("bob", 512, 2, 400.0, 1, 1, 5)]],
    "time_to_first_purchase": [
        [(JANUARY, 2, 0, 1, 1, 2, 18 + 10 / 24), (FEBRUARY, 1, 0, 0, 0, 0, None)]
    ],
    "load_drift": [
        [("state", 2, 0.5, 1), ("purchase_status", 2, 2 / 7, 0), ("os", 2, 0.0, 0)],
        "feature IN ('state', 'purchase_status', 'os')",
        "load_date",
    ],
    "platform_label_drift": [
        [("os", "Windows", "Other", 1), ("browser", "Firefox", "Other", 1)],
        "true",
        "first_login",
        "last_login",
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_named_query_returns_expected_rows(spark, shop, name):
    expected, *options = EXPECTED[name]
    condition, *drop_columns = options or ["true"]
    assert_same_rows(
        tuples(QUERIES[name](spark, shop).filter(condition).drop(*drop_columns)),
        expected,
    )


def test_platform_rollup_weights_by_row_count_and_excludes_small_groups(
    spark, tmp_path
):
    rows = [
        session(
            f"{browser}{n}",
            "2024-01-01",
            user_agent=browser,
            browser=browser,
            is_active=flag,
        )
        for browser, active_flags in {
            "A": "nnnyyy",
            "B": "nyyyyyyyyy",
            "C": "nnnnn",
        }.items()
        for n, flag in enumerate(
            "yes" if letter == "y" else "no" for letter in active_flags
        )
    ]
    result_df = QUERIES["platform_rollup"](
        spark, write_tables(tmp_path, user_activity=rows)
    )
    assert_same_rows(
        tuples(result_df),
        [
            (0, None, None, None, 16, 4, 25.0),
            (1, "Desktop", None, None, 16, 4, 25.0),
            (2, "Desktop", "Windows", None, 16, 4, 25.0),
            (3, "Desktop", "Windows", "A", 6, 3, 50.0),
            (3, "Desktop", "Windows", "B", 10, 1, 10.0),
        ],
    )


def test_daily_volume_anomalies_includes_every_day_of_long_outage(spark, tmp_path):
    days = [JANUARY + timedelta(days=n) for n in range(110)]
    rows = [activity_row("a", str(day)) for day in days[:40] + days[100:]]
    result_df = QUERIES["daily_volume_anomalies"](
        spark, write_tables(tmp_path, user_activity=rows)
    )
    metrics_by_day = {row[0]: row[1:] for row in tuples(result_df)}
    assert sorted(metrics_by_day) == days[28:]
    assert metrics_by_day[days[39]] == (1, 1.0, 0.0, None, False)
    assert metrics_by_day[days[40]] == (0, 1.0, 0.0, None, True)
    assert metrics_by_day[days[90]] == (0, 0.0, 0.0, None, False)
    assert metrics_by_day[days[100]] == (1, 0.0, 0.0, None, True)


def test_key_tests_detect_duplicate_null_and_orphan_keys(spark):
    users_df = make_df(
        spark, [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "user_id string"
    )
    session_rows = [(session_id, "a") for session_id in "xxyyzzz"] + [(None, None)] * 4
    session_rows += [(f"s{n}", "unknown") for n in range(5)]
    result_df = key_tests(
        make_df(spark, session_rows, "session_id string, user_id string"), users_df
    )
    assert sorted(tuples(result_df), key=lambda row: row[1]) == [
        ("dim_user_user_id_unique", 1, False),
        ("dim_user_user_id_not_null", 2, False),
        ("fact_session_id_unique", 3, False),
        ("fact_session_id_not_null", 4, False),
        ("fact_user_id_in_dim_user", 5, False),
    ]
