"""Tests that streaming jobs match plain SQL results despite out-of-order batches and restarts."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from cartlens.schemas import ACTIVITY_SCHEMA, LOAD_SCHEMA, MESSAGE_SCHEMA
from cartlens.sources import filesystem
from cartlens.sources.tables import stream_table
from cartlens.sources.workspace import materialize
from cartlens.streaming import activity, feed, loads
from cartlens.warehouse import incremental
from tests.support import (
    activity_row,
    ts,
    make_df,
    count_rows_written,
    settings,
    stop,
    tuples,
    write_tables,
)

# SQL statement name -> (job class, source table, number of tables written per micro-batch).
JOBS = {
    "stream_clean_activity": (feed.CleanActivity, "api_messages", 2),
    "stream_first_per_email": (feed.FirstPerEmail, "api_messages", 2),
    "stream_feed_quality": (feed.FeedQuality, "api_messages", 2),
    "stream_hourly_engagement": (activity.HourlyEngagement, "user_activity", 2),
    "stream_user_funnel": (activity.UserFunnel, "user_activity", 1),
    "stream_user_visits": (activity.UserVisits, "user_activity", 2),
    "stream_session_upsert": (loads.SessionUpsert, "activity_loads", 1),
    "stream_job_title_revenue": (loads.JobTitleRevenue, "activity_loads", 1),
}


def make_failing_create_text(failing_commit, fail_after_commit):
    """Return a ``create_text`` wrapper that fails just before or after the given commit."""
    original_create_text = filesystem.create_text
    commit_counter = itertools.count(1)

    def failing_create_text(*args):
        should_fail = next(commit_counter) == failing_commit
        if fail_after_commit or not should_fail:
            original_create_text(*args)
        if should_fail:
            stop()

    return failing_create_text


def test_invalid_messages_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic payloads, each failing a different validation rule.
    session_fields = '"login_time": "2024-01-01", "logout_time": "2024-01-01"'
    payloads = [
        "{cut",
        "{}",
        f"{{{session_fields}}}",
        f'{{{session_fields}, "price": 1}}',
    ]
    messages = [
        (message_id, ts("2024-01-02"), payload)
        for message_id, payload in enumerate(payloads)
    ] * 2
    job = feed.CleanActivity(spark, f"{tmp_path}/job")
    job.catch_up(
        stream_table(
            spark, write_tables(tmp_path, api_messages=messages), "api_messages"
        )
    )
    reasons = ["malformed", "invalid_session", "invalid_price", "invalid_status"]
    quarantined_df = (
        job.quarantine.read().orderBy("message_id").select("reason", "payload")
    )
    assert tuples(quarantined_df) == list(zip(reasons, payloads))


def test_late_arriving_session_merges_two_visits(spark, tmp_path):
    def make_session_row(login, logout):
        return activity_row(
            "a", f"2024-01-01 {login}", logout_time=f"2024-01-01 {logout}"
        )

    job = activity.UserVisits(spark, str(tmp_path))
    batches = [
        [make_session_row("10:00", "10:30"), make_session_row("11:30", "12:00")],
        [make_session_row("11:00", "11:00")],
    ]
    for version, (rows, expected_visits) in enumerate(zip(batches, (2, 1)), 1):
        job.absorb(job.prepare(make_df(spark, rows, ACTIVITY_SCHEMA)), version)
        assert job.result().count() == expected_visits
    assert tuples(job.result()) == [
        ("a", ts("2024-01-01 10:00"), ts("2024-01-01 12:00"), 3)
    ]


def test_running_job_processes_new_files(spark, tmp_path):
    source_dir = tmp_path / "user_activity.parquet"
    source_dir.mkdir()
    job = activity.UserFunnel(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, str(tmp_path), "user_activity"), "100 milliseconds"
    )
    try:
        for expected_visits in (1, 2):
            visit_df = make_df(spark, [activity_row("a")], ACTIVITY_SCHEMA)
            visit_df.write.parquet(str(source_dir), "append")
            query.processAllAvailable()
            assert tuples(job.result().select("user_id", "total_visits")) == [
                ("a", expected_visits)
            ]
    finally:
        query.stop()


def generate_daily_rows(spark, table_name, row_ids, day="2024-01-02"):
    """Generate one day of synthetic rows, assigning IDs divisible by three to the guest user."""
    users = {row_id: f"user {row_id}" if row_id % 3 else "guest" for row_id in row_ids}
    if table_name == "api_messages":
        messages = [(n, ts(day), f'{{"email": "{user}"}}') for n, user in users.items()]
        return materialize(
            make_df(spark, messages, MESSAGE_SCHEMA).coalesce(1), "messages"
        )
    rows = [
        activity_row(users[n], f"{day} 10:00:00.{n:06d}", load_date=day) for n in users
    ]
    schema = LOAD_SCHEMA if table_name == "activity_loads" else ACTIVITY_SCHEMA
    return materialize(make_df(spark, rows, schema).coalesce(1), "rows")


@pytest.mark.parametrize(
    "name",
    """upsert_sessions stream_session_upsert stream_hourly_engagement stream_user_visits
    stream_first_per_email stream_job_title_revenue""".split(),
)
def test_rows_written_per_batch_are_bounded_regardless_of_history_size(
    spark, tmp_path, name
):
    def measure_rows_written(history_size):
        root = f"{tmp_path}/{history_size}"
        job_class, source_table, _ = JOBS.get(name, (None, "activity_loads", None))
        batch_df = generate_daily_rows(spark, source_table, [1, 2, 3, 900_000, 900_001])
        starts_empty = source_table != "activity_loads"
        history_df = generate_daily_rows(
            spark,
            source_table if starts_empty else "user_activity",
            range(history_size),
        )
        if not job_class:
            store = incremental.SessionDeltaStore(spark, root)
            store.create(history_df)
            return count_rows_written(
                spark, lambda: incremental.upsert_sessions(store, history_df, batch_df)
            )
        job = (
            job_class(spark, root)
            if starts_empty
            else job_class(spark, root, history_df)
        )
        if starts_empty:
            job.absorb(job.prepare(history_df), 1)
        return count_rows_written(spark, lambda: job.absorb(job.prepare(batch_df), 2))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert all(
            0 < measure_rows_written(history_size) < 40
            for history_size in (2_000, 20_000)
        )
