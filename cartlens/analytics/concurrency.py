"""Concurrent session metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from cartlens.functions.times import MICROS_PER_MINUTE, day_of, time_slot
from cartlens.operators.ordered import sum_preceding, with_running_aggregates
from cartlens.sources.workspace import materialize

_SLOT_MICROS = 10 * MICROS_PER_MINUTE


def _session_count_deltas(activity: DataFrame) -> DataFrame:
    """Return the net ``change`` in open sessions and the number ``opened`` at each ``moment``.

    A session is reopened at every midnight it spans, so each day's running sum starts from zero.
    """
    login = col("login_time")
    logout = col("logout_time")
    event_time = col("moment")
    sessions = (
        activity.filter(login < logout).select("user_id", login, logout).distinct()
    )
    first_day = day_of(login)
    last_day = day_of(logout - lit(timedelta(microseconds=1)))

    # Skip logouts at exactly midnight: they fall on a day when the session is never open.
    close_time = when(day_of(logout) == last_day, logout)
    session_events = sessions.select(
        stack(lit(2), login, lit(1), close_time, lit(-1)).alias("moment", "change")
    )
    midnights_spanned = datediff(last_day, first_day)
    overnight_counts = (
        sessions.filter(midnights_spanned > 0)
        .groupBy(first_day.alias("first_day"), midnights_spanned.alias("nights"))
        .agg(count("*").alias("change"))
        .withColumn("night", explode(sequence(lit(1), "nights")))
    )
    midnight = date_add("first_day", "night").cast("timestamp_ntz")
    return (
        session_events.filter(event_time.isNotNull())
        .unionByName(overnight_counts.select(midnight.alias("moment"), "change"))
        .groupBy(event_time)
        .agg(
            F.sum("change").alias("change"),
            F.sum(greatest("change", lit(0))).alias("opened"),
        )
    )


def peak_concurrent_sessions(activity: DataFrame) -> DataFrame:
    """Return each day's total open sessions, peak concurrency and earliest peak time.

    Sessions are half-open intervals, [login, logout). Concurrency is a running sum within each
    day, computed in ten-minute buckets to avoid sorting a whole day in one partition.
    """
    event_time = col("moment")
    deltas = materialize(_session_count_deltas(activity), "session-changes")
    running_totals = with_running_aggregates(
        deltas.withColumn("activity_day", day_of(event_time)),
        ["activity_day"],
        ["moment"],
        time_slot(event_time, _SLOT_MICROS),
        before=sum_preceding(col("change")),
    )
    concurrency = col("before") + col("change")
    return running_totals.groupBy("activity_day").agg(
        F.sum("opened").alias("open_sessions"),
        F.max(concurrency).alias("peak_sessions"),
        F.min(struct(-concurrency, event_time))["moment"].alias("peak_time"),
    )
