"""Incremental loads for the narrow activity fact table and the user dimension.

The history is version 0 of a table, and each load adds a version numbered by its load date.
A run applies only loads newer than the table's version, so a restart resumes from the first
incomplete load and reruns are idempotent. Rows that arrive for a date at or before the table's
version raise an error instead of being silently skipped.
"""

from collections.abc import Iterator
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, greatest, lit, when
from pyspark.sql.types import DateType

from cartlens.functions.keys import session_keys
from cartlens.functions.times import day_of, month_of, time_literal
from cartlens.operators.joins import having_keys_of, upsert
from cartlens.schemas import WAREHOUSE_TYPES, build_schema
from cartlens.sources import filesystem
from cartlens.sources.versioned import NO_VERSION, UpsertTable, VersionedTable
from cartlens.warehouse.dimensions import (
    STAGED_COLUMNS,
    USER_ATTRIBUTES,
    active_rows,
    dim_user,
)

_NARROW_SOURCE_COLUMNS = [
    name for name in STAGED_COLUMNS if name not in ("os", "browser")
]
ACTIVITY_FACT_COLUMNS = [
    "session_id",
    "transact_id",
    *_NARROW_SOURCE_COLUMNS,
    "load_date",
]
ACTIVITY_FACT_SCHEMA = build_schema(ACTIVITY_FACT_COLUMNS, **WAREHOUSE_TYPES)
LOADED_USER_ATTRIBUTES = [*USER_ATTRIBUTES, "account_updated"]

_PARTITION_TRANSFORMS = {"day": day_of, "month": month_of}


def activity_fact(activity_df: DataFrame) -> DataFrame:
    """Project source rows to the narrow fact schema. History rows get a null ``load_date``."""
    if "load_date" not in activity_df.columns:
        activity_df = activity_df.withColumn("load_date", lit(None).cast("date"))
    return activity_df.withColumns(session_keys()).select(*ACTIVITY_FACT_COLUMNS)


def filter_after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows strictly after ``watermark``, or all rows (including nulls) if it is None."""
    return df if watermark is None else df.filter(col(column) > time_literal(watermark))


class LateLoadError(ValueError):
    """Raised when a load at or before the table's current version is new or has gained rows."""


def pending_loads(
    loads: DataFrame, table: VersionedTable, committed_version: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the version (``yyyyMMdd``) and rows of each load pending for ``table``, oldest first.

    A marker file records each load and its row count, so later runs can distinguish applied loads
    from late-arriving ones. When a load updates several tables, ``table`` is the first one
    written and ``committed_version`` is the last version committed to all of them.
    """
    spark = table.spark
    markers_dir = f"{table.root}/_loads"
    existing_markers = set(filesystem.list_names(spark, markers_dir))
    table_version = table.version()
    for load_date, row_count in sorted(loads.groupBy("load_date").count().collect()):
        version = load_date.year * 10_000 + load_date.month * 100 + load_date.day
        marker = f"{version}-{row_count}-rows"
        if marker not in existing_markers:
            if version <= table_version:
                raise LateLoadError(
                    f"{table.root} has reached {table_version} without these {row_count} rows of {load_date}. "
                    "Give the new ones a later load date, or use the stream, which takes any order."
                )
            filesystem.create_text(spark, f"{markers_dir}/{marker}", "")
        if version > (
            table_version if committed_version is None else committed_version
        ):
            yield version, loads.filter(
                col("load_date") == lit(load_date.isoformat()).cast("date")
            )


def build_initial_sessions(history: DataFrame) -> DataFrame:
    """Return the deduplicated history rows in the narrow fact schema."""
    return activity_fact(history.select(*_NARROW_SOURCE_COLUMNS).distinct())


class SessionDeltaStore:
    """Merge-on-read store for the narrow activity fact: the history plus per-load session deltas.

    An upsert writes only the incoming rows and reads no existing data, regardless of their dates.
    The trade-off is that readers cannot prune day partitions as they can with ``SessionStore``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._sessions = UpsertTable(spark, root, ACTIVITY_FACT_SCHEMA, ["session_id"])
        self.table = self._sessions.storage

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._sessions.read()

    def create(self, history: DataFrame) -> None:
        """Initialize the store from ``history`` unless it is already initialized."""
        if self.table.version() == NO_VERSION:
            self._sessions.upsert(0, build_initial_sessions(history))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Replace existing sessions with their rows in ``df`` and insert new sessions."""
        self._sessions.upsert(version, df.distinct())


class SessionStore:
    """The narrow activity fact table, partitioned by login day or month.

    A session ID is derived from the login time, so a session's rows always share one partition.
    An upsert therefore reads and rewrites only the partitions that the incoming rows belong to.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: Literal["day", "month"] = "day"
    ) -> None:
        self._partition = f"login_{period}"
        self._period = _PARTITION_TRANSFORMS[period](col("login_time"))
        types = {**WAREHOUSE_TYPES, self._partition: DateType()}
        schema = build_schema([*ACTIVITY_FACT_COLUMNS, self._partition], **types)
        self.table = VersionedTable(spark, root, schema, self._partition)

    def read(self) -> DataFrame:
        """Return the current rows without the partition column."""
        return self.table.read().drop(self._partition)

    def create(self, history: DataFrame) -> None:
        """Initialize the store from ``history`` unless it is already initialized."""
        if self.table.version() == NO_VERSION:
            self.table.replace(0, self._placed(build_initial_sessions(history)))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Replace existing sessions with their rows in ``df`` and insert new sessions."""
        df = self._placed(df)
        existing_df = self.table.read(self.table.touched_by(df))
        self.table.replace(version, upsert(existing_df, df.distinct(), ["session_id"]))

    def add(self, version: int, df: DataFrame) -> None:
        """Append sessions that are known to be new, without reading or rewriting existing data."""
        self.table.append(version, self._placed(df.distinct()))

    def newest_login(self) -> datetime | None:
        """Return the maximum stored ``login_time``, scanning only the latest partition."""
        latest_partition = sorted(self.table.partitions())[-1:]
        return self.table.read(latest_partition).agg(F.max("login_time")).first()[0]

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition, self._period)


def upsert_sessions(
    store: SessionDeltaStore | SessionStore, history: DataFrame, loads: DataFrame
) -> None:
    """Upsert each pending load by session, including late-arriving sessions and corrections."""
    store.create(history)
    for version, load_df in pending_loads(loads, store.table):
        store.upsert(version, activity_fact(load_df))


def load_new_sessions(
    store: SessionStore, history: DataFrame, loads: DataFrame
) -> None:
    """Append only the sessions in each pending load that start after the latest stored login.

    This never rewrites existing data, but skips late-arriving sessions and corrections;
    ``late_load_audit`` reports how many.
    """
    store.create(history)
    for version, load_df in pending_loads(loads, store.table):
        watermark = store.newest_login()
        accepted_df = activity_fact(
            filter_after_watermark(load_df, "login_time", watermark)
        )
        if watermark is None:
            store.upsert(version, accepted_df)
        else:
            # Logins after the watermark cannot match a stored session, so an append is enough.
            store.add(version, accepted_df)


def user_store(spark: SparkSession, root: str) -> UpsertTable:
    """Open the user dimension table, which also stores each user's latest ``account_updated``."""
    schema = build_schema(["user_id", *LOADED_USER_ATTRIBUTES], **WAREHOUSE_TYPES)
    return UpsertTable(spark, root, schema, ["user_id"])


def load_updated_users(
    store: UpsertTable, history: DataFrame, loads: DataFrame
) -> None:
    """Merge each pending load's active rows newer than the ``account_updated`` watermark.

    Because ``max`` is associative, merging a user's stored row with their new rows is equivalent
    to a full rebuild. Only the changed users are written.
    """
    if store.version() == NO_VERSION:
        store.upsert(0, dim_user(history, LOADED_USER_ATTRIBUTES))
    for version, load_df in pending_loads(loads, store.storage):
        # Maximum values never decrease, so a user's superseded rows need not be filtered out.
        stored_df = store.storage.read()
        watermark = stored_df.agg(F.max("account_updated")).first()[0]
        accepted_df = filter_after_watermark(
            active_rows(load_df), "account_updated", watermark
        )
        matched_df = having_keys_of(stored_df, accepted_df, ["user_id"])
        combined_df = matched_df.unionByName(accepted_df.select(*stored_df.columns))
        store.upsert(version, dim_user(combined_df, LOADED_USER_ATTRIBUTES))


def late_load_audit(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Count the rows per load that ``load_new_sessions`` accepts, skips as corrections, or drops.

    No load is replayed. Skipped rows never advance the watermark, so a load's watermark is
    the maximum login time across the history and all earlier loads.
    """
    login_time = col("login_time")
    load_date = col("load_date")
    # There is only one row per load date, so the unpartitioned window and the broadcast stay small.
    prior_loads_window = Window.orderBy(load_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        history.agg(F.max(login_time)).scalar(),
        F.max("newest").over(prior_loads_window),
    )
    max_logins_df = loads.groupBy(load_date).agg(F.max(login_time).alias("newest"))
    watermarks_df = max_logins_df.select(load_date, watermark.alias("watermark"))

    is_accepted = col("watermark").isNull() | coalesce(
        login_time > col("watermark"), lit(False)
    )
    sessions_df = (
        activity_fact(loads)
        .groupBy(load_date, "session_id", login_time)
        .count()
        .join(broadcast(watermarks_df), "load_date", "left")
        .withColumn("accepted", is_accepted)
    )
    recent_history_df = history.filter(
        login_time >= loads.agg(F.min(login_time)).scalar()
    )
    first_loaded_df = (
        activity_fact(recent_history_df)
        .select("session_id", load_date)
        .unionByName(sessions_df.filter("accepted").select("session_id", load_date))
        .groupBy("session_id")
        .agg(
            bool_or(load_date.isNull()).alias("in_history"),
            F.min(load_date).alias("entered"),
        )
    )
    outcome = (
        when(col("accepted"), "accepted")
        .when(login_time.isNull(), "no_login")
        .when(col("in_history") | (col("entered") < load_date), "known_session")
        .otherwise("lost")
    )
    outcome_counts = [
        F.sum(when(outcome == name, col("count")).otherwise(0)).alias(f"{name}_rows")
        for name in ("accepted", "no_login", "known_session", "lost")
    ]
    return (
        sessions_df.join(first_loaded_df, "session_id", "left")
        .groupBy(load_date, "watermark")
        .agg(
            F.sum("count").alias("load_rows"),
            *outcome_counts,
            F.min(when(outcome == "lost", login_time)).alias("oldest_lost_login"),
        )
    )
