"""Streaming jobs that process user activity records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when
from pyspark.sql.types import DateType, LongType, StructType

from cartlens.functions.keys import DIGEST_COLUMNS
from cartlens.functions.measures import is_completed, revenue, sum_or_zero
from cartlens.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    hour_of,
    micros_between,
    time_slot,
)
from cartlens.operators.dedup import deduplicate_rows
from cartlens.operators.joins import having_keys_of
from cartlens.reports.funnel import user_stage_counts
from cartlens.schemas import WAREHOUSE_TYPES, build_schema
from cartlens.sources.versioned import AggregatingTable, UpsertTable, AppendOnlyTable
from cartlens.sources.workspace import cached
from cartlens.streaming.job import StreamJob


def _open_daily_table(
    spark: SparkSession, root: str, columns: list[str], keys: list[str]
) -> AppendOnlyTable:
    types = {**WAREHOUSE_TYPES, **dict.fromkeys(DIGEST_COLUMNS, LongType())}
    schema = build_schema([*columns, "login_day"], login_day=DateType(), **types)
    return AppendOnlyTable(spark, root, schema, keys, "login_day")


def _with_login_day(df: DataFrame) -> DataFrame:
    return df.withColumn("login_day", day_of(col("login_time")))


class HourlyEngagement(StreamJob):
    """Maintains session count, exact distinct users, average duration and revenue per login hour.

    A narrow deduplication table stores each distinct row once. New rows in a batch are added to
    the hourly totals, and a user is counted only if not already recorded for that hour.
    """

    _MEASURED = [
        "user_id",
        "login_time",
        "session_duration_minutes",
        "price",
        "purchase_status",
    ]
    _SCHEMA = """
        hour_start timestamp_ntz, total_sessions bigint, unique_users bigint, minutes decimal(28,2),
        timed_sessions bigint, completed_purchases bigint, revenue decimal(28,2)
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        columns = [*self._MEASURED, *DIGEST_COLUMNS]
        self.seen = _open_daily_table(spark, f"{root}/seen", columns, DIGEST_COLUMNS)
        schema = StructType.fromDDL(self._SCHEMA)
        self.hours = AggregatingTable(
            spark, f"{root}/hours", schema, ["hour_start"], self._add_up
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("login_time").isNotNull())

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        hour = hour_of(col("login_time"))
        user_hour_keys = ["hour_start", "user_id"]
        with cached(
            _with_login_day(deduplicate_rows(batch_df, self._MEASURED))
        ) as deduped_df:
            new_df = self.seen.add(deduped_df, version).withColumn("hour_start", hour)
            prior_df = self.seen.read_before(version, near=deduped_df).withColumn(
                "hour_start", hour
            )
        per_user_df = new_df.groupBy(*user_hour_keys).agg(
            count("*").alias("total_sessions"),
            F.sum("session_duration_minutes").alias("minutes"),
            count("session_duration_minutes").alias("timed_sessions"),
            count_if(is_completed()).alias("completed_purchases"),
            sum_or_zero(revenue()).alias("revenue"),
        )
        with cached(per_user_df):
            seen_df = having_keys_of(
                prior_df.select(*user_hour_keys), per_user_df, user_hour_keys
            ).distinct()
            flagged_df = per_user_df.join(
                seen_df.withColumn("known", lit(True)), user_hour_keys, "left"
            )
            is_new_user = col("user_id").isNotNull() & col("known").isNull()
            self.hours.upsert(
                version, flagged_df.withColumn("unique_users", is_new_user.cast("long"))
            )

    @staticmethod
    def _add_up(partial_sums_df: DataFrame) -> DataFrame:
        key, *sum_columns = partial_sums_df.columns
        return partial_sums_df.groupBy(key).agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )

    def result(self) -> DataFrame:
        avg_duration = try_divide(col("minutes").cast("double"), "timed_sessions")
        return self.hours.read().select(
            "hour_start",
            "total_sessions",
            "unique_users",
            avg_duration.alias("avg_session_duration"),
            "completed_purchases",
            col("revenue").cast("double"),
        )


class UserFunnel(StreamJob):
    """Maintains funnel counts, revenue, lifetime value and latest purchase status per user.

    This is a streaming aggregation with one fixed-size state row per user. Rows are partially
    aggregated before the shuffle, and each batch emits only the users it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = StructType.fromDDL(
            "user_id string, total_visits bigint, engaged_sessions bigint, cart_additions bigint, "
            "purchases bigint, revenue double, customer_lifetime_value double, "
            "last_login timestamp_ntz, last_status string"
        )
        self.users = UpsertTable(spark, f"{root}/users", schema, ["user_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        login_time = col("login_time")
        latest_session = F.max(
            when(login_time.isNotNull(), struct(login_time, "purchase_status"))
        )
        grouped_by_user = stream_df.filter(col("user_id").isNotNull()).groupBy(
            "user_id"
        )
        return grouped_by_user.agg(
            *user_stage_counts(),
            sum_or_zero(revenue()).alias("revenue"),
            sum_or_zero(col("price")).alias("customer_lifetime_value"),
            latest_session["login_time"].alias("last_login"),
            latest_session["purchase_status"].alias("last_status"),
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        if self.users.storage.awaits(version):
            self.users.upsert(version, batch_df)
        else:
            # Spark commits a batch's state only when its rows are consumed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.users.read()


def merge_visits(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's time intervals that overlap or are at most ``gap_minutes`` apart.

    ``spans`` has ``user_id``, ``visit_start``, ``visit_end`` and ``sessions``. Intervals that start
    in the same gap-sized time bucket always merge, so they are pre-aggregated. This limits the
    window input to one row per user and bucket, regardless of the user's session count.
    """
    start = col("visit_start")
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    agg_exprs = [
        F.min(start).alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("sessions").alias("sessions"),
    ]
    buckets_df = spans.groupBy("user_id", time_slot(start, max(gap_micros, 1))).agg(
        *agg_exprs
    )
    user_window = Window.partitionBy("user_id").orderBy(start)
    max_prior_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "after_break", micros_between(max_prior_end, start) > gap_micros
    )
    numbered_df = flagged_df.withColumn(
        "visit", count_if("after_break").over(user_window)
    )
    return numbered_df.groupBy("user_id", "visit").agg(*agg_exprs).drop("visit")


class UserVisits(StreamJob):
    """Maintains each user's visits: sequences of sessions at most ``gap_minutes`` apart.

    Each batch writes the visits formed by its own new sessions. These are merged on read with the
    stored visits, so a late-arriving session can connect two visits without rewriting either.
    """

    _SESSION = ["user_id", "login_time", "logout_time"]

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, root)
        self.seen = _open_daily_table(
            spark, f"{root}/seen", self._SESSION, self._SESSION
        )
        schema = StructType.fromDDL(
            "user_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, sessions bigint"
        )
        merge_fn = partial(merge_visits, gap_minutes=gap_minutes)
        self.visits = AggregatingTable(
            spark, f"{root}/visits", schema, ["user_id"], merge_fn
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = col("user_id").isNotNull() & (
            col("login_time") <= col("logout_time")
        )
        return stream_df.filter(is_valid).select(*self._SESSION)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        with cached(_with_login_day(batch_df.distinct())) as sessions_df:
            new_df = self.seen.add(sessions_df, version)
        spans_df = new_df.select(*self._SESSION, lit(1)).toDF(
            *self.visits.storage.schema.names
        )
        self.visits.upsert(version, spans_df)

    def result(self) -> DataFrame:
        return self.visits.read()
