"""Streaming jobs that process incremental warehouse loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from cartlens.functions.measures import (
    is_completed,
    revenue,
    sum_or_zero,
    unrounded_percentage,
)
from cartlens.operators.joins import lookup_join
from cartlens.schemas import build_schema
from cartlens.sources.versioned import NO_VERSION, AggregatingTable, VersionedTable
from cartlens.sources.workspace import cached
from cartlens.streaming.job import StreamJob
from cartlens.warehouse.dimensions import dim_user
from cartlens.warehouse.incremental import (
    ACTIVITY_FACT_SCHEMA,
    activity_fact,
    build_initial_sessions,
)


def latest_loaded(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of each session's latest load, treating history as the earliest."""
    rows = rows.distinct()
    latest_loads_df = rows.groupBy("session_id").agg(
        F.max("load_date").alias("load_date")
    )
    return lookup_join(rows, latest_loads_df, ["session_id", "load_date"], "left_semi")


class SessionUpsert(StreamJob):
    """Maintains the narrow activity fact table, initialized from ``history_df`` on the first run.

    Loads may arrive out of order or split across batches, so a batch cannot simply overwrite its
    sessions. Its rows are merged with the stored rows, keeping each session's latest load.
    """

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame) -> None:
        super().__init__(spark, root)
        self.sessions = AggregatingTable(
            spark,
            f"{root}/sessions",
            ACTIVITY_FACT_SCHEMA,
            ["session_id"],
            latest_loaded,
        )
        if self.sessions.version() == NO_VERSION:
            self.sessions.storage.append(0, build_initial_sessions(history_df))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return activity_fact(stream_df)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        self.sessions.upsert(version, batch_df)

    def result(self) -> DataFrame:
        return self.sessions.read()


class JobTitleRevenue(StreamJob):
    """Maintains session, purchase and revenue totals by job title.

    The user dimension is built from ``history_df`` on the first run and is static afterwards.
    Each batch is pre-aggregated per user so that a hot key cannot skew the join, and the
    dimension is filtered to the batch's users before it is shuffled.
    """

    _SUMS = ("total_sessions", "completed_purchases", "total_revenue")

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame) -> None:
        super().__init__(spark, root)
        self.users = VersionedTable(
            spark, f"{root}/users", build_schema(["user_id", "job_title"])
        )
        self.users.replace(0, dim_user(history_df))
        schema = StructType.fromDDL(
            "known_user boolean, job_title string, total_sessions bigint, "
            "completed_purchases bigint, total_revenue decimal(28,2)"
        )
        self.titles = VersionedTable(spark, f"{root}/titles", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "purchase_status", "price")

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        per_user_df = batch_df.groupBy("user_id").agg(
            count("*").alias("total_sessions"),
            count_if(is_completed()).alias("completed_purchases"),
            sum_or_zero(revenue()).alias("total_revenue"),
        )
        with cached(per_user_df):
            # Materialize the cache so the planner picks a join strategy from the actual size.
            per_user_df.count()
            users_df = self.users.read().join(
                per_user_df.select("user_id"), "user_id", "left_semi"
            )
            enriched_df = per_user_df.join(
                users_df.withColumn("known_user", lit(True)), "user_id", "left"
            )
            totals_df = (
                self.titles.read()
                .unionByName(enriched_df.fillna({"known_user": False}).drop("user_id"))
                .groupBy("known_user", "job_title")
                .agg(*[F.sum(name).alias(name) for name in self._SUMS])
            )
            self.titles.replace(version, totals_df)

    def result(self) -> DataFrame:
        conversion_rate = unrounded_percentage(
            col("completed_purchases"), col("total_sessions")
        )
        return self.titles.read().withColumns(
            {
                "total_revenue": col("total_revenue").cast("double"),
                "conversion_rate": conversion_rate,
            }
        )
