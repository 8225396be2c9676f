"""Streaming jobs that process the JSON feed.

Messages can be redelivered at any time. Rather than keep every message ID in streaming state, each
job deduplicates against a persisted table, reading only the day partitions present in the batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampNTZType

from cartlens.cleaning.records import (
    first_failed_rule,
    standardize,
    validation_rules,
    with_platform,
    with_types,
)
from cartlens.functions.conditions import holds
from cartlens.functions.text import strip
from cartlens.functions.times import MICROS_PER_DAY, micros_between
from cartlens.operators.reshape import with_pushdown_barrier
from cartlens.schemas import CLEANED_COLUMNS, MESSAGE_SCHEMA, TIME_FIELDS, build_schema
from cartlens.session import run_concurrently
from cartlens.sources.api_feed import (
    MESSAGE_COLUMNS,
    open_message_table,
    parse_messages,
)
from cartlens.sources.versioned import AggregatingTable, VersionedTable
from cartlens.sources.workspace import cached
from cartlens.streaming.job import StreamJob


class FeedJob(StreamJob):
    """Base class for jobs that consume feed messages."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*MESSAGE_SCHEMA.names)

    @staticmethod
    def messages(batch_df: DataFrame) -> DataFrame:
        """Deduplicate and parse a batch's messages, adding a ``deliveries`` count to each."""
        return parse_messages(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("deliveries"))
        )


class CleanActivity(FeedJob):
    """Appends valid messages to the cleaned table and invalid ones to a quarantine table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        types = {
            "date_of_birth": DateType(),
            **dict.fromkeys(TIME_FIELDS, TimestampNTZType()),
        }
        self.cleaned = open_message_table(
            spark, f"{root}/cleaned", CLEANED_COLUMNS, **types
        )
        self.quarantine = open_message_table(
            spark, f"{root}/quarantine", ["reason", "payload"]
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        typed_df = with_pushdown_barrier(with_types(self.messages(batch_df)))
        records_df = standardize(typed_df, [*MESSAGE_COLUMNS, "well_formed", "payload"])
        reason = when(col("well_formed"), first_failed_rule()).otherwise("malformed")
        rejected_payload = when(reason.isNotNull(), col("payload"))
        with cached(
            records_df.withColumns({"reason": reason, "payload": rejected_payload})
        ) as flagged_df:
            run_concurrently(
                self.spark,
                partial(
                    self.cleaned.add,
                    with_platform(flagged_df.filter("reason IS NULL")),
                    version,
                ),
                partial(
                    self.quarantine.add,
                    flagged_df.filter("reason IS NOT NULL"),
                    version,
                ),
            )

    def result(self) -> DataFrame:
        return self.cleaned.read()


class FirstPerEmail(FeedJob):
    """Maintains the earliest sent message and the message count for each email address."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.seen = open_message_table(spark, f"{root}/seen", ["email", "user_id"])
        schema = build_schema(
            ["email", "message_id", "sent_at", "user_id", "messages"],
            message_id=LongType(),
            sent_at=TimestampNTZType(),
            messages=LongType(),
        )
        self.emails = AggregatingTable(
            spark, f"{root}/emails", schema, ["email"], self._combine
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        trimmed_columns = [
            strip(col(name)).alias(name) for name in ("email", "user_id")
        ]
        records_df = (
            self.messages(batch_df)
            .filter("well_formed")
            .select(*MESSAGE_COLUMNS, *trimmed_columns)
        )
        with cached(records_df):
            new_df = self.seen.add(records_df, version)
        self.emails.upsert(version, new_df.withColumn("messages", lit(1)))

    @staticmethod
    def _combine(candidates_df: DataFrame) -> DataFrame:
        per_email_df = candidates_df.groupBy("email").agg(
            F.min(struct("sent_at", "message_id", "user_id")).alias("first"),
            F.sum("messages").alias("messages"),
        )
        return per_email_df.select("email", "first.*", "messages")

    def result(self) -> DataFrame:
        return self.emails.read()


class FeedQuality(FeedJob):
    """Maintains daily counts of deliveries, messages, validation failures and late sessions."""

    _FAULTS = (
        "malformed",
        "invalid_sessions",
        "invalid_prices",
        "invalid_statuses",
        "late_messages",
    )
    _COUNTS = ("deliveries", "messages", *_FAULTS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        flag_types = dict.fromkeys(self._FAULTS, BooleanType())
        self.seen = open_message_table(
            spark, f"{root}/seen", list(flag_types), **flag_types
        )
        count_types = dict.fromkeys(self._COUNTS, LongType())
        schema = build_schema(
            ["sent_day", *count_types], sent_day=DateType(), **count_types
        )
        self.days = VersionedTable(spark, f"{root}/days", schema)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        is_well_formed = col("well_formed")
        is_late = holds(
            micros_between(col("logout_time"), col("sent_at")) > MICROS_PER_DAY
        )
        rule_failures = [is_well_formed & ~rule for rule in validation_rules().values()]
        issue_flags = [~is_well_formed, *rule_failures, is_well_formed & is_late]
        flagged_df = with_types(self.messages(batch_df)).select(
            *MESSAGE_COLUMNS,
            "deliveries",
            *[
                flag.alias(name)
                for name, flag in zip(self._FAULTS, issue_flags, strict=True)
            ],
        )
        with cached(flagged_df):
            new_df = self.seen.add(flagged_df, version).select(
                "sent_day",
                lit(1).alias("messages"),
                *[col(name).cast("long") for name in self._FAULTS],
            )
            deliveries_df = flagged_df.select("sent_day", "deliveries")
            counts_df = deliveries_df.unionByName(new_df, allowMissingColumns=True)
            counts_df = counts_df.unionByName(self.days.read())
            sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
            self.days.replace(version, counts_df.groupBy("sent_day").agg(*sum_exprs))

    def result(self) -> DataFrame:
        return self.days.read()
