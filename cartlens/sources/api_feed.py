"""JSON feed ingestion: one raw activity record per message, with at-least-once delivery."""

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, from_json, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from cartlens.functions.conditions import holds
from cartlens.functions.text import parse_number
from cartlens.functions.times import day_of
from cartlens.schemas import NUMBER_FIELDS, RAW_FIELDS, build_schema
from cartlens.session import run_concurrently
from cartlens.sources.versioned import AppendOnlyTable
from cartlens.sources.workspace import cached

MESSAGE_COLUMNS = ["message_id", "sent_at", "sent_day"]

_MESSAGE_TYPES = {
    "message_id": LongType(),
    "sent_at": TimestampNTZType(),
    "sent_day": DateType(),
    **dict.fromkeys(NUMBER_FIELDS, DoubleType()),
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated so that a payload cannot spoof the envelope or its sentinel.
_ENVELOPE_KEY = f"k{secrets.token_hex(12)}"
_ENVELOPE_SCHEMA = build_schema(
    [_ENVELOPE_KEY, "corrupt"],
    **{_ENVELOPE_KEY: ArrayType(build_schema([*RAW_FIELDS, "seal"]))},
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``sent_day``, ``well_formed`` and the raw fields, parsing price and duration as numbers.

    A payload is well-formed if it is exactly one JSON object. Spark's parser ignores content
    after the first value, so the payload is wrapped in an array, followed by a secret sentinel
    (``seal``). The sentinel is the second element only if the payload is a single, complete object.
    """
    prefix = f'{{"{_ENVELOPE_KEY}":['
    suffix = f',{{"seal":"{_ENVELOPE_KEY}"}}]}}'
    envelope = concat(lit(prefix), "payload", lit(suffix))
    record, sentinel = (get(f"parsed.{_ENVELOPE_KEY}", index) for index in (0, 1))
    is_valid = (
        col("parsed.corrupt").isNull()
        & record.isNotNull()
        & (sentinel["seal"] == _ENVELOPE_KEY)
    )
    fields = {
        name: parse_number(record[name]) if name in NUMBER_FIELDS else record[name]
        for name in RAW_FIELDS
    }
    # explode() blocks predicate pushdown, so downstream filters do not re-parse the payload.
    parsed = explode(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    return messages.withColumn("parsed", parsed).select(
        *messages.columns,
        day_of(col("sent_at")).alias("sent_day"),
        holds(is_valid).alias("well_formed"),
        *[value.alias(name) for name, value in fields.items()],
    )


def open_message_table(
    spark: SparkSession, root: str, extra_columns: list[str], **types: DataType
) -> AppendOnlyTable:
    """Open an append-only table partitioned by ``sent_day`` and deduplicated on ``message_id``.

    The schema is ``MESSAGE_COLUMNS`` followed by ``extra_columns``.
    """
    schema = build_schema(
        [*MESSAGE_COLUMNS, *extra_columns], **{**_MESSAGE_TYPES, **types}
    )
    return AppendOnlyTable(spark, root, schema, ["message_id"], "sent_day")


class MessageStore:
    """Storage for ingested feed records and quarantined malformed messages."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._records = open_message_table(spark, f"{root}/records", RAW_FIELDS)
        self._quarantine = open_message_table(spark, f"{root}/quarantine", ["payload"])

    def ingest(self, messages: DataFrame) -> None:
        """Append messages that are not yet stored, deduplicating the batch before parsing."""
        malformed_payload = when(~col("well_formed"), col("payload"))
        parsed = parse_messages(messages.distinct()).withColumn(
            "payload", malformed_payload
        )
        with cached(parsed):
            run_concurrently(
                messages.sparkSession,
                partial(self._records.add, parsed.filter("well_formed")),
                partial(self._quarantine.add, parsed.filter("NOT well_formed")),
            )

    def records(self) -> DataFrame:
        """Return one raw record per well-formed message."""
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return one row per malformed message, including its payload."""
        return self._quarantine.read()
