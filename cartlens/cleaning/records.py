"""Cleaning steps: deduplicate by email, standardise, cast, validate and add platform labels.

Deduplication intentionally runs before validation. Only the first record per email is considered:
if that record is invalid, the email is dropped, even if a later record was valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from cartlens.cleaning.agent_families import (
    UNKNOWN_FAMILY,
    RuleBase,
    with_agent_families,
)
from cartlens.functions.agents import platform_labels
from cartlens.functions.conditions import first_match, holds
from cartlens.functions.keys import transaction_id
from cartlens.functions.text import empty_to_null, parse_number, parse_time, strip
from cartlens.functions.times import day_of
from cartlens.operators.dedup import deduplicate_by_key
from cartlens.operators.reshape import with_pushdown_barrier
from cartlens.schemas import (
    CANONICAL_COLUMNS,
    NUMBER_FIELDS,
    TIME_FIELDS,
    UNUSED_RAW_FIELDS,
    VALID_STATUSES,
)

# The only supported country, and the label for each is_active code.
COUNTRY = "United States"
FLAG_WORDS = {"0": "no", "1": "yes"}

TYPED_FIELDS = ["date_of_birth", *TIME_FIELDS, *NUMBER_FIELDS]


def stripped_email() -> Column:
    """Return the trimmed email, a case-sensitive deduplication key. Nulls form one group."""
    return strip(F.col("email"))


def standardize(raw_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Select ``id_cols`` and the canonical columns, trimming strings and preserving types."""
    string_cols = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    columns = {
        name: strip(F.col(name)) if name in string_cols else F.col(name)
        for name in CANONICAL_COLUMNS
    }
    flag = columns["is_active"]
    flag_rules = [(flag == code, label) for code, label in FLAG_WORDS.items()]
    login_time = (
        typed_value("login_time")
        if "login_time" in string_cols
        else F.col("login_time")
    )
    columns["is_active"] = first_match(flag_rules).otherwise(flag)
    columns["transact_id"] = transaction_id(empty_to_null(F.col("user_id")), login_time)
    columns["country"] = lit(COUNTRY)
    return raw_df.select(
        *id_cols, *[column.alias(name) for name, column in columns.items()]
    )


def first_per_email(raw_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first record per email, ordered by ``order_by``, and drop unused fields."""
    return deduplicate_by_key(
        raw_df.drop(*UNUSED_RAW_FIELDS), stripped_email(), order_by
    )


def basic_clean(raw_df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Deduplicate by email and standardise, without casting or validating."""
    return standardize(first_per_email(raw_df, order_by), order_by)


def typed_value(col_name: str) -> Column:
    """Parse one of ``TYPED_FIELDS`` from its string value; null if parsing fails."""
    if col_name in NUMBER_FIELDS:
        return parse_number(F.col(col_name))
    timestamp = parse_time(F.col(col_name))
    return timestamp if col_name in TIME_FIELDS else day_of(timestamp)


def parse_types(raw_df: DataFrame) -> DataFrame:
    """Parse ``TYPED_FIELDS`` and count the non-empty values that fail to parse in each record."""
    non_empty_count = sum(
        holds(strip(F.col(name)) != "").cast("int") for name in TYPED_FIELDS
    )
    parsed_count = sum(F.col(name).isNotNull().cast("int") for name in TYPED_FIELDS)
    typed_cols = [typed_value(name).alias(name) for name in TYPED_FIELDS]
    typed_df = raw_df.select("row_id", *typed_cols, non_empty_count.alias("filled"))
    return typed_df.withColumn(
        "unreadable_fields", F.col("filled") - parsed_count
    ).drop("filled")


def with_types(df: DataFrame) -> DataFrame:
    """Parse any ``TYPED_FIELDS`` that are still strings, and lowercase the purchase status."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in TYPED_FIELDS
    ]
    typed_cols = {name: typed_value(name) for name in string_cols}
    status = lower(strip(F.col("purchase_status")))
    return df.withColumns({**typed_cols, "purchase_status": status})


def validation_rules() -> dict[str, Column]:
    """Return the conditions a typed record must meet, in order, keyed by rejection reason."""
    return {
        "invalid_session": holds(F.col("login_time") <= F.col("logout_time")),
        "invalid_price": holds(F.col("price") > 0),
        "invalid_status": holds(F.col("purchase_status").isin(*VALID_STATUSES)),
    }


def first_failed_rule() -> Column:
    """Return the rejection reason of the first rule a typed record fails; null if it is valid."""
    return first_match(
        [(~is_valid, reason) for reason, is_valid in validation_rules().items()]
    )


def with_platform(df: DataFrame, agent_rules: RuleBase | None = None) -> DataFrame:
    """Add ``device_type``, ``os`` and ``browser`` using substring matching or ``agent_rules``.

    In both cases, unrecognised devices default to ``Desktop``.
    """
    if agent_rules is None:
        return df.withColumns(platform_labels(F.col("user_agent")))
    col_names = {
        "device_family": "device_type",
        "os_family": "os",
        "browser_family": "browser",
    }
    labelled_df = with_agent_families(
        df, {col: agent_rules[key] for key, col in col_names.items()}
    )
    return labelled_df.replace(UNKNOWN_FAMILY, "Desktop", ["device_type"])


def valid_records(df: DataFrame) -> DataFrame:
    """Parse types and keep the records that pass all validation rules. Requires no shuffle."""
    return with_pushdown_barrier(with_types(df)).filter(first_failed_rule().isNull())


def clean(
    raw_df: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    agent_rules: RuleBase | None = None,
) -> DataFrame:
    """Run all cleaning steps. ``order_by`` determines the first record for each email.

    Requires one shuffle, unless ``agent_rules`` is given, in which case labels are also joined in.
    """
    valid_df = standardize(valid_records(first_per_email(raw_df, order_by)), order_by)
    return with_platform(valid_df, agent_rules)
