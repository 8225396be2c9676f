"""Audit the records rejected during cleaning and their rejection reasons."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, struct, when

from cartlens.cleaning.records import (
    first_failed_rule,
    stripped_email,
    validation_rules,
    with_types,
)
from cartlens.functions.conditions import holds
from cartlens.functions.measures import is_completed, sum_or_zero
from cartlens.functions.text import strip
from cartlens.operators.joins import lookup_join
from cartlens.operators.reshape import with_pushdown_barrier
from cartlens.operators.sizing import spread, materialize_for_join


def _duplicate_emails(raw: DataFrame) -> DataFrame:
    """Return each trimmed ``email`` that appears in multiple records, with its ``first_row_id``."""
    emails = raw.groupBy(stripped_email().alias("email")).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("records")
    )
    return materialize_for_join(
        emails.filter(col("records") > 1).drop("records"), "repeated-emails"
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw records rejected by cleaning, unchanged, with the first applicable ``reason``.

    Duplicates also get ``first_row_id``, the ID of the record kept by deduplication.
    """
    packed = spread(raw).withColumns(
        {"record": struct(*raw.columns), "email": stripped_email()}
    )
    records = with_types(lookup_join(packed, _duplicate_emails(raw), ["email"]))
    is_duplicate = col("row_id") > col("first_row_id")
    flagged = records.select(
        "record.*",
        when(is_duplicate, "duplicate_email")
        .otherwise(first_failed_rule())
        .alias("reason"),
        when(is_duplicate, col("first_row_id")).alias("first_row_id"),
    )
    return flagged.filter(col("reason").isNotNull())


def duplicate_emails(raw: DataFrame) -> DataFrame:
    """Return record and account counts, and valid records and revenue lost, per duplicate email."""
    trimmed = raw.withColumns(
        {"email": stripped_email(), "user_id": strip(col("user_id"))}
    )
    records = with_types(
        lookup_join(trimmed, _duplicate_emails(raw), ["email"], "inner")
    )
    is_valid = first_failed_rule().isNull()
    is_first = col("row_id") == col("first_row_id")
    flagged = records.withColumns(
        {"kept": is_valid & is_first, "lost": is_valid & ~is_first}
    )
    per_account = flagged.groupBy("email", "first_row_id", "user_id").agg(
        count("*").alias("records"),
        bool_or("kept").alias("kept"),
        count_if("lost").alias("lost"),
        F.sum(when(col("lost") & is_completed(), col("price"))).alias("revenue"),
    )
    return per_account.groupBy("email").agg(
        F.sum("records").alias("records"),
        count_if(col("user_id") != "").alias("accounts"),
        F.min("first_row_id").alias("first_row_id"),
        bool_or("kept").alias("first_is_valid"),
        F.sum("lost").alias("valid_records_lost"),
        sum_or_zero(col("revenue")).alias("revenue_lost"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row of violation counts, evaluating each cleaning rule independently.

    Cleaning also removes missing or unparseable prices, but only prices of 0 or less count here.
    """
    rules = validation_rules()
    violations = {
        "invalid_sessions_removed": ~rules["invalid_session"],
        "invalid_prices_removed": col("price") <= 0,
        "invalid_status_removed": ~rules["invalid_status"],
    }
    per_email = (
        with_types(raw)
        .groupBy(stripped_email())
        .agg(
            count("*").alias("records"),
            *[count_if(c).alias(n) for n, c in violations.items()],
        )
    )
    return per_email.agg(
        sum_or_zero(col("records")).alias("initial_records"),
        sum_or_zero(col("records") - 1).alias("duplicate_emails_removed"),
        *[sum_or_zero(col(name)).alias(name) for name in violations],
    )


def source_invariants() -> dict[str, Column]:
    """Return the source's invariants for typed records, keyed by violation count column name."""
    return {
        "bad_sessions": holds(col("login_time") < col("logout_time")),
        "bad_histories": holds(col("account_created") <= col("account_updated")),
        "bad_prices": holds(col("price") > 0),
    }


def _satisfies_all_invariants() -> Column:
    return reduce(and_, source_invariants().values())


def filter_by_invariants(raw: DataFrame) -> DataFrame:
    """Parse timestamps and numbers, and keep the records that satisfy all source invariants."""
    return with_pushdown_barrier(with_types(raw)).filter(_satisfies_all_invariants())


def source_summary(raw: DataFrame) -> DataFrame:
    """Return one row of source invariant violation counts and statistics for accepted records."""
    invariants = source_invariants()
    is_accepted = _satisfies_all_invariants()
    return with_types(raw).agg(
        count("*").alias("records"),
        count_if(is_accepted).alias("accepted_records"),
        *[count_if(~predicate).alias(name) for name, predicate in invariants.items()],
        count_if(is_accepted & (strip(col("is_active")) == "1")).alias("active_users"),
        avg(when(is_accepted, col("price"))).alias("avg_price"),
    )
