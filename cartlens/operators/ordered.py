"""Window aggregates over preceding or following rows, without sorting a whole key in one task.

A standard window partitioned by user sends all rows of the most active user to one task. Here the
timeline is split into periods. Rows are sorted only within each key and period, and each period
is reduced to one summary row, so the per-key window processes just one row per period.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    row_number,
    zeroifnull,
)


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows, with a function to merge partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    looks_ahead: bool = False


def max_preceding(value: Column) -> RunningAggregate:
    """Take the max of preceding values. Equals ``lag`` for a struct that starts with the sort key."""
    return RunningAggregate(F.max, greatest, value)


def min_following(value: Column) -> RunningAggregate:
    """Take the min of the following non-null values."""
    return RunningAggregate(F.min, least, value, looks_ahead=True)


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum the preceding values, defaulting to 0 if there are none."""
    return RunningAggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), value
    )


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    # Spark evaluates an unbounded-following frame in quadratic time, so reverse the sort instead.
    direction = desc if looks_ahead else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of the running ``aggregates``, which exclude the current row.

    ``keys`` and ``order_by`` must be non-null, ``order_by`` must be unique within a key, and
    ``period`` must be non-decreasing in that order. A key whose period is always null is not split
    and costs no more than a standard window. ``HotKeys.with_periods`` assigns null periods to all
    but the hot keys.
    """
    df = df.withColumn("_period", period)
    partition_cols = [*keys, "_period"]
    summaries = (
        df.filter(col("_period").isNotNull())
        .groupBy(*partition_cols)
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
    )
    within_period, cross_period, combined = {}, {}, {}
    for name, (aggregate, combine, value, looks_ahead) in aggregates.items():
        within_period[f"_near_{name}"] = aggregate(value).over(
            _build_window_spec(partition_cols, order_by, looks_ahead)
        )
        cross_period[f"_far_{name}"] = aggregate(col(name)).over(
            _build_window_spec(keys, ["_period"], looks_ahead)
        )
        combined[name] = combine(col(f"_near_{name}"), col(f"_far_{name}"))
    cross_period_df = summaries.withColumns(cross_period).select(
        *partition_cols, *cross_period
    )
    joined_df = df.withColumns(within_period).join(
        cross_period_df, partition_cols, "left"
    )
    return joined_df.withColumns(combined).drop(
        "_period", *within_period, *cross_period
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so each task
    shuffles at most ``n`` rows per group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)
