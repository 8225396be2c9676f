"""Exact quantiles for columns of any size, using iterative histogram refinement.

Spark's ``percentile`` collects every distinct value in one task. Here the first pass counts values
in logarithmic bins, and each later pass subdivides only the bins that contain a target rank. Each
pass is one map-side aggregation whose size is independent of the row count.
Prices in cents take two passes; the 52-bit mantissa of an arbitrary double takes at most five.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, signum

from cartlens.functions.conditions import first_match

_BINS_PER_DOUBLING = 128
_SUBDIVISIONS = 4_096


class Quantile(NamedTuple):
    """A quantile defined by two adjacent values and an interpolation ``weight``."""

    lower: float
    upper: float
    weight: Fraction

    @property
    def exact(self) -> Fraction:
        """The linearly interpolated value, with no rounding error."""
        return (
            Fraction(self.lower) * (1 - self.weight)
            + Fraction(self.upper) * self.weight
        )


class _Bin(NamedTuple):
    name: str
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Quantile]]:
    """Compute quantiles of each column's finite values. Columns with none get an empty list.

    Quantile p is at zero-based position p * (n - 1) of the n sorted values.
    """
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    value = col("value")
    values = numeric_df.unpivot([], list(columns), "name", "value").filter(
        F.abs(value) < math.inf
    )
    magnitude = floor(log2(F.abs(value)) * _BINS_PER_DOUBLING)
    bins = _build_histogram(values, signum(value), magnitude)

    counts = {
        name: sum(bin_.size for bin_ in bins if bin_.name == name) for name in columns
    }
    positions = {
        name: [Fraction(str(p)) * (count - 1) for p in probabilities if count]
        for name, count in counts.items()
    }
    while True:
        rank_bins = {
            name: _find_rank_bins(bins, name, positions[name]) for name in columns
        }
        target_bins = {
            bin_ for by_rank in rank_bins.values() for bin_ in by_rank.values()
        }
        bins_to_split = {bin_ for bin_ in target_bins if bin_.low < bin_.high}
        if not bins_to_split:
            break
        bins = [bin_ for bin_ in bins if bin_ not in bins_to_split] + _subdivide_bins(
            values, sorted(bins_to_split)
        )

    def get_quantile(name: str, position: Fraction) -> Quantile:
        lower = rank_bins[name][math.floor(position)]
        upper = rank_bins[name][math.ceil(position)]
        return Quantile(lower.low, upper.low, position % 1)

    return {
        name: [get_quantile(name, position) for position in positions[name]]
        for name in columns
    }


def _build_histogram(values: DataFrame, *bin_cols: Column) -> list[_Bin]:
    histogram_df = values.groupBy("name", *bin_cols).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    return [_Bin(*row) for row in histogram_df.select(*_Bin._fields).collect()]


def _subdivide_bins(values: DataFrame, bins: list[_Bin]) -> list[_Bin]:
    value, cases = col("value"), []
    for index, (name, low, high, _) in enumerate(bins):
        in_bin = (col("name") == name) & value.between(low, high)
        sub_bin = floor((value - low) / (high - low) * _SUBDIVISIONS)
        cases.append((in_bin, sub_bin * len(bins) + index))
    binned_df = values.withColumn("cell", first_match(cases)).filter("cell IS NOT NULL")
    return _build_histogram(binned_df, col("cell"))


def _find_rank_bins(
    bins: list[_Bin], name: str, positions: list[Fraction]
) -> dict[int, _Bin]:
    """Map the ranks adjacent to each position to their bins, collapsed to one value at bin edges."""
    sorted_bins = sorted(bin_ for bin_ in bins if bin_.name == name)
    cumulative_counts = list(accumulate(bin_.size for bin_ in sorted_bins))
    bins_by_rank = {}
    for rank in {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }:
        index = bisect_right(cumulative_counts, rank)
        bin_ = sorted_bins[index]
        if rank == cumulative_counts[index] - 1:
            bin_ = bin_._replace(low=bin_.high)
        elif rank == cumulative_counts[index] - bin_.size:
            bin_ = bin_._replace(high=bin_.low)
        bins_by_rank[rank] = bin_
    return bins_by_rank
