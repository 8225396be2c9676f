"""Reshaping helpers shared by reports: hierarchical rollups and labelled aggregate rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, grouping_id, inline, lit, struct


def rollup_hierarchy(
    df: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate every level of a hierarchy, from the grand total at ``depth`` 0 to the leaves.

    Rolled-up levels are null; use ``depth`` to distinguish them from nulls in the data.
    """
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    rollup_df = df.rollup(*levels).agg(depth, *aggregates)
    return rollup_df.select(
        "depth", *[name for name in rollup_df.columns if name != "depth"]
    )


def explode_named_rows(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator with one row per entry: its name in ``label_col``, then its columns."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *[value.alias(key) for key, value in columns.items()]
        )
        for name, columns in entries.items()
    ]
    return inline(array(*structs))


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each source."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), labelled_dfs)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so columns are evaluated once, without changing or shuffling rows.

    Spark pushes a filter below a projection by inlining the projected expressions. For parsing,
    this doubles the work and makes the generated method too large for the JVM to compile.
    """
    return df.select(inline(array(struct("*"))))
