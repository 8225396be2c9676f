"""Item co-occurrence counts: the number of owners shared by each pair of items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    row_number,
    sort_array,
)

from cartlens.operators.joins import lookup_join
from cartlens.operators.skew import HotKeys
from cartlens.sources.workspace import materialize


def cooccurrences(
    df: DataFrame, owner_col: str, item_col: str, block_size: int = 256
) -> DataFrame:
    """Count the shared ``owners`` of each item pair, where ``item_a <= item_b``.

    Input must be distinct on ``(owner_col, item_col)``. A self-pair gives the item's owner count.

    Pairs are not generated per owner. Each owner's items are collected into a basket, identical
    baskets are counted, and each distinct basket contributes its count in a map-side aggregation.
    Baskets with more than ``block_size`` items are split into blocks handled by different tasks, so
    a shared account that owns the whole catalogue is counted without causing a straggler.
    """
    position = row_number().over(Window.partitionBy(owner_col).orderBy(item_col))
    blocks = (
        df.withColumn("block", ceil(position / block_size))
        .groupBy(owner_col, "block")
        .agg(sort_array(collect_list(item_col)).alias("items"))
    )
    right_blocks = blocks.withColumnsRenamed(
        {"block": "later_block", "items": "later_items"}
    )
    block_pairs = (
        blocks.join(right_blocks.hint("merge"), owner_col)
        .filter(col("block") <= col("later_block"))
        .groupBy("items", "later_items")
        .count()
    )
    return (
        block_pairs.select(explode("items").alias("item_a"), "later_items", "count")
        .select("item_a", explode("later_items").alias("item_b"), "count")
        .filter(col("item_a") <= col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("owners"))
    )


def with_item_totals(counts: DataFrame) -> DataFrame:
    """Drop self-pairs from ``cooccurrences`` output and add ``owners_a`` and ``owners_b``."""
    counts = materialize(counts, "cooccurrences")
    is_self_pair = col("item_a") == col("item_b")
    pairs = counts.filter(~is_self_pair)
    for side in "ab":
        key = f"item_{side}"
        totals = counts.filter(is_self_pair).select(
            key, col("owners").alias(f"owners_{side}")
        )
        pairs = lookup_join(pairs, totals, [key], hot=HotKeys(counts, [key]))
    return pairs
