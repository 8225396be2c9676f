"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-shingle incidence matrix A, ``A @ A.T`` holds the overlap of every document pair.
Only the blocks that can contain a link at the similarity threshold t are computed:

1. A set of n shingles needs an overlap of at least ``t * n``. Rows with fewer shared shingles
   (most of a corpus) are dropped, and identical rows are deduplicated.
2. Singleton columns are dropped, and identical columns are merged into one weighted column. Near
   duplicates that differed only in singletons, such as a date or serial number, are merged too.
3. Prefix filtering: with columns ordered by ascending frequency, the first one that two linked
   rows share has at least ``t * n`` of either row at or after it. Such entries form the row's
   *prefix*; boilerplate that makes up less than that of a document is never in it.
4. Rows are blocked by their most frequent prefix column (the blocking key, ``home``), and oversized
   blocks are split. Two blocks are multiplied if they share a prefix column and their set sizes
   allow a link.

Each row belongs to one block, so each link is found once. Document pairs are never shuffled.

Counting the links among n distinct near duplicates takes n * n comparisons. Finding their connected
component needs far fewer: a first pass multiplies each block of a hot key with the next, and rows
in a large resulting cluster (``family``) are not compared with each other again. Any other row is
compared with a cluster only if its overlap with all the cluster's columns would suffice for a link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlens.llm import ragged
from cartlens.llm.classes import (
    LINK_RESULTS_SCHEMA,
    LinkAccumulator,
    connected_components,
    with_components,
)
from cartlens.llm.joins import skew_safe_join
from cartlens.llm.shingles import shingle_profile, with_shingles
from cartlens.sources.workspace import materialize

_CELLS_AT_ONCE = 1 << 20
# Dense multiplication is cheaper for columns that fill more than this fraction of a block product.
_DENSE_SHARE = 1 / 256


def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_rows: int = 1024,
    block_entries: int = 1 << 19,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Reads ``doc_id`` and ``text``, and ignores other columns. Text is tokenised on ASCII whitespace,
    with A to Z lower-cased. A document's shingles are its n-grams of ``width`` words, or its whole
    word sequence if it is shorter; shingles are compared by 64-bit hashes. Returns one row per id
    with ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``n_links``
    (directly linked documents), ``kept`` (true for that smallest id) and ``n_rows``.

    Null and blank texts have no shingles and no links. Rows with a null id are ignored. The
    ``n_rows`` rows that share an id count as one document with the largest of their sets. Empty
    input returns no rows. The two block limits control task size and do not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. The other columns are unchanged, and the
    cost of a large group of near duplicates is linear in its size.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    profile = materialize(shingle_profile(texts, width), "shingle-profile")
    shingle_sets = materialize(
        profile.filter(
            (col("size") > 0) & (100 * col("shared") >= percent * col("size"))
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
        "shingle-sets",
    )
    incidence = materialize(with_shingles(texts, shingle_sets, width), "incidence")
    rows = materialize(_matrix_rows(incidence, percent), "matrix")
    rows, shingle_sets = _deduplicate_rows(rows, shingle_sets)
    load = greatest(count("*") / block_rows, F.sum(F.size("entries")) / block_entries)
    rows = _assign_blocks(_with_home_columns(rows), load)
    if count_links or rows.filter("parts > 1").isEmpty():
        links = _multiply(_candidate_block_pairs(rows, percent), rows, percent)
    else:
        initial_links = materialize(
            _multiply(_spanning_block_pairs(rows, percent), rows, percent),
            "early-findings",
        )
        rows = _assign_blocks(_with_clusters(rows, initial_links, load), load)
        links = initial_links.union(
            _multiply(_candidate_block_pairs(rows, percent), rows, percent)
        )
    components = with_components(profile, "doc_id", shingle_sets, links).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
        "kept",
        col("rows").alias("n_rows"),
    )
    return components if count_links else components.drop("n_links")


def _matrix_rows(incidence: DataFrame, percent: int) -> DataFrame:
    """Build sparse rows of weighted ``entries``, with ``prefix`` columns and the ``reach`` of each.

    ``reach`` is the largest set size that can be matched using the entries from that column on.
    Rows share a 128-bit ``pattern`` if their sizes and entries are equal and suffice for a link.
    """
    cells = incidence.select(
        "node", "copies", "size", explode("shingles").alias("column")
    )
    weighted_columns = (
        cells.groupBy("column")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("first_holder"),
            bit_xor(xxhash64("node")).alias("holder_hash"),
        )
        .filter("holders > 1")
        .groupBy("holders", "first_holder", "holder_hash")
        .agg(F.min("column").alias("column"), count("*").cast("int").alias("weight"))
        .select("column", "holders", "weight")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("column")
    )
    suffix_weight, size = col("rest"), col("size")
    max_match_size = floor((100 + percent) * suffix_weight / percent) - size
    prefix = when(
        100 * suffix_weight >= percent * size,
        struct("column", max_match_size.alias("reach")),
    )
    is_mergeable = (100 + percent) * F.max(suffix_weight) >= 2 * percent * size
    columns = sort_array(collect_list("column"))
    pattern_fields = size, columns, when(~is_mergeable, col("node"))
    return (
        skew_safe_join(cells, weighted_columns, ["column"], "inner")
        .withColumn("rest", F.sum("weight").over(frequency_window))
        .groupBy("node", "copies", "size")
        .agg(
            collect_list(struct("column", "weight")).alias("entries"),
            collect_list(prefix).alias("prefix"),
            array(*[xxhash64(lit(seed), *pattern_fields) for seed in range(2)]).alias(
                "pattern"
            ),
        )
        .filter(F.size("prefix") > 0)
    )


def _deduplicate_rows(
    rows: DataFrame, shingle_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows by pattern and update ``node`` and ``copies`` in ``shingle_sets``."""
    pattern_groups = rows.groupBy("pattern").agg(
        F.min("node").alias("eldest"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("n"),
    )
    joined = skew_safe_join(rows, pattern_groups.filter("n > 1"), ["pattern"])
    updates = {
        "node": coalesce("eldest", "node"),
        "copies": coalesce("all_copies", "copies"),
    }
    deduplicated = joined.filter("eldest IS NULL OR eldest = node").withColumns(updates)
    node_mapping = joined.filter("eldest IS NOT NULL").select(
        "node", "eldest", "all_copies"
    )
    return (
        deduplicated.select("node", "copies", "size", "entries", "prefix"),
        shingle_sets.join(node_mapping, "node", "left").withColumns(updates),
    )


def _with_home_columns(rows: DataFrame) -> DataFrame:
    """Keep rows that share a prefix column, with the most frequent one as blocking key ``home``."""
    prefixes = rows.select("node", explode("prefix.column").alias("column"))
    shared_columns = prefixes.groupBy("column").count().filter("count > 1")
    blocking_keys = (
        skew_safe_join(prefixes, shared_columns, ["column"], "inner")
        .groupBy("node")
        .agg(max_by("column", struct("count", "column")).alias("home"))
    )
    keyed_rows = materialize(rows.join(blocking_keys, "node"), "matrix-homes")
    return keyed_rows.withColumn("family", lit(None).cast("long"))


def _assign_blocks(rows: DataFrame, load: Column) -> DataFrame:
    """Assign each row a ``block``, salting hot ``home`` keys into ``ceil(load)`` parts."""
    hot_keys = rows.groupBy("home").agg(ceil(load).alias("parts")).filter("parts > 1")
    return (
        skew_safe_join(rows, hot_keys, ["home"])
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("block", xxhash64("home", "part"))
    )


def _spanning_block_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pair each hot key's blocks in a ring, and add candidate pairs among their first blocks."""
    next_block = xxhash64("home", pmod(col("part") + 1, "parts"))
    ring_pairs = _ordered_pairs(rows.filter("parts > 1"), col("block"), next_block)
    return ring_pairs.union(_candidate_block_pairs(rows.filter("part = 0"), percent))


def _with_clusters(rows: DataFrame, links: DataFrame, load: Column) -> DataFrame:
    """Give each component larger than a block a cluster id (``family``) and a new blocking key."""
    components = connected_components(links.select("node", "parent"))
    rows = rows.join(components, "node", "left").withColumn(
        "root", coalesce("parent", "node")
    )
    large_components = rows.groupBy("root").agg(load.alias("load")).filter("load > 1")
    is_clustered = col("load").isNotNull()
    rekeyed_rows = skew_safe_join(rows, large_components, ["root"]).select(
        *("node", "copies", "size", "entries", "prefix"),
        when(is_clustered, xxhash64("root")).otherwise(col("home")).alias("home"),
        when(is_clustered, col("root")).alias("family"),
    )
    return materialize(rekeyed_rows, "matrix-families")


def _candidate_block_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Return block pairs that may contain a link, without generating intra-cluster pairs."""
    prefix_index = (
        rows.select("family", "block", "size", inline("prefix"))
        .groupBy("column", "family", "block")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    probes = prefix_index.toDF(
        "column", "own_family", "own_block", "own_size", "own_reach"
    )
    unclustered = prefix_index.filter("family IS NULL")
    clustered = prefix_index.filter("family IS NOT NULL")
    unclustered_pairs = probes.join(unclustered, "column").filter(
        "own_family IS NULL AND own_block <= block"
    )
    cross_pairs = probes.join(_cross_cluster_probes(rows, percent), "own_block").join(
        clustered, ["column", "family"]
    )
    pairs = unclustered_pairs.unionByName(cross_pairs).filter(
        "own_size <= reach AND size <= own_reach"
    )
    return _ordered_pairs(pairs, col("own_block"), col("block"))


def _cross_cluster_probes(rows: DataFrame, percent: int) -> DataFrame:
    """Pair each ``own_block`` with other clusters that overlap one of its rows enough for a link.

    For any two clusters, only the one with the smaller id probes the other.
    """
    cluster_columns = rows.filter("family IS NOT NULL").select(
        explode("entries.column"), "family"
    )
    return (
        rows.select("node", "size", "block", "family", inline("entries"))
        .join(cluster_columns.toDF("column", "host").distinct(), "column")
        .filter("family IS NULL OR family < host")
        .groupBy("node", "size", "block", "host")
        .agg(F.sum("weight").alias("overlap"))
        .filter(100 * col("overlap") >= percent * col("size"))
        .select(col("block").alias("own_block"), col("host").alias("family"))
        .distinct()
    )


def _ordered_pairs(rows: DataFrame, *blocks: Column) -> DataFrame:
    return rows.select(
        least(*blocks).alias("low"), greatest(*blocks).alias("high")
    ).distinct()


def _multiply(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Multiply each pair of blocks ``low`` and ``high`` and return the link results."""
    return (
        pairs.withColumn("block", explode(array_distinct(array("low", "high"))))
        .join(rows.select("block", "node", "copies", "size", "entries"), "block")
        .groupBy("low", "high")
        .applyInArrow(lambda blocks: _link_blocks(blocks, percent), LINK_RESULTS_SCHEMA)
    )


def _link_blocks(rows: pa.Table, percent: int) -> pa.Table:
    """Find the links between two blocks, or within a single block."""
    rows = rows.sort_by("block")
    split = ragged.run_offsets(rows["block"].to_numpy())[1]
    right_start = split % len(rows)
    entries = rows["entries"].combine_chunks()
    sizes = rows["size"].to_numpy()
    overlaps = pairwise_overlaps(entries[:split], entries[right_start:])
    unions = np.add.outer(sizes[:split], sizes[right_start:]) - overlaps
    left_idx, right_idx = np.nonzero(100 * overlaps >= percent * unions)
    right_idx += right_start
    accumulator = LinkAccumulator(rows["node"].to_numpy(), rows["copies"].to_numpy())
    accumulator.add(left_idx[left_idx < right_idx], right_idx[left_idx < right_idx])
    return accumulator.findings()


def pairwise_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise weighted overlaps between sparse rows of ``(column, weight)`` entries.

    The product is accumulated over column panels, using BLAS for dense columns and scatter-add
    for sparse ones.
    """
    left_rows, left_columns, weights = _sort_by_column(left)
    right_rows, right_columns, _ = _sort_by_column(right)
    offsets = ragged.run_offsets(left_columns)
    left_starts = offsets[:-1]
    left_counts = np.diff(offsets)
    columns = left_columns[left_starts]
    weights = weights[left_starts]
    right_starts = np.searchsorted(right_columns, columns)
    right_counts = np.searchsorted(right_columns, columns, side="right") - right_starts

    product = np.zeros((len(left), len(right)))
    pair_counts = left_counts * right_counts
    dense = np.flatnonzero(pair_counts > _DENSE_SHARE * product.size)
    for panel in _split_panels(dense, np.full(len(dense), len(left) + len(right))):
        lhs = _dense_panel(left_rows, left_starts[panel], left_counts[panel], len(left))
        rhs = _dense_panel(
            right_rows, right_starts[panel], right_counts[panel], len(right)
        )
        product += (lhs * weights[panel]) @ rhs.T

    sparse = np.flatnonzero(
        (pair_counts > 0) & (pair_counts <= _DENSE_SHARE * product.size)
    )
    for panel in _split_panels(sparse, pair_counts[sparse]):
        column = np.repeat(panel, left_counts[panel])
        repeats = right_counts[column]
        lhs = left_rows[
            ragged.concat_ranges(left_starts[panel], left_counts[panel])
        ].repeat(repeats)
        rhs = right_rows[ragged.concat_ranges(right_starts[column], repeats)]
        np.add.at(product, (lhs, rhs), weights[column].repeat(repeats))
    return product


def _sort_by_column(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns, weights = (field.to_numpy() for field in rows.flatten().flatten())
    order = np.argsort(columns)
    return (
        ragged.parent_indices(rows.offsets.to_numpy())[order],
        columns[order],
        weights[order],
    )


def _split_panels(columns: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    offsets = ragged.run_offsets(np.cumsum(cell_counts) // _CELLS_AT_ONCE)
    return [columns[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _dense_panel(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_rows: int
) -> np.ndarray:
    panel = np.zeros((n_rows, len(starts)))
    panel[
        rows[ragged.concat_ranges(starts, counts)],
        np.arange(len(starts)).repeat(counts),
    ] = 1
    return panel
