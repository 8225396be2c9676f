"""Compute document shingle sets and count the shingles shared with other documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from cartlens.llm import ragged
from cartlens.llm.joins import KeyFilter
from cartlens.llm.tasks import map_texts, estimate_text_bytes
from cartlens.llm.words import ngram_hashes, split_words

# Each hash bucket is counted in memory, so it is sized to hold the shingles from about this many
# bytes of stored text (one to two million shingles).
_BUCKET_BYTES = 4 << 20
_MIN_BUCKETS = 128
_ROW_BITS = 16


def shingle_sets(texts: pa.Array, width: int) -> pa.Table:
    """Return each text's sorted, distinct ``shingles`` (64-bit hashes), ``size`` and ``digest``."""
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets = ngram_hashes(words.hashes(), words.offsets, width)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    hashes = hashes[is_first[:-1]].view(np.int64)
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_first), offsets)
    digests = map(xxhash.xxh3_128_digest, ragged.as_binary(hashes, offsets).to_pylist())
    return pa.table(
        {
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "shingles": ragged.as_lists(hashes, offsets),
        }
    )


def shingle_profile(docs: DataFrame, width: int) -> DataFrame:
    """Return ``rows`` and the ``size`` and ``digest`` of the largest shingle set per ``doc_id``.

    ``shared`` is an upper bound on how many of these shingles occur in any other document. It is
    computed from truncated hashes, so collisions can only increase it.
    """
    n_buckets = max(_MIN_BUCKETS, estimate_text_bytes(docs) // _BUCKET_BYTES)
    summary_schema = "doc_id long, size long, digest binary, shared long"
    bucketed = map_texts(
        docs,
        lambda texts, batch: _partition_shingles(
            shingle_sets(texts, width), batch["doc_id"], n_buckets
        ),
        f"bucket long, marks binary, owners binary, {summary_schema}",
    )
    return (
        bucketed.groupBy("bucket")
        .applyInArrow(_count_shared, summary_schema)
        .groupBy("doc_id")
        .agg(
            count("size").alias("rows"),
            F.max(struct("size", "digest")).alias("largest"),
            F.sum("shared").alias("shared"),
        )
        .select("doc_id", "rows", "largest.*", "shared")
    )


def with_shingles(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Add ``size`` and ``shingles`` to ``nodes``, whose ``node`` column is a document ID.

    Texts are not shuffled: a key filter selects the required documents before shingling.
    """
    key_filter = KeyFilter(nodes.select(xxhash64("node")))

    def shingle_batch(texts: pa.Array, batch: pa.RecordBatch) -> pa.Table:
        match_idx = key_filter.passing(batch["key"].to_numpy())
        sets = shingle_sets(texts.take(match_idx), width)
        return sets.append_column("node", batch["doc_id"].take(match_idx))

    shingled = map_texts(
        docs.withColumn("key", xxhash64("doc_id")),
        shingle_batch,
        "size long, digest binary, shingles array<long>, node long",
    )
    return shingled.dropDuplicates(["node", "digest"]).join(nodes, ["node", "digest"])


def _partition_shingles(sets: pa.Table, doc_ids: pa.Array, n_buckets: int) -> pa.Table:
    """Hash-partition shingles into one packed row per bucket, plus one summary row per document.

    Two occurrences are enough to identify a shared shingle, so each slice emits at most two,
    however frequent it is. Any further occurrences are counted directly in the summary rows.
    """
    hashes, offsets = ragged.from_lists(sets["shingles"])
    entries = np.sort(hashes >> _ROW_BITS << _ROW_BITS | ragged.parent_indices(offsets))
    fingerprints = entries >> _ROW_BITS
    excess_idx = 2 + np.flatnonzero(fingerprints[2:] == fingerprints[:-2])
    known_shared = np.bincount(
        entries[excess_idx] % (1 << _ROW_BITS), minlength=len(sets)
    )
    entries = np.delete(entries, excess_idx)

    fingerprints, bucket = np.divmod(entries >> _ROW_BITS, n_buckets)
    row_idx = entries % (1 << _ROW_BITS)
    order = np.argsort(bucket << _ROW_BITS | row_idx)
    bucket_offsets = ragged.run_offsets(bucket[order])
    ids = doc_ids.to_numpy()
    packed = {
        "bucket": bucket[order[bucket_offsets[:-1]]],
        "marks": ragged.as_binary(fingerprints[order].astype(np.int32), bucket_offsets),
        "owners": ragged.as_binary(ids[row_idx[order]], bucket_offsets),
    }
    summaries = {
        "bucket": np.arange(len(ids)) % n_buckets,
        "doc_id": ids,
        "size": sets["size"],
        "digest": sets["digest"],
        "shared": known_shared,
    }
    return pa.concat_tables(
        [pa.table(packed), pa.table(summaries)], promote_options="default"
    )


def _count_shared(bucket: pa.Table) -> pa.Table:
    """Count each document's shared shingles in the bucket, passing summary rows through."""
    fingerprints = ragged.from_binary(bucket["marks"].drop_null(), np.int32)[0]
    shingle_doc_ids = ragged.from_binary(bucket["owners"].drop_null(), np.int64)[0]
    entries = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    dup_idx = np.flatnonzero(entries[1:] >> 32 == entries[:-1] >> 32)
    is_shared = np.zeros(len(fingerprints), bool)
    is_shared[np.concatenate([entries[dup_idx], entries[dup_idx + 1]]) % (1 << 32)] = (
        True
    )
    doc_ids, shared_counts = np.unique(shingle_doc_ids[is_shared], return_counts=True)
    summaries = bucket.select(["doc_id", "size", "digest", "shared"]).drop_null()
    counts = pa.table({"doc_id": doc_ids, "shared": shared_counts})
    return pa.concat_tables([summaries, counts], promote_options="default")
