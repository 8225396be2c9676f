"""Read and write tokenised corpora as flat binary files that a trainer can memory-map.

Documents are sorted by id and partitioned into shards. Each shard consists of three headerless
files of little-endian integers:

- ``NAME.tokens``: the token ids of all its documents, as uint16 if they fit and uint32 otherwise
- ``NAME.offsets``: uint64, the start offset of each document, followed by the final end offset
- ``NAME.docs``: int64, the id of each document

The Parquet table ``manifest`` lists each shard with its ``base``, the token count of all preceding
shards. These prefix sums give each document's global offset, so writer tasks need not assign it.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from cartlens.llm import ragged, task_files
from cartlens.llm.tasks import (
    SLICE_ROWS,
    sanitize_text,
    prepare_session,
    slice_by_size,
    estimate_text_bytes,
)
from cartlens.llm.vocabulary import TextEncoder, read_tokenizer_definition

_SHARD_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_unnamed long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenise each row's full ``text``, append ``end_id``, and write shards sorted by ``doc_id``.

    Encoding uses the ``tokenizers`` library without special tokens, truncation or padding. Each
    non-empty shuffle partition becomes one shard. The partition count is raised if shards would
    average more than ``shard_bytes`` of stored text. ``folder`` must not already contain a corpus.

    Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all kept, ordered
    by a hash of their text, and null ids sort first. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2**31 - 1")
    spark = docs.sparkSession
    prepare_session(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_path))
    folder = task_files.require_unpublished(spark, folder)

    texts = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", xxhash64("text")]
    min_partitions = estimate_text_bytes(texts) // shard_bytes + 1
    if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        partitioned = texts.repartitionByRange(min_partitions, *sort_keys)
    else:
        # Omit the partition count so AQE can coalesce small partitions.
        partitioned = texts.repartitionByRange(*sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "text", sanitize_text("text")
    )
    shards = ordered.mapInArrow(
        lambda batches: _write_shard(batches, folder, definition.value, end_id),
        _SHARD_SCHEMA,
    )
    # This unpartitioned window processes only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    task_files.write_manifest(shards.withColumn("base", base_offset), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` packs the token ids, including the end id, into a binary value of little-endian uint32.
    """
    prepare_session(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard)

    shards = task_files.repartition_by_file(task_files.read_manifest(spark, folder))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


@lru_cache(maxsize=2)
def _library_encoder(definition: str) -> tuple[TextEncoder, int]:
    """Return an encoder and its maximum token id, cached per Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        # Passing the texts as one pre-tokenised input encodes them independently in a single call.
        # Batch encoding would be slower and would start a thread on every core.
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(texts))
        return ragged.as_lists(
            np.array(encoding.ids, np.int32), ragged.lengths_to_offsets(counts)
        )

    return TextEncoder(definition, encode), max(tokenizer.get_vocab().values())


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(pc.binary_length(batch["text"]))
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encode, max_token_id = _library_encoder(definition)
    token_bytes = 2 if max(max_token_id, end_id) < 2**16 else 4
    name = task_files.unique_name()
    n_docs = n_null_ids = n_tokens = 0
    with (
        task_files.create(f"{folder}/{name}.tokens") as token_file,
        task_files.create(f"{folder}/{name}.offsets") as offset_file,
        task_files.create(f"{folder}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = ragged.from_lists(encode(chunk["text"].cast(pa.string())))
            token_file.write(
                np.insert(ids, offsets[1:], end_id).astype(f"<u{token_bytes}")
            )
            end_offsets = n_tokens + np.arange(1, len(offsets)) + offsets[1:]
            offset_file.write(end_offsets.astype("<u8"))
            doc_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
            n_null_ids += chunk["doc_id"].null_count
    shard = {
        "shard": TaskContext.get().partitionId(),
        "name": name,
        "token_bytes": token_bytes,
    }
    counts = {"n_docs": n_docs, "n_unnamed": n_null_ids, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist([shard | counts])


def _read_shard(shard: dict) -> Iterable[pa.RecordBatch]:
    with (
        task_files.open_mapped(f"{shard['path']}.tokens") as token_file,
        task_files.open_mapped(f"{shard['path']}.offsets") as offset_file,
        task_files.open_mapped(f"{shard['path']}.docs") as doc_file,
    ):
        for start in range(0, shard["n_docs"], SLICE_ROWS):
            stop = min(start + SLICE_ROWS, shard["n_docs"])
            null_id_mask = np.arange(start, stop) < shard["n_unnamed"]
            doc_ids = pa.array(
                _read_array(doc_file, "<i8", start, stop).copy(), mask=null_id_mask
            )
            offsets = _read_array(offset_file, "<u8", start, stop + 1).astype(np.int64)
            for chunk in slice_by_size(pa.array(np.diff(offsets)), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                ids = _read_array(
                    token_file, f"<u{shard['token_bytes']}", bounds[0], bounds[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ragged.as_binary(ids.astype("<u4"), bounds - bounds[0]),
                    }
                )


def _read_array(file: pa.NativeFile, dtype: str, start: int, stop: int) -> np.ndarray:
    """Read a range of elements, zero-copy if memory-mapped. Raises if the file is too short."""
    item_size = np.dtype(dtype).itemsize
    file.seek(start * item_size)
    return np.frombuffer(
        file.read_buffer((stop - start) * item_size), dtype, stop - start
    )
