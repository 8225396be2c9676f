"""Helpers for running Arrow code in Spark tasks on size-bounded batches of text."""

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)

from cartlens.operators.sizing import input_bytes

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 12


def prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and distribute this package to the Python workers.

    Unless already configured, Arrow batches are capped to fit in one slice. Spark's default allows
    batches of tens of megabytes, and the executor and its worker each hold several copies.
    """
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(batch_bytes_key, None) is None:
        spark.conf.set(batch_bytes_key, str(SLICE_BYTES * 7 // 8))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so Python workers can import it without installing it."""
    archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", "cartlens-tasks.zip")
    if archive_path.exists():
        return
    archive_path.parent.mkdir(exist_ok=True)
    package_dir = Path(__file__).parents[1]
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.write(source, source.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(str(archive_path))


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def estimate_text_bytes(df: DataFrame) -> int:
    """Estimate the size of ``text`` for partition sizing. File-backed inputs are not scanned."""
    if df.inputFiles():
        return input_bytes(df)
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. A larger row gets its own slice."""
    prefix_sums = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_column(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, producing one value per text."""
    prepare_session(SparkSession.active())

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[chunk].cast(pa.string()))
        _release_memory()

    return text_udf(sanitize_text(text))


def map_texts(
    df: DataFrame, func: Callable[[pa.Array, pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Map ``func`` over size-bounded batches, passing each batch's ``text`` column and its rows."""
    prepare_session(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(pc.binary_length(batch["text"])):
                yield from func(
                    batch["text"][chunk].cast(pa.string()), batch[chunk]
                ).to_batches()
        _release_memory()

    return df.withColumn("text", sanitize_text("text")).mapInArrow(map_batches, schema)


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain earlier tasks' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
