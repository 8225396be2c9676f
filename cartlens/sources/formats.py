"""Lossless CSV, JSON and Parquet exports.

An export is a folder of part files. JSON is written as one record per line. Spark's defaults
would trim whitespace, escape with backslashes, rewrite line endings and truncate timestamps to
milliseconds; the options here disable all of that. The one exception is that CSV cannot
distinguish an empty string from null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.operators.sizing import input_bytes
from cartlens.session import run_concurrently
from cartlens.sources.filesystem import archive_existing_path

FORMATS = ("csv", "json", "parquet")

# Text exports stay uncompressed up to this Parquet size. The text itself is several times larger.
MAX_UNCOMPRESSED_BYTES = 16 << 20

_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {"header": True, "escape": '"'}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_ISO_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_ISO_TIMESTAMP_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
    },
    "json": _ISO_TIMESTAMP_OPTIONS,
    "parquet": {},
}


def write_export(
    rows: DataFrame, path: str, file_format: str, replace: bool = True, **options: str
) -> None:
    """Write ``rows`` to ``path``. Archive any existing export, or fail if ``replace`` is false."""
    writer = rows.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **options
    )
    if replace:
        archive_existing_path(rows.sparkSession, path)
    writer.save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export with an explicit schema. A CSV header that does not match it is an error."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_export(rows, path, "parquet")
    return read_export(rows.sparkSession, path, "parquet", rows.schema)


def export_copies(
    rows: DataFrame,
    base_path: str,
    text_formats: Sequence[str] = ("csv", "json"),
    compress: bool | None = None,
) -> dict[str, DataFrame]:
    """Export ``rows`` to ``<base_path>.parquet`` and the text formats; return each copy by format.

    Text copies are written from the Parquet copy, so ``rows`` is computed once and all match.
    They are gzipped if the Parquet copy exceeds ``MAX_UNCOMPRESSED_BYTES``; set ``compress`` to
    override this.
    """
    spark = rows.sparkSession
    parquet_df = store(rows, f"{base_path}.parquet")
    if compress is None:
        compress = input_bytes(parquet_df) > MAX_UNCOMPRESSED_BYTES
    options = _GZIP_OPTIONS if compress else {}

    def export_as(file_format: str) -> DataFrame:
        path = f"{base_path}.{file_format}"
        write_export(parquet_df, path, file_format, **options)
        return read_export(spark, path, file_format, parquet_df.schema)

    text_dfs = run_concurrently(
        spark, *[partial(export_as, fmt) for fmt in text_formats]
    )
    return {**dict(zip(text_formats, text_dfs)), "parquet": parquet_df}
