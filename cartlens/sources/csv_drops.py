"""Raw CSV ingestion from a landing folder, supporting varying headers and multiline cells."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    substring_index,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.types import LongType

from cartlens.functions.csv_text import get_cell_by_name, split_cells
from cartlens.functions.text import empty_to_null, unescape_uri
from cartlens.schemas import RAW_FIELDS, RAW_SCHEMA, UNUSED_RAW_FIELDS, build_schema
from cartlens.sources import filesystem
from cartlens.sources.csv_records import (
    split_files_into_records,
    assemble_records_from_lines,
)
from cartlens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Sort key for records across all files in a folder.
FILE_ORDER = ("file_name", "record_no")

# File extensions that Spark recognizes as compressed text.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of raw CSV files that are immutable once delivered.

    Every file is UTF-8 text, with or without a byte-order mark, and may be compressed. File size
    affects only the parsing strategy: files up to ``whole_file_bytes`` are parsed by the task that
    reads them, without a shuffle, and larger files are parsed block by block across tasks. Spark
    cannot read files whose names start with ``_`` or ``.``; set ``escaped_names`` if the uploader
    percent-encodes names to avoid these prefixes.
    """

    spark: SparkSession
    path: str
    whole_file_bytes: int = 32 << 20
    escaped_names: bool = False

    def file_names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files."""
        return filesystem.input_files(self._listing()).select(
            self._name_in(col("path"))
        )

    def hidden_files(self) -> list[str]:
        """List the CSV files that Spark skips because their names start with ``_`` or ``.``."""
        names = filesystem.list_names(self.spark, self.path, "{_,.}*{csv,CSV}*")
        return sorted(name for name in names if not name.endswith(".crc"))

    def records(self, skip: DataFrame | None = None) -> DataFrame:
        """Read numbered records from all files except those whose ``file_name`` is in ``skip``."""
        mtime = unix_micros(col("_metadata.file_modification_time"))
        file_name = self._name_in(col("_metadata.file_path"))

        def filter_pending(df: DataFrame) -> DataFrame:
            return df if skip is None else df.join(skip, "file_name", "left_anti")

        if hidden := self.hidden_files():
            log.warning(
                "Skipping %d hidden files in %s: %s",
                len(hidden),
                self.path,
                hidden[:10],
            )
        is_small = self._is_small()
        listing = self._listing().select(
            file_name, is_small.alias("small"), mtime.alias("changed")
        )
        all_small, min_mtime = (
            filter_pending(listing).agg(bool_and("small"), F.min("changed")).first()
        )
        # Metadata filters prune the file listing, so older files are never opened.
        is_recent = mtime >= lit(min_mtime).cast("long")
        small_files = self.spark.read.text(self.path, wholetext=True).filter(
            is_recent & is_small
        )
        records = split_files_into_records(
            filter_pending(small_files.select(file_name, col("value").alias("content")))
        )
        if all_small is False:
            records = records.unionByName(
                assemble_records_from_lines(
                    filter_pending(self._large_file_lines(is_recent))
                )
            )
        return records.withColumn("record_no", col("record_no").cast("long"))

    def raw_activity(self) -> DataFrame:
        """Return well-formed records as raw activity, with ``FILE_ORDER`` in place of a row ID."""
        well_formed = with_fields(self.records(), RAW_FIELDS).filter(
            col("outcome") == "record"
        )
        return well_formed.select(*FILE_ORDER, *RAW_FIELDS)

    def raw_export(self) -> DataFrame:
        """Read the folder as a single export whose records have a ``row_id``.

        The read fails if a header is missing ``row_id`` or a field required for cleaning. Missing
        cells are read as null, and extra cells are ignored.
        """
        required = [name for name in RAW_SCHEMA.names if name not in UNUSED_RAW_FIELDS]
        missing = array_join(array_except(lit(required), "header"), ", ")
        header_error = raise_error(
            format_string("The header of %s lacks %s", "file_name", missing)
        )
        is_data = when(col("record_no") > 0, True).when(missing != "", header_error)
        parsed = with_fields(self.records().filter(is_data), RAW_SCHEMA.names)
        return parsed.select(col("row_id").try_cast("long"), *RAW_FIELDS)

    def _listing(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.path)

    def _is_small(self) -> Column:
        """Check whether a file is small enough to read whole.

        Compressed files never qualify because their uncompressed size is unknown.
        """
        within_limit = col("_metadata.file_size") <= self.whole_file_bytes
        return within_limit & ~col("_metadata.file_name").rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )

    def _large_file_lines(self, file_filter: Column) -> DataFrame:
        lines = self.spark.read.text(self.path, lineSep="\n").filter(
            file_filter & ~self._is_small()
        )
        return lines.select(
            self._name_in(col("_metadata.file_path")),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )

    def _name_in(self, uri: Column) -> Column:
        name = unescape_uri(substring_index(uri, "/", -1))
        return (url_decode(name) if self.escaped_names else name).alias("file_name")


def _classify_record(cells: Column) -> Column:
    return (
        when(col("record_no") == 0, "header")
        .when(size(cells) == size("header"), "record")
        .otherwise("malformed")
    )


def with_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract ``field_names`` using each file's header, and add an ``outcome`` column.

    ``outcome`` is ``header``, ``record``, or ``malformed`` (cell count differs from the header's).
    """
    header, cells = col("header"), col("cells")
    return records.withColumn("cells", split_cells(col("record"))).select(
        *FILE_ORDER,
        "record",
        _classify_record(cells).alias("outcome"),
        *[
            empty_to_null(get_cell_by_name(header, cells, name)).alias(name)
            for name in field_names
        ],
    )


class CsvIngestStore:
    """Storage for a landing folder's valid records, quarantined records and loaded file list.

    All three are partitions of one table and are committed atomically, so an interrupted run
    cannot lose a file's malformed records or load the file twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = build_schema(
            [*FILE_ORDER, *RAW_FIELDS, "record", "outcome"], record_no=LongType()
        )
        self._table = VersionedTable(spark, root, schema, "outcome", regroup=False)

    def ingest(self, landing: LandingFolder) -> None:
        """Incrementally load new files in a single pass over their contents."""
        parsed = with_fields(landing.records(skip=self.loaded_files()), RAW_FIELDS)
        raw_text = when(col("outcome") != "record", col("record"))
        self._table.append(
            self._table.version() + 1, parsed.withColumn("record", raw_text)
        )

    def records(self) -> DataFrame:
        """Return the well-formed records with the raw schema."""
        return self._table.read(["record"]).select(*FILE_ORDER, *RAW_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their original text."""
        return self._table.read(["malformed"]).select(*FILE_ORDER, "record")

    def loaded_files(self) -> DataFrame:
        """Return the name and header text of every loaded file."""
        return self._table.read(["header"]).select(
            "file_name", col("record").alias("header")
        )


def audit_drops(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report total and malformed record counts and header drift from the raw schema, per file.

    ``files`` lists all files, including those with no rows in ``records``. A file is ``loadable``
    if it has every field required for cleaning.
    """
    outcome = _classify_record(split_cells(col("record")))
    record_counts = records.groupBy("file_name", "header").agg(
        count_if(col("record_no") > 0).alias("records"),
        count_if(outcome == "malformed").alias("malformed_records"),
    )
    header = coalesce(col("header"), array().cast("array<string>"))
    missing = array_except(lit(RAW_FIELDS), header)
    extra = array_except(header, lit([*RAW_FIELDS, ""]))
    return (
        files.select("file_name")
        .join(record_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "records",
            "malformed_records",
            array_join(sort_array(missing), ",").alias("missing_columns"),
            array_join(sort_array(extra), ",").alias("extra_columns"),
            (size(array_except(missing, lit(UNUSED_RAW_FIELDS))) == 0).alias(
                "loadable"
            ),
        )
    )
