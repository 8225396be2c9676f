"""Write pages to WARC archives (ISO 28500) and read archives into a DataFrame of records."""

import base64
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    max_by,
    md5,
    nullif,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.llm import task_files
from cartlens.llm.joins import skew_safe_join
from cartlens.llm.tasks import SLICE_BYTES, prepare_session

WARC_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_TARGET = re.compile(r"(?:[^:]*+://)?([^/?#]*+)([^#]*+)")
_HEADER_FIELD = re.compile(r"^([^:\s]++):[ \t]*+(.*+(?:\n[ \t].*+)*+)", re.MULTILINE)
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 26
_PAGE_BATCH_SIZE = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` row as request, response and metadata records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID (then
    URL) gets the response record, and the others get revisit records without a payload. The
    metadata record holds the page ID. Each record is a separate gzip member, and a task rolls over
    to a new archive after ``archive_bytes``. ``captured_at`` must be in UTC. Use
    ``list_published_archives`` to list the output.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A null ID
    is omitted from the metadata and sorts lowest. Invalid URL characters are percent-encoded.
    Duplicate rows produce duplicate records with the same record IDs. Other columns are ignored.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = task_files.require_unpublished(spark, folder)
    df = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    df = df.withColumn("content", sha2("payload", 256)).withColumn(
        "capture", _capture_id()
    )
    originals = (
        df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            max_by("capture", struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    captures = skew_safe_join(df, originals, ["content"]).select(
        "page_id",
        "url",
        "payload",
        "capture",
        coalesce("original", "capture").alias("original"),
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = captures.mapInArrow(
        lambda batches: _write_partition(batches, folder, date, archive_bytes),
        "name string, bytes long",
    )
    task_files.write_manifest(archives, folder)


def list_published_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_archives`` published to ``folder``."""
    return task_files.read_manifest(spark, folder).select("path")


def list_matching_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in a directory or glob. Use this for external archives."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path")


def read_records(archives: DataFrame) -> DataFrame:
    """Read the plain or gzip archives at ``path`` into one ``WARC_RECORD_SCHEMA`` row per record.

    Each archive is streamed by a single task. For HTTP messages, ``payload`` is the raw body after
    ``http_head``. Its length and unprefixed base32 SHA-1 are computed from the bytes read.
    ``fields`` holds a parsed WARC fields block, keyed by lowercase name. A truncated or corrupt
    archive yields the records before the error, then a ``damaged`` row with details in ``problem``.
    """
    prepare_session(archives.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        buffer, buffer_bytes = [], 0
        for record in itertools.chain.from_iterable(map(_iter_archive_records, paths)):
            buffer.append(record)
            buffer_bytes += record.get("payload_bytes", 0) + 1000
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(WARC_RECORD_SCHEMA))
                )
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(WARC_RECORD_SCHEMA))
        )

    partitioned_df = task_files.repartition_by_file(archives.select("path"))
    return partitioned_df.mapInArrow(
        read_partition, from_arrow_schema(WARC_RECORD_SCHEMA)
    )


def _capture_id() -> Column:
    """Build a version 8 UUID without its last digit, deterministic across task retries."""
    digest = md5(concat_ws(" ", "content", F.hex("url"), "page_id"))
    groups = [
        digest.substr(start, length)
        for start, length in ((1, 8), (9, 4), (13, 3), (16, 3))
    ]
    return format_string("%s-%s-8%s-8%s-%s", *groups, digest.substr(19, 11))


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    captures = (
        _serialize_capture(date, **page)
        for batch in batches
        for start in range(0, len(batch), _PAGE_BATCH_SIZE)
        for page in batch[start : start + _PAGE_BATCH_SIZE].to_pylist()
    )
    for first_capture in captures:
        name = f"{task_files.unique_name()}.warc.gz"
        bytes_written = 0
        with task_files.create(f"{folder}/{name}") as archive:
            for capture in itertools.chain([first_capture], captures):
                bytes_written += archive.write(capture)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "bytes": [bytes_written]})


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    capture: str,
    original: str,
) -> bytes:
    uri = quote(url, _URL_PUNCTUATION)

    def build_record(
        index: int, warc_type: str, content_type: str, block: bytes, extra_headers: str
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:uuid:{capture}{index}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\n{extra_headers}"
            f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return zlib.compress(
            b"".join([header.encode(), block, b"\r\n\r\n"]), level=1, wbits=31
        )

    host, target = _HOST_AND_TARGET.match(uri).groups()
    request = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(payload)
    payload_headers = f"WARC-Payload-Digest: sha1:{_sha1(payload)}\r\n"
    if capture == original:
        warc_type, response = "response", response + payload
    else:
        warc_type = "revisit"
        payload_headers += f"WARC-Profile: {_REVISIT_PROFILE}\r\n"
        payload_headers += f"WARC-Refers-To: <urn:uuid:{original}1>\r\n"
    fields = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    concurrent_header = f"WARC-Concurrent-To: <urn:uuid:{capture}1>\r\n"
    return (
        build_record(
            0, "request", "application/http;msgtype=request", request, concurrent_header
        )
        + build_record(
            1, warc_type, "application/http;msgtype=response", response, payload_headers
        )
        + build_record(
            2, "metadata", "application/warc-fields", fields, concurrent_header
        )
    )


def _iter_archive_records(path: str) -> Iterator[dict]:
    with task_files.open_mapped(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2)[:2] == b"\x1f\x8b":
            stream = gzip.GzipFile(fileobj=stream)
        try:
            while headers := _read_headers(stream):
                yield _read_record(stream, headers)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"type": "damaged", "problem": f"{path}: {error}"}


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read the next record's header fields, or return an empty list at the end of the archive."""
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return []
    if not version.startswith(b"WARC/"):
        raise ValueError("no record starts where one should")
    lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
        lines.append(line)
    if not (line and lines):
        raise EOFError("a record's header is cut off")
    return _fields(b"".join(lines))


def _fields(block: bytes) -> list[tuple[str, str]]:
    matches = _HEADER_FIELD.findall(block.decode(errors="replace"))
    return [(name.lower(), " ".join(value.split())) for name, value in matches]


def _read_record(stream: BinaryIO, headers: list[tuple[str, str]]) -> dict:
    header_map = dict(headers)
    length = header_map.get("content-length", "")
    if not length.isdigit() or int(length) >= 2**31:
        raise ValueError(f"a record gives its length as {length!r}")
    payload = stream.read(int(length))
    if len(payload) < int(length):
        raise EOFError("a record's content is cut off")

    content_type = header_map.get("content-type", "").lower()
    http_head = None
    if content_type.startswith("application/http"):
        head, *body_parts = _HEADER_END.split(payload, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body_parts)
    has_fields = content_type.startswith("application/warc-fields")
    return {
        "record_id": header_map.get("warc-record-id"),
        "type": header_map.get("warc-type", "").lower(),
        "target_uri": header_map.get("warc-target-uri", "").strip("<>") or None,
        "date": header_map.get("warc-date"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "declared_digest": header_map.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": _parse_fields(payload) if has_fields else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _sha1(payload),
    }


def _parse_fields(block: bytes) -> list[tuple[str, str]]:
    """Parse WARC fields, joining the values of repeated fields (e.g. outlinks) with newlines."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in _fields(block):
        values_by_name.setdefault(name, []).append(value)
    return [(name, "\n".join(values)) for name, values in values_by_name.items()]
