"""Tests for WARC processing. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
from datetime import datetime

import pytest

from cartlens.llm import queries
from cartlens.llm.captures import assemble_captures, with_originals
from cartlens.llm.warc import (
    list_matching_archives,
    list_published_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, write_corpus
from tests.support import assert_same_rows, make_df, tuples

RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, id int, part int"
)


def record(record_type, record_id, block=b"", *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *headers,
    ]
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header_text.encode() + block + b"\r\n\r\n"


def names(captures):
    id_columns = [
        f"{field}.record_id" for field in ("response", "requests", "metadata", "others")
    ]
    return tuples(captures.select(*id_columns))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_joins_concurrent_records_in_either_direction(spark):
    rows = [
        *[("q1", "request", ["r1"]), ("r1", "response", []), ("m1", "metadata", ["r1"])]
        * 2,
        ("q2", "request", None),
        ("r2", "revisit", ["q2"]),
        ("m2b", "metadata", ["q2"]),
        ("m2a", "metadata", ["r3", "r2", None]),
        ("r3", "resource", ["r2"]),
        ("c3", None, ["r3"]),
        ("q4", "request", ["lost"]),
        (None, "metadata", ["r3"]),
    ]
    assert_same_rows(
        names(assemble_captures(make_df(spark, rows, RECORD_SCHEMA))),
        [
            ("r1", ["q1"], ["m1"], []),
            ("r2", ["q2"], ["m2a", "m2b"], []),
            ("r3", [], [None], ["c3"]),
            (None, ["q4"], [], []),
        ],
    )


def test_splits_oversized_capture_across_rows_without_data_loss(spark):
    rows = [("r", "response", [])] + [(f"m{n}", "metadata", ["r"]) for n in range(200)]
    captures = assemble_captures(
        make_df(spark, rows, RECORD_SCHEMA), records_per_row=20
    )
    actual = names(captures.orderBy("part"))
    assert [response_id for response_id, *_ in actual] == ["r"] + [None] * 9
    assert sorted(record_id for row in actual for record_id in row[2]) == sorted(
        row[0] for row in rows[1:]
    )


def test_reads_external_and_corrupted_archives(spark, tmp_path):
    content_type_header = "Content-Type: application/http; msgtype=response"
    response = record(
        "response",
        "<r>",
        b"HTTP/1.0 200 OK\n\n\xff\r\n\r\nWARC/1.0\r\n",
        content_type_header,
    )
    fields = b"outlink: a\r\nVia: long\r\n  value\r\noutlink: b\r\n"
    metadata_headers = (
        "Content-Type: application/warc-fields",
        "WARC-Concurrent-To:\r\n\t<r>",
    )
    files = {
        "plain.warc": response + b"garbage",
        "whole.warc.gz": gzip.compress(
            record("metadata", "<m>", fields, *metadata_headers)
        ),
        "cut.warc.gz": gzip.compress(record("warcinfo", "<i>"))
        + gzip.compress(response)[:40],
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    captures = assemble_captures(
        read_records(list_matching_archives(spark, str(tmp_path)))
    ).collect()
    (capture,) = [row for row in captures if row.response]
    assert capture.response.payload == b"\xff\r\n\r\nWARC/1.0\r\n"
    assert capture.metadata[0].fields == {"outlink": "a\nb", "via": "long value"}
    other_types = [other.type for row in captures for other in row.others]
    assert sorted(other_types) == ["damaged", "damaged", "warcinfo"]


def test_edge_cases_round_trip_across_multiple_archives(spark, tmp_path):
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: é", "long enough"),
        (2, None, "long enough"),
        (2, None, "long enough"),
        (None, "", "long enough"),
        (3, "http://b.example", "short"),
        (4, "http://b.example", "short"),
    ]
    pages = make_df(
        spark, rows, "page_id int, url string, html string, payload int, original int"
    )
    write_archives(
        pages.coalesce(1), str(tmp_path), datetime(2025, 1, 2), 6, archive_bytes=1_000
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 3
    records = read_records(list_published_archives(spark, str(tmp_path)))
    result = with_originals(assemble_captures(records)).selectExpr(
        "metadata[0].fields['page-id']",
        "requests[0].target_uri",
        "response.type",
        "string(coalesce(original.response, response).payload)",
    )
    assert_same_rows(
        tuples(result),
        [
            (
                "1",
                "http://a.example/x%20y%0D%0AWARC-Type:%20%C3%A9",
                "revisit",
                "long enough",
            ),
            ("2", "about:blank", "response", "long enough"),
            (None, "about:blank", "revisit", "long enough"),
            ("3", "http://b.example", "response", "short"),
            ("4", "http://b.example", "response", "short"),
        ],
    )
    digest_mismatch = (
        "type = 'response' AND declared_digest <> 'sha1:' || payload_digest"
    )
    assert records.filter(
        f"{digest_mismatch} OR date <> '2025-01-02T00:00:00Z'"
    ).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_archived_captures_match_reference_digests(spark, sample_dir, tmp_path):
    pages = run_corpus_sql(sample_dir, "FROM pages")
    pages += [
        (n, "http://a.example/", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2, 1_000)
    ]
    pages += [(-n, "http://hot.example/", pages[7][2]) for n in range(1, 700)]
    latest_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = latest_id_by_html[html or ""]
        type_and_original_id = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_original_id))
    result = queries.archived_captures(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(tuples(result), expected)
