import csv
import gzip
import io
import random

import pytest

from cartlens.plans.batch import clean_landing_folder
from cartlens.schemas import RAW_FIELDS, RAW_SCHEMA, UNUSED_RAW_FIELDS
from cartlens.sources import queries
from cartlens.sources.csv_drops import CsvIngestStore, LandingFolder, audit_drops
from cartlens.sources.csv_records import (
    split_files_into_records,
    assemble_records_from_lines,
)
from tests import by_hand
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    make_df,
    raw_record,
    count_rows_written,
    run_sql,
    settings,
    tuples,
    write_tables,
)

# Synthetic files covering edge cases in file names, headers and records.
EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "header only.csv": "email,price",
    "a+b %41.csv": (
        '\r\n"email",price,email,,extra\r\nfirst,"",second,,x\r\n\r\nshort\r\n1,2,3,4,5,6'
    ),
    "inches.csv": 'email,company\n5" nail,"two\n\nlines"\n"a ""b""",c:\\\n \n""\nlast,',
}

parametrize_read_modes = pytest.mark.parametrize(
    "whole_file_bytes", [1 << 30, 0], ids=["whole", "split"]
)


def as_csv(records, columns, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def land(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        compress = gzip.compress if name.endswith(".gz") else bytes
        (folder / name).write_bytes(compress(content.encode()))
    return str(folder)


@pytest.fixture(scope="module")
def files(sample_dir):
    generator = EdgeCaseTableGenerator(seed=2)
    columns = random.Random(2).sample(RAW_FIELDS, 24)
    edge_case_csv = as_csv([generator.raw_fields() for _ in range(300)], columns)
    return {
        **dict(run_sql(sample_dir, "FROM csv_drops")[1]),
        **EDGE_CASE_FILES,
        "awkward.csv": edge_case_csv,
    }


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 30, 20_000, 0], ids=["whole", "mixed", "split"]
)
def test_ingest_matches_reference_parser(spark, tmp_path, files, whole_file_bytes):
    store = CsvIngestStore(spark, f"{tmp_path}/store")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        store.ingest(
            LandingFolder(spark, land(tmp_path / "in", files), whole_file_bytes)
        )
    valid_rows, malformed_rows = by_hand.parse_landed_files(files.items())
    assert_same_rows(tuples(store.records()), valid_rows)
    assert_same_rows(tuples(store.quarantine().drop("record")), malformed_rows)
    assert ("a+b %41.csv", 2, "short") in tuples(store.quarantine())


def test_rerun_loads_only_new_files(spark, tmp_path):
    store = CsvIngestStore(spark, f"{tmp_path}/store")
    for new_files in ({}, {"b.csv": "email\nb\nb,b"}, {}, {"a.csv": "email\na"}):
        store.ingest(LandingFolder(spark, land(tmp_path / "in", new_files)))
    assert sorted(tuples(store.records().select("file_name", "email"))) == [
        ("a.csv", "a"),
        ("b.csv", "b"),
    ]
    assert tuples(store.quarantine()) == [("b.csv", 2, "b,b")]


def test_email_dedup_keeps_first_record_in_file_order(spark, tmp_path):
    later_records = [raw_record(1, user_id="later"), raw_record(2), raw_record(3)]
    earlier_records = [raw_record(1, user_id="earlier"), raw_record(2, price="-1")]
    input_files = {
        "a.csv": as_csv(later_records, RAW_FIELDS),
        "B.csv": as_csv(earlier_records, RAW_FIELDS[::-1]),
        "A.csv": "email,price\nuser3@example.com\n",
    }
    landing = LandingFolder(spark, land(tmp_path / "in", input_files))
    for _ in range(2):
        cleaned_df = clean_landing_folder(landing, f"{tmp_path}/cleaned")
    actual = tuples(cleaned_df.select("file_name", "record_no", "user_id"))
    assert sorted(actual) == [("B.csv", 1, "earlier"), ("a.csv", 3, "u3")]


def test_audit_matches_reference_parser(spark, tmp_path, files):
    expected = []
    for name, content in files.items():
        header, *records = by_hand.parse_csv_records(content) or [[]]
        malformed_count = sum(len(record) != len(header) for record in records)
        missing = set(RAW_FIELDS) - set(header)
        extra = set(header) - {*RAW_FIELDS, ""}
        header_diff = ",".join(sorted(missing)), ",".join(sorted(extra))
        expected.append(
            (
                name,
                len(records),
                malformed_count,
                *header_diff,
                missing <= set(UNUSED_RAW_FIELDS),
            )
        )
    audit_df = queries.csv_drop_audit(
        spark, write_tables(tmp_path, csv_drops=files.items())
    )
    assert_same_rows(tuples(audit_df), expected)
    landing = LandingFolder(spark, land(tmp_path / "in", files))
    assert_same_rows(
        tuples(audit_drops(landing.file_names(), landing.records())), expected
    )


def test_raw_export_reads_whole_and_split_files_consistently(spark, tmp_path):
    records = [raw_record(row_id) for row_id in range(100)]
    records_by_file = {"small.csv": records[:3], "large.csv": records[3:]}
    folder = land(
        tmp_path,
        {
            name: as_csv(rows, RAW_SCHEMA.names)
            for name, rows in records_by_file.items()
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = tuples(
            LandingFolder(spark, folder, whole_file_bytes=5_000).raw_export()
        )
    assert_same_rows(actual, tuples(make_df(spark, records, RAW_SCHEMA)))


def test_split_file_lines_are_not_shuffled(spark, tmp_path):
    records = [raw_record(row_id) for row_id in range(6_000)]
    actual = []
    landing = LandingFolder(
        spark, land(tmp_path, {"a.csv": as_csv(records, RAW_SCHEMA.names)}), 0
    )
    assert (
        count_rows_written(spark, lambda: actual.extend(tuples(landing.raw_export())))
        < 200
    )
    assert_same_rows(actual, tuples(make_df(spark, records, RAW_SCHEMA)))


@pytest.mark.parametrize("file_count", [1, 12])
def test_no_shuffle_when_chunks_exceed_broadcast_threshold(spark, tmp_path, file_count):
    records = [raw_record(row_id) for row_id in range(1_200)]
    actual = []
    records_by_file = {f"{n}.csv": records[n::file_count] for n in range(file_count)}
    folder = land(
        tmp_path,
        {
            name: as_csv(rows, RAW_SCHEMA.names)
            for name, rows in records_by_file.items()
        },
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.files.maxPartitionBytes": "100k",
    }
    with settings(spark, conf_overrides):
        export_df = LandingFolder(spark, folder, 0).raw_export()
        assert count_rows_written(spark, lambda: actual.extend(tuples(export_df))) == 0
    assert_same_rows(actual, tuples(make_df(spark, records, RAW_SCHEMA)))


def test_assembles_records_from_out_of_order_lines(spark):
    content = as_csv(map(raw_record, range(20)), RAW_SCHEMA.names)
    lines = [
        ("a.csv", 0, line_no, line) for line_no, line in enumerate(content.split("\n"))
    ]
    reordered_lines = lines[22:] + lines[:7] + lines[12:22] + lines[7:12]
    lines_df = make_df(
        spark,
        reordered_lines,
        "file_name string, block long, line_no long, line string",
    )
    whole_df = split_files_into_records(
        make_df(spark, [("a.csv", content)], "file_name string, content string")
    )
    split_df = assemble_records_from_lines(lines_df.coalesce(1)).select(
        *whole_df.columns
    )
    assert_same_rows(tuples(split_df), tuples(whole_df))


@pytest.mark.parametrize("lines_per_piece", [1, 3, 1_000])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, lines_per_piece):
    # Randomly generated malformed CSV. The suffix closes any unterminated quote.
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "\r", "a", "é"]
    fuzzed_files = {
        f"{n}.csv": "".join(rng.choices(tokens, k=400)) + '\nx"\n' for n in range(20)
    }
    folder = land(
        tmp_path, {**fuzzed_files, "long.csv": '"a\nb",c\n"' + "line\n\n" * 200 + '",d'}
    )
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_piece),
    }
    with settings(spark, conf_overrides):
        split_df = LandingFolder(spark, folder, 0).records()
    assert_same_rows(tuples(split_df), tuples(LandingFolder(spark, folder).records()))


def test_unterminated_quote_consumes_rest_of_split_file(spark, tmp_path):
    landing = LandingFolder(
        spark, land(tmp_path, {"a.csv": 'email\n"open\n\nrest\r\n'}), 0
    )
    actual = tuples(landing.records().select("record_no", "record"))
    assert sorted(actual) == [(0, "email"), (1, '"open\n\nrest')]


@parametrize_read_modes
def test_handles_bom_gzip_and_ragged_rows(spark, tmp_path, whole_file_bytes):
    bom = "\N{BYTE ORDER MARK}"
    records = [raw_record(row_id) for row_id in range(4)]
    input_files = {
        "marked.csv": bom + as_csv(records[:1], [*RAW_FIELDS, "row_id"]),
        "packed.csv.gz": bom
        + as_csv(records[1:2], RAW_SCHEMA.names, quoting=csv.QUOTE_ALL),
        "uneven.csv": as_csv(records[2:], RAW_SCHEMA.names).rstrip()
        + ",surplus\n4,short\n",
    }
    landing = LandingFolder(spark, land(tmp_path / "in", input_files), whole_file_bytes)
    expected_df = make_df(
        spark, [*records, {"row_id": 4, "user_id": "short"}], RAW_SCHEMA
    )
    assert_same_rows(tuples(landing.raw_export()), tuples(expected_df))

    store = CsvIngestStore(spark, f"{tmp_path}/store")
    store.ingest(landing)
    assert store.quarantine().count() == 2
    for df in (store.records(), clean_landing_folder(landing, f"{tmp_path}/cleaned")):
        assert sorted(tuples(df.select("user_id"))) == [("u0",), ("u1",), ("u2",)]


@parametrize_read_modes
@pytest.mark.parametrize("instead", ["Email,", ""], ids=["changed", "missing"])
def test_raw_export_raises_on_missing_email_column(
    spark, tmp_path, whole_file_bytes, instead
):
    content = as_csv([raw_record(1)], RAW_SCHEMA.names).replace("email,", instead, 1)
    landing = LandingFolder(
        spark, land(tmp_path, {"export.csv": content}), whole_file_bytes
    )
    with pytest.raises(Exception, match="header of export.csv lacks email"):
        landing.raw_export().count()


def test_logs_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    input_files = dict.fromkeys(["_a.csv", ".b.csv", "c.csv", "_SUCCESS"], "email\nx")
    assert LandingFolder(spark, land(tmp_path, input_files)).raw_activity().count() == 1
    assert "['.b.csv', '_a.csv']" in caplog.text
