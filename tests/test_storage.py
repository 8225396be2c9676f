"""Tests for exports, versioned tables and the shared checkpoint directory."""

import gzip
import json
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlens.sources import filesystem
from cartlens.sources.formats import export_copies, read_export
from cartlens.sources.versioned import UpsertTable, AppendOnlyTable, VersionedTable
from cartlens.sources.workspace import materialize, get_checkpoint_dir
from tests.awkward_tables import TEXTS
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    ts,
    make_df,
    count_rows_written,
    stop,
    tuples,
)

SCHEMA = "key string, value int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_export_preserves_special_characters_and_microseconds(spark, tmp_path):
    texts = [
        *TEXTS,
        "\r",
        "\r\n",
        "\0",
        "a\0b",
        "\N{BYTE ORDER MARK}",
        '\\"',
        '""',
        "x" * 70_000,
        None,
    ]
    timestamps = [
        ts("0001-01-01"),
        ts("2024-03-10 02:30:00.000001"),
        ts("9999-12-31 23:59:59.999999"),
    ]
    rows = [
        (text, timestamp, 0.1 + 0.2, text) for text in texts for timestamp in timestamps
    ] + [(None,) * 4] * 2
    source_df = make_df(spark, rows, "a string, t timestamp_ntz, x double, z string")
    exports = export_copies(source_df, f"{tmp_path}/table")
    assert_same_rows(tuples(exports["parquet"]), rows)
    assert_same_rows(tuples(exports["json"]), rows)
    assert_same_rows(
        tuples(exports["csv"]), [(a or None, t, x, z or None) for a, t, x, z in rows]
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_copies(spark.range(100, numPartitions=4), f"{tmp_path}/table")
    new_df = make_df(spark, [(ts("2024-01-02 03:04:05"),)], "t timestamp_ntz")
    exports = export_copies(new_df, f"{tmp_path}/table")
    assert [df.count() for df in exports.values()] == [1, 1, 1]
    json_text = "".join(path.read_text() for path in tmp_path.glob("table.json/part-*"))
    assert json.loads(json_text) == {"t": "2024-01-02T03:04:05.000000"}


def test_large_csv_and_json_exports_are_gzipped(spark, tmp_path):
    hash_exprs = [
        f"sha2(string(id + {n * 100_000}), 512) AS text_{n}" for n in range(4)
    ]
    source_df = spark.range(40_000).selectExpr("id", *hash_exprs)
    exports = export_copies(source_df, f"{tmp_path}/table")
    for fmt in ("csv", "json"):
        parts = [path.read_bytes() for path in tmp_path.glob(f"table.{fmt}/part-*")]
        assert sum(map(len, parts)) < 0.7 * sum(
            len(gzip.decompress(part)) for part in parts
        )
        assert (
            exports[fmt].count() == 40_000
            and source_df.exceptAll(exports[fmt]).isEmpty()
        )


def test_gzipped_exports_match_uncompressed_exports(spark, tmp_path):
    texts = [*TEXTS, "\r", "\r\n", "a\0b", "\N{BYTE ORDER MARK}", '\\"', None, None]
    source_df = make_df(spark, zip(texts, texts), "a string, z string")
    uncompressed, gzipped = (
        export_copies(source_df, f"{tmp_path}/{compress}", compress=compress)
        for compress in (False, True)
    )
    for fmt in ("csv", "json"):
        assert all(path.endswith(".gz") for path in gzipped[fmt].inputFiles())
        assert_same_rows(tuples(gzipped[fmt]), tuples(uncompressed[fmt]))


def test_export_archives_superseded_files(spark, tmp_path):
    (tmp_path / "table.parquet").mkdir()
    (tmp_path / "table.parquet" / "notes.txt").write_text("someone else's")
    assert export_copies(spark.range(3), f"{tmp_path}/table")["parquet"].count() == 3
    archived_paths = tmp_path.glob("_superseded/*/table.parquet/notes.txt")
    assert [path.read_text() for path in archived_paths] == ["someone else's"]


def test_read_export_raises_on_csv_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_export(
            spark, str(tmp_path), "csv", StructType.fromDDL("a int, b int")
        ).collect()


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day"
    )
    versioned_table.replace(
        0, make_df(spark, [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None)], SCHEMA)
    )
    return versioned_table


def test_replace_overwrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    table.replace(5, make_df(spark, [("d", 4, TUESDAY), ("e", 5, None)], SCHEMA))
    assert_same_rows(
        tuples(table.read()), [("a", 1, MONDAY), ("d", 4, TUESDAY), ("e", 5, None)]
    )
    assert tuples(table.read([None])) == [("e", 5, None)]
    assert "version=0/day=2024-01-01" in table.folders()
    assert "version=0/day=2024-01-02" in table.superseded_folders()
    assert sorted(key for key, _, _ in tuples(snapshot_df)) == ["a", "b", "c"]


def test_replayed_version_is_skipped_and_older_version_is_rejected(spark, table):
    for _ in range(2):
        table.append(1, make_df(spark, [("d", 4, MONDAY)], SCHEMA))
    with pytest.raises(ValueError, match="cannot go back"):
        table.replace(0, make_df(spark, [("x", 0, MONDAY)], SCHEMA))
    assert sorted(tuples(table.read(["2024-01-01"]))) == [
        ("a", 1, MONDAY),
        ("d", 4, MONDAY),
    ]


def test_failure_before_commit_preserves_previous_version(spark, table, monkeypatch):
    rows_before = tuples(table.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(filesystem, "create_text", stop)
        table.replace(1, make_df(spark, [("half", 0, MONDAY)], SCHEMA))
    assert_same_rows(tuples(table.read()), rows_before)
    table.replace(1, make_df(spark, [("whole", 0, TUESDAY)], SCHEMA))
    assert sorted(key for key, _, _ in tuples(table.read())) == ["a", "c", "whole"]


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], max_changes=2
    )
    expected = {}
    for version, keys in enumerate(
        [["a", "b", None], ["a", "a"], [None, "c"], ["b"], ["a"], []]
    ):
        changes = [(key, version, None) for key in keys]
        upsert_table.upsert(version, make_df(spark, changes, SCHEMA))
        expected |= {key: [row for row in changes if row[0] == key] for key in keys}
        assert_same_rows(tuples(upsert_table.read()), sum(expected.values(), []))
        assert len(upsert_table.storage.folders()) <= 3


def test_append_only_table_skips_existing_keys_and_replays_idempotently(
    spark, tmp_path
):
    append_table = AppendOnlyTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], "day"
    )
    append_table.add(make_df(spark, [("a", 1, MONDAY)], SCHEMA), 1)
    batch_df = make_df(spark, [("a", 1, MONDAY), ("b", 2, MONDAY)], SCHEMA)
    assert (
        tuples(append_table.add(batch_df, 2))
        == tuples(append_table.add(batch_df, 2))
        == [("b", 2, MONDAY)]
    )
    assert tuples(append_table.add(batch_df)) == []
    assert sorted(tuples(append_table.read())) == [("a", 1), ("b", 2)]


def test_small_upserts_do_not_rewrite_large_base_table(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], max_changes=2
    )
    upsert_table.upsert(
        0, make_df(spark, [(str(i), 0, None) for i in range(20_000)], SCHEMA)
    )
    for version, key in enumerate("1212", 1):
        upsert_table.upsert(version, make_df(spark, [(key, version, None)], SCHEMA))
    assert upsert_table.storage.folders() == ["version=0", "version=3", "version=4"]
    assert sorted(tuples(upsert_table.read().filter("value > 0"))) == [
        ("1", 3, None),
        ("2", 4, None),
    ]
    assert upsert_table.read().count() == 20_000


def test_upsert_table_read_avoids_full_shuffle_without_broadcast(
    spark, tmp_path, no_broadcast
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"]
    )
    expected, actual = {}, []
    for version, keys in enumerate(
        [[None, *map(str, range(20_000))], [None, *"122x"], "2xx"]
    ):
        changes = [(key, version, None) for key in keys]
        upsert_table.upsert(version, make_df(spark, changes, SCHEMA))
        expected |= {
            key: [(key, version, None)] * count for key, count in Counter(keys).items()
        }
    assert (
        count_rows_written(spark, lambda: actual.extend(tuples(upsert_table.read())))
        < 200
    )
    assert_same_rows(actual, [row for rows in expected.values() for row in rows])


def test_append_only_table_compacts_fragmented_partition(spark, tmp_path):
    append_table = AppendOnlyTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], "day", max_parts=2
    )
    for key in "abcd":
        batch_df = make_df(spark, {("a", 0, MONDAY), (key, 0, MONDAY)}, SCHEMA)
        assert tuples(append_table.add(batch_df)) == [(key, 0, MONDAY)]
        assert len(append_table.storage.folders()) <= 2
    assert sorted(tuples(append_table.read())) == [(key, 0) for key in "abcd"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(3).withColumn("twice", col("id") * 2), "numbers"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert sorted(tuples(materialized_df)) == [(0, 0), (1, 2), (2, 4)]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
