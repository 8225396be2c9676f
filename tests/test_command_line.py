import pytest

from cartlens import cli
from cartlens.cleaning.losses import source_summary
from cartlens.cleaning.records import clean
from cartlens.plain_sql import build_statement
from cartlens.quality.source import account_consistency
from cartlens.sources.synthetic import generate_activity
from cartlens.sources.workspace import materialize
from tests.support import assert_same_rows, run_sql, settings, tuples


def test_generated_activity_satisfies_invariants_regardless_of_partitioning(spark):
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        generated_df = materialize(generate_activity(spark, 3_000), "generated")
    assert_same_rows(tuples(generated_df), tuples(generate_activity(spark, 3_000)))
    assert generated_df.intersect(generate_activity(spark, 100, seed=1)).isEmpty()

    summary = source_summary(generated_df).first()
    assert (
        summary.accepted_records
        == generated_df.select("user_id").distinct().count()
        == 3_000
    )
    assert (summary.active_users, summary.avg_price) == pytest.approx(
        (2_400, 2_550), rel=0.04
    )
    cleaned_df = materialize(clean(generated_df), "cleaned")
    assert (
        account_consistency(cleaned_df)
        .filter("failing_rows > 0 OR checked_rows = 0")
        .isEmpty()
    )
    assert cleaned_df.filter("price BETWEEN 100 AND 5000").count() > 2_990
    assert cleaned_df.filter(
        "session_duration_minutes NOT BETWEEN 30 AND 240"
    ).isEmpty()


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.named_queries().keys()
    assert descriptions["dim_user"] == "One profile per active user."


@pytest.mark.usefixtures("spark")
def test_generate_run_and_dashboard_end_to_end(tmp_path, capsys):
    cli.main(["generate", f"{tmp_path}/raw", "--rows", "200"])
    cli.main(
        [
            "run",
            f"{tmp_path}/raw",
            f"{tmp_path}/out",
            "--file-order",
            "--database",
            "demo",
        ]
    )
    assert "published_json|200|" in capsys.readouterr().out.replace(" ", "")
    cli.main(
        [
            "dashboard",
            f"{tmp_path}/out/reports",
            "--save",
            f"{tmp_path}/feed",
            "--format",
            "csv",
        ]
    )
    saved_csv = "".join(path.read_text() for path in tmp_path.glob("feed/part-*"))
    assert 'lifecycle_analysis,1,total_accounts,"",200.0' in saved_csv


def test_landing_folder_commands(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "drop.csv").write_text("email\na@example.com\ntoo,many\n")
    cli.main(["audit-drops", f"{tmp_path}/in", "--save", f"{tmp_path}/audit"])
    cli.main(
        [
            "ingest-drops",
            f"{tmp_path}/in",
            f"{tmp_path}/store",
            "--save",
            f"{tmp_path}/bad",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/audit").first()[:3] == ("drop.csv", 2, 1)
    assert tuples(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("drop.csv", 2, "too,many")
    ]


@pytest.mark.parametrize(
    ("arguments", "stated_as"),
    [
        ("query {data} dim_product", "dim_product"),
        ("ingest-feed {data} {store}", None),
        ("load {data} {store} users", "incremental_user_load"),
        ("stream {data} {store} job-title-revenue", "stream_job_title_revenue"),
    ],
)
def test_data_folder_commands(spark, awkward_dir, tmp_path, arguments, stated_as):
    argv = [
        arg.format(data=awkward_dir, store=tmp_path / "store")
        for arg in arguments.split()
    ]
    cli.main([*argv, "--save", f"{tmp_path}/result"])
    actual = tuples(spark.read.parquet(f"{tmp_path}/result"))
    assert actual
    if stated_as:
        assert_same_rows(actual, run_sql(awkward_dir, build_statement(stated_as))[1])
