"""Command-line interface. Run ``python -m cartlens --help`` to list the commands."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlens.cleaning.agent_families import read_rule_base
from cartlens.cleaning.losses import source_summary
from cartlens.plans import steps
from cartlens.plans.batch import read_raw_export, run_batch
from cartlens.reports import archive
from cartlens.session import build_session
from cartlens.sources.api_feed import MessageStore
from cartlens.sources.csv_drops import CsvIngestStore, LandingFolder, audit_drops
from cartlens.sources.formats import FORMATS, write_export
from cartlens.sources.synthetic import generate_activity
from cartlens.sources.tables import read_table, stream_table
from cartlens.streaming import activity, feed, loads
from cartlens.warehouse import incremental
from cartlens.warehouse.maintained import IncrementalWarehouse

_QUERY_PACKAGES = (
    "sources cleaning plans warehouse reports quality analytics learning streaming"
)
_MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its class and source table.
_STREAMS = {
    "clean-activity": (feed.CleanActivity, "api_messages"),
    "first-per-email": (feed.FirstPerEmail, "api_messages"),
    "feed-quality": (feed.FeedQuality, "api_messages"),
    "hourly-engagement": (activity.HourlyEngagement, "user_activity"),
    "user-funnel": (activity.UserFunnel, "user_activity"),
    "user-visits": (activity.UserVisits, "user_activity"),
    "session-upsert": (loads.SessionUpsert, "activity_loads"),
    "job-title-revenue": (loads.JobTitleRevenue, "activity_loads"),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all queries that run on a data directory, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES.split():
        module = importlib.import_module(f"cartlens.{package}.queries")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            is_public = member.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(member).return_annotation is DataFrame:
                queries[name] = member
    return queries


def _generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a synthetic raw export as CSV, and summarise it."""
    activity_df = generate_activity(spark, args.rows, seed=args.seed)
    write_export(activity_df, args.folder, "csv", replace=False)
    return source_summary(read_raw_export(spark, args.folder))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the cleaning, metrics, warehouse, report and publish steps on a raw CSV export."""
    return run_batch(
        spark,
        args.input_folder,
        args.output_root,
        args.run_time,
        database=args.database,
        publish_to=args.publish_to,
        file_order=args.file_order,
        agent_rules=(
            read_rule_base(spark, args.agent_rules) if args.agent_rules else None
        ),
        with_churn_reports=True,
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse at a location from a Parquet table of typed or cleaned activity."""
    return steps.build(spark.read.parquet(args.source), args.warehouse, args.database)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the warehouse if needed, then incrementally apply pending loads to all tables."""
    warehouse = IncrementalWarehouse(spark, args.warehouse)
    warehouse.create(read_table(spark, args.data_dir, "user_activity"))
    warehouse.apply(read_table(spark, args.data_dir, "activity_loads"))
    return steps.warehouse_totals(warehouse.read())


def _test(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the key integrity tests on a stored warehouse."""
    return steps.run_key_tests(spark, args.warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the reports of a stored warehouse with a shared run timestamp."""
    kinds = [args.only] if args.only else steps.REPORT_KINDS
    return steps.report(spark, args.warehouse, args.report_folder, args.run_time, kinds)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return named_queries()[args.name](spark, args.data_dir)


def _audit_drops(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the files in a landing folder against the raw schema, without ingesting them."""
    landing = LandingFolder(spark, args.landing_folder)
    return audit_drops(landing.file_names(), landing.records())


def _ingest_drops(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new files from a landing folder, and show the quarantine table."""
    store = CsvIngestStore(spark, args.store)
    store.ingest(LandingFolder(spark, args.landing_folder))
    return store.quarantine()


def _ingest_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new messages from the JSON feed, and show the quarantine table."""
    store = MessageStore(spark, args.store)
    store.ingest(read_table(spark, args.data_dir, "api_messages"))
    return store.quarantine()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the pending warehouse loads to a stored table."""
    open_store, apply_loads = {
        "upsert": (incremental.SessionStore, incremental.upsert_sessions),
        "new-sessions": (incremental.SessionStore, incremental.load_new_sessions),
        "users": (incremental.user_store, incremental.load_updated_users),
    }[args.kind]
    target = open_store(spark, args.store)
    history_df = read_table(spark, args.data_dir, "user_activity")
    apply_loads(target, history_df, read_table(spark, args.data_dir, "activity_loads"))
    return target.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on all available data, or with --every until it is stopped."""
    job_class, table = _STREAMS[args.job]
    seed_tables = ["user_activity"] if table == "activity_loads" else []
    job = job_class(
        spark, args.store, *[read_table(spark, args.data_dir, t) for t in seed_tables]
    )
    job.start(stream_table(spark, args.data_dir, table), args.every).awaitTermination()
    return job.result()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the dashboard metrics from the latest reports in a folder."""
    latest_reports = archive.read_latest_reports(
        spark, args.report_folder, [*archive.DASHBOARD]
    )
    return archive.dashboard_feed(latest_reports)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlens", description="Shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for path_arg in path_args:
            sub.add_argument(path_arg)
        sub.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        sub.add_argument(
            "--format", choices=FORMATS, default="parquet", help="format for --save"
        )
        sub.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        return sub

    generate = add_command("generate", _generate, "folder")
    generate.add_argument("--rows", type=int, default=8_000)
    generate.add_argument("--seed", type=int, default=42)

    run = add_command("run", _run, "input_folder", "output_root")
    run.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now())
    run.add_argument(
        "--database", default="cartlens", help="where the tables are registered"
    )
    run.add_argument(
        "--publish-to", metavar="PATH", help="default: <output_root>/published"
    )
    run.add_argument(
        "--file-order", action="store_true", help="the files have no row_id column"
    )
    run.add_argument(
        "--agent-rules", metavar="PATH", help="a rule base as Parquet or JSON"
    )

    build = add_command("build", _build, "source", "warehouse")
    build.add_argument("--database", help="also register the tables there")
    add_command("maintain", _maintain, "data_dir", "warehouse")
    add_command("test", _test, "warehouse")
    report = add_command("report", _report, "warehouse", "report_folder")
    report.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    report.add_argument("--only", choices=steps.REPORT_KINDS)

    query = add_command("query", _query, "data_dir")
    query.add_argument("name", choices=named_queries(), metavar="name")
    add_command("audit-drops", _audit_drops, "landing_folder")
    add_command("ingest-drops", _ingest_drops, "landing_folder", "store")
    add_command("ingest-feed", _ingest_feed, "data_dir", "store")
    load = add_command("load", _load, "data_dir", "store")
    load.add_argument("kind", choices=["upsert", "new-sessions", "users"])
    stream = add_command("stream", _stream, "data_dir", "store")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--every", metavar="INTERVAL", help='for example "5 minutes"')
    add_command("dashboard", _dashboard, "report_folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from ``spark-submit``, and ``--conf`` overrides them."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    result_df = args.handler(spark, args)
    if args.save:
        write_export(result_df, args.save, args.format, replace=False)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
