"""Helpers for building test data and comparing Spark results with DuckDB or plain Python."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.sources import filesystem
from cartlens.sources.tables import TABLE_SCHEMAS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def raw_record(row_id: int, **changes: str | None) -> dict:
    """Build a valid synthetic raw record with an email unique to ``row_id``."""
    return {
        "row_id": row_id,
        "user_id": f"u{row_id}",
        "first_name": "Ada",
        "last_name": "Example",
        "email": f"user{row_id}@example.com",
        "date_of_birth": "1990-05-17",
        "address": '1 "Old" Road,\nExampleton',
        "state": "North",
        "job_title": "Baker",
        "is_active": "1",
        "login_time": "2024-01-02T03:04:05",
        "logout_time": "2024-01-02T04:04:05.250000",
        "account_created": "2023-06-01T00:00:00",
        "account_updated": "2023-07-01T00:00:00",
        "session_duration_minutes": "60",
        "product_name": "Lamp",
        "price": "100.50",
        "purchase_status": "completed",
        "user_agent": "Mozilla/5.0 (Windows NT 10.0) Chrome/60.0 Safari/537.36",
        **changes,
    }


def activity_row(
    user_id: str | None, login: str | None = "2024-01-02 10:00", **changes
) -> dict:
    """Build a warehouse row for an active user. Dates, timestamps and decimals may be strings."""
    row = {
        "user_id": user_id,
        "is_active": "yes",
        "login_time": login,
        "logout_time": login,
        "session_duration_minutes": "10",
        "product_name": "Lamp",
        "price": "100",
        "purchase_status": "completed",
        **changes,
    }
    for name, value in row.items():
        if value is None:
            continue
        if name.endswith("_time") or name.startswith("account_"):
            row[name] = ts(str(value))
        elif name in ("price", "session_duration_minutes"):
            row[name] = Decimal(value)
        elif name == "load_date":
            row[name] = date.fromisoformat(value)
    return row


def to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that both inputs contain the same rows, including duplicates.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    normalize = list if ordered else lambda rows: sorted(rows, key=_sort_key)
    actual = normalize(actual)
    expected = normalize(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle and output records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store early, so some may be missing.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(status_store.lastStageAttempt, stage_ids)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_args, **_kwargs):
    raise SimulatedFailure("stopped for the test")


def fail_before_write(marker: str) -> Callable:
    """Wrap ``create_text`` to fail before writing to any path that contains ``marker``."""
    create_text = filesystem.create_text
    return lambda spark, path, text: (
        stop() if marker in path else create_text(spark, path, text)
    )
