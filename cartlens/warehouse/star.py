"""Build the session fact table and store the star schema as named tables.

The fact table takes ``user_id`` from the user dimension, which only contains users who were ever
active. Sessions of other users are retained with a null ``user_id``. Reports rely on this.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cartlens.functions.keys import DIGEST_COLUMNS, key_text, row_digest, session_keys
from cartlens.functions.times import day_of
from cartlens.operators.dedup import deduplicate_rows
from cartlens.operators.joins import salt_join_inputs, lookup_join
from cartlens.operators.sizing import fits_broadcast, materialize_for_join
from cartlens.operators.skew import HotKeys
from cartlens.schemas import PLATFORM_COLUMNS
from cartlens.session import run_concurrently
from cartlens.sources import filesystem
from cartlens.sources.formats import store
from cartlens.sources.partitioned import write_clustered
from cartlens.warehouse.dimensions import (
    STAGED_COLUMNS,
    dim_platform,
    dim_product,
    dim_user,
    stage,
)

FACT_COLUMNS = """
    session_id transact_id login_time logout_time session_duration_minutes purchase_status price
    is_active account_created account_updated account_deleted ip_address user_id first_name
    last_name email product_name price_tier device_type os browser
""".split()

FACT_USER_ATTRIBUTES = ("first_name", "last_name", "email")


class WarehouseNotBuiltError(FileNotFoundError):
    """Raised when the warehouse at a path is missing or incomplete."""


def _with_agent_digest(df: DataFrame) -> DataFrame:
    """Replace ``user_agent``, which can be thousands of characters, with a 16-byte join key."""
    return df.withColumns(row_digest(["user_agent"])).drop("user_agent")


def _with_current_platform_labels(
    staging_df: DataFrame, platforms_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each row's user agent and platform labels with that agent's current labels."""
    hashed_df = _with_agent_digest(staging_df.drop(*PLATFORM_COLUMNS))
    labelled_df = lookup_join(
        hashed_df, _with_agent_digest(platforms_df), DIGEST_COLUMNS, hot=hot_keys
    )
    return labelled_df.drop(*DIGEST_COLUMNS)


def session_fact(
    staging_df: DataFrame,
    users_df: DataFrame,
    products_df: DataFrame,
    platforms_df: DataFrame,
) -> DataFrame:
    """Join the staged rows to the three dimensions and deduplicate them.

    If the user dimension is too large to broadcast, rows are partitioned by user, with hot users
    salted by session. This also co-locates duplicates, so deduplication needs no extra shuffle.
    The hashed keys depend only on user, login and product, so they are recomputed afterwards
    rather than shuffled.
    """
    staging_df = staging_df.drop(*session_keys())
    user_key = key_text("user_id")
    hot_agents, hot_users, hot_products = HotKeys.together(
        _with_agent_digest(staging_df).withColumn("user_key", user_key),
        DIGEST_COLUMNS,
        ["user_key"],
        ["product_name"],
    )
    profiles_df = users_df.select(
        user_key.alias("user_key"), "user_id", *FACT_USER_ATTRIBUTES
    )
    salted_df, profiles_df = salt_join_inputs(
        _with_current_platform_labels(staging_df, platforms_df, hot_agents).withColumn(
            "user_key", user_key
        ),
        profiles_df,
        lit(1) if fits_broadcast(profiles_df) else hot_users.lanes(),
        "login_time",
    )
    sessions_df = salted_df.withColumnsRenamed(
        {"user_id": "own_id", "user_key": "own_key", "_lane": "own_lane"}
    )
    join_condition = expr(
        "own_key = user_key AND own_lane = _lane AND own_id IS NOT NULL"
    )
    deduplicated_df = (
        sessions_df.join(profiles_df, join_condition, "left")
        .drop("own_id", "user_key", "_lane")
        .distinct()
    )
    tiers_df = products_df.select("product_name", "price_tier")
    enriched_df = lookup_join(
        deduplicated_df, tiers_df, ["product_name"], hot=hot_products
    )
    return enriched_df.withColumns(session_keys("own_key")).select(*FACT_COLUMNS)


def derive_fact(activity_df: DataFrame) -> DataFrame:
    """Derive the full session fact table directly from the source activity."""
    products_df = materialize_for_join(dim_product(activity_df), "dim-product")
    platforms_df = materialize_for_join(dim_platform(activity_df), "dim-platform")
    return session_fact(
        stage(activity_df), dim_user(activity_df), products_df, platforms_df
    )


def derive_sessions(activity_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given staged ``columns`` of the fact rows, for reporting without a stored warehouse.

    Hashed keys, names and price tier are functionally dependent on user, login and product, so
    deduplication only needs the platform dimension. The platform labels match the fact table,
    but ``user_id`` still comes from the source.
    """
    platforms_df = materialize_for_join(dim_platform(activity_df), "dim-platform")
    labelled_df = _with_current_platform_labels(
        activity_df.select(*STAGED_COLUMNS), platforms_df
    )
    return deduplicate_rows(labelled_df, columns).select(*columns)


def derive_identified_sessions(
    activity_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``derive_sessions`` with the fact table's ``user_id`` (null for never-active users)."""
    sessions_df = derive_sessions(activity_df, ["user_id", *columns])
    users_df = dim_user(activity_df).select("user_id", col("user_id").alias("known_id"))
    joined_df = lookup_join(
        sessions_df, users_df, ["user_id"], hot=HotKeys(activity_df, ["user_id"])
    )
    return joined_df.drop("user_id").withColumnRenamed("known_id", "user_id")


def store_by_login_day(fact_df: DataFrame, path: str) -> DataFrame:
    """Write the fact table partitioned by ``login_day`` and read it back.

    Each file is sorted by user and product.
    """
    dated_df = fact_df.withColumn("login_day", day_of(col("login_time")))
    return write_clustered(dated_df, path, "login_day", ["user_id", "product_name"])


@dataclass(frozen=True)
class StarSchema:
    """The stored tables of a warehouse. Field names match the table names."""

    staging: DataFrame
    dim_user: DataFrame
    dim_product: DataFrame
    dim_platform: DataFrame
    session_fact: DataFrame


def open_star_schema(spark: SparkSession, database: str) -> StarSchema:
    """Load the catalog tables that ``build_star_schema`` saved in ``database``."""
    return StarSchema(
        *[spark.table(f"{database}.{table.name}") for table in fields(StarSchema)]
    )


def read_star_schema(spark: SparkSession, root: str) -> StarSchema:
    """Read the tables that ``build_star_schema`` wrote under ``root``, from any Spark session."""
    paths = [f"{root}/{table.name}" for table in fields(StarSchema)]
    for path in paths:
        if not filesystem.list_names(spark, path, "_SUCCESS"):
            raise WarehouseNotBuiltError(
                f"No warehouse is built at {root}: {path} is not complete"
            )
    return StarSchema(*map(spark.read.parquet, paths))


def build_star_schema(
    activity_df: DataFrame, database: str | None, root: str
) -> StarSchema:
    """Rebuild the warehouse under ``root``, registering its tables in ``database`` if given.

    Each table is fully overwritten, even after an interrupted build. The fact table is built from
    the stored tables, so Spark has accurate sizes when it decides which ones to broadcast.
    """
    spark = activity_df.sparkSession
    if database:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, root]
        )

    def save_table(name: str, df: DataFrame) -> DataFrame:
        if not database:
            return store(df, f"{root}/{name}")
        filesystem.archive_existing_path(spark, f"{root}/{name}")
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", f"{root}/{name}")
        )
        writer.saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    fact_inputs = run_concurrently(
        spark,
        partial(save_table, "staging", stage(activity_df)),
        partial(save_table, "dim_user", dim_user(activity_df)),
        partial(save_table, "dim_product", dim_product(activity_df)),
        partial(save_table, "dim_platform", dim_platform(activity_df)),
    )
    return StarSchema(
        *fact_inputs, save_table("session_fact", session_fact(*fact_inputs))
    )
