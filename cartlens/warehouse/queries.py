"""Named warehouse queries over a data directory. Queries that write tables use a new shared scratch path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cartlens.functions.measures import revenue, sum_or_zero
from cartlens.sources.tables import read_table
from cartlens.sources.workspace import new_scratch_path
from cartlens.warehouse import dimensions, incremental, star
from cartlens.warehouse.maintained import IncrementalWarehouse


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_activity")


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_loads")


def stage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source activity with hashed session and transaction keys."""
    return dimensions.stage(_read_history(spark, data_dir))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per active user."""
    return dimensions.dim_user(_read_history(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price and the price tier of each product."""
    return dimensions.dim_product(_read_history(spark, data_dir))


def dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest platform labels for each user agent."""
    return dimensions.dim_platform(_read_history(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's state, company, job and active flag across history and loads."""
    activity_df = _read_history(spark, data_dir).unionByName(
        _read_loads(spark, data_dir).drop("load_date")
    )
    return dimensions.user_profile_history(activity_df)


def fresh_star_schema(spark: SparkSession, data_dir: str) -> star.StarSchema:
    """Build the star schema in a new database named after its scratch directory."""
    root = new_scratch_path(spark, "warehouse")
    database = root.rpartition("/")[2].replace("-", "_")
    return star.build_star_schema(_read_history(spark, data_dir), database, root)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return its stored session fact table."""
    return fresh_star_schema(spark, data_dir).session_fact


def maintain_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply each load incrementally and return the session fact table."""
    warehouse = IncrementalWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(_read_history(spark, data_dir))
    warehouse.apply(_read_loads(spark, data_dir))
    return warehouse.read().session_fact


def partitioned_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session fact table partitioned by login day, then aggregate each written partition."""
    fact_df = star.derive_fact(_read_history(spark, data_dir))
    stored_df = star.store_by_login_day(fact_df, new_scratch_path(spark, "fact-by-day"))
    return stored_df.groupBy("login_day").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("unique_users"),
        F.min("login_time").alias("first_login"),
        F.max("login_time").alias("last_login"),
        sum_or_zero(revenue()).cast("double").alias("revenue"),
    )


def activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the history onto the schema of the narrow fact table that loads are merged into."""
    return incremental.activity_fact(_read_history(spark, data_dir))


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every load into the narrow fact table by session and return the result."""
    store = incremental.SessionDeltaStore(spark, new_scratch_path(spark, "sessions"))
    incremental.upsert_sessions(
        store, _read_history(spark, data_dir), _read_loads(spark, data_dir)
    )
    return store.read()


def partitioned_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every load into a narrow fact table partitioned by day, then aggregate each partition."""
    store = incremental.SessionStore(spark, new_scratch_path(spark, "sessions"), "day")
    incremental.upsert_sessions(
        store, _read_history(spark, data_dir), _read_loads(spark, data_dir)
    )
    stored_df = store.table.read()
    return stored_df.groupBy("login_day").agg(
        count("*").alias("row_count"),
        count_distinct("session_id").alias("sessions"),
        count("load_date").alias("loaded_rows"),
        F.max("load_date").alias("last_load_date"),
        sum_or_zero(revenue()).cast("double").alias("revenue"),
    )


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrow fact table after appending each load's sessions past the login-time watermark."""
    store = incremental.SessionStore(
        spark, new_scratch_path(spark, "sessions"), "month"
    )
    incremental.load_new_sessions(
        store, _read_history(spark, data_dir), _read_loads(spark, data_dir)
    )
    return store.read()


def incremental_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after merging each load's rows past the update-time watermark."""
    store = incremental.user_store(spark, new_scratch_path(spark, "users"))
    incremental.load_updated_users(
        store, _read_history(spark, data_dir), _read_loads(spark, data_dir)
    )
    return store.read()


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the incremental fact load skips in each load."""
    return incremental.late_load_audit(
        _read_history(spark, data_dir), _read_loads(spark, data_dir)
    )
