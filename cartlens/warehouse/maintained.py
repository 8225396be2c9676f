"""An incrementally maintained star schema that always matches a full rebuild.

Each load upserts its sessions into staging. Dimension rows are then recomputed for the users,
products and user agents in the inserted or replaced rows, and fact rows are rebuilt for the load's
sessions and for those whose dimension values changed. Finding these scans a few staging columns
without shuffling them. Key sets too large to broadcast are matched with a Bloom filter; false
positives are also recomputed, which leaves their values unchanged.

Every table gets one version per load, and a final commit marker publishes them atomically. A
restart retries the incomplete load, skipping tables that already have its version.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from cartlens.functions.keys import session_keys
from cartlens.operators.joins import prefilter_by_keys, having_keys_of, without_keys_of
from cartlens.operators.sizing import materialize_for_join
from cartlens.schemas import (
    ACTIVITY_COLUMNS,
    PLATFORM_COLUMNS,
    WAREHOUSE_TYPES,
    build_schema,
)
from cartlens.session import run_concurrently
from cartlens.sources import filesystem
from cartlens.sources.versioned import NO_VERSION, UpsertTable
from cartlens.sources.workspace import materialize
from cartlens.warehouse import dimensions
from cartlens.warehouse.incremental import pending_loads
from cartlens.warehouse.star import (
    FACT_COLUMNS,
    FACT_USER_ATTRIBUTES,
    StarSchema,
    WarehouseNotBuiltError,
    session_fact,
)


class _DimensionSpec(NamedTuple):
    derive: Callable[[DataFrame], DataFrame]
    key: str
    attributes: Sequence[str]
    shown_in_fact: Sequence[str]


_DIMENSIONS = {
    "dim_user": _DimensionSpec(
        dimensions.dim_user, "user_id", dimensions.USER_ATTRIBUTES, FACT_USER_ATTRIBUTES
    ),
    "dim_product": _DimensionSpec(
        dimensions.dim_product, "product_name", ["price", "price_tier"], ["price_tier"]
    ),
    "dim_platform": _DimensionSpec(
        dimensions.dim_platform, "user_agent", PLATFORM_COLUMNS, PLATFORM_COLUMNS
    ),
}
_STAGED_COLUMNS_WITH_KEYS = [*dimensions.STAGED_COLUMNS, "session_id", "transact_id"]
# Stored columns of each table, key first. Staging also keeps the profile columns needed to
# recompute users. A dimension row that is not ``present`` is a tombstone for a deleted key.
_TABLE_COLUMNS = {
    "staging": ["session_id", "transact_id", *ACTIVITY_COLUMNS],
    **{
        name: [spec.key, *spec.attributes, "present"]
        for name, spec in _DIMENSIONS.items()
    },
    "session_fact": FACT_COLUMNS,
}


class IncrementalWarehouse:
    """Manages the staging, dimension and fact tables under ``root``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def version(self) -> int:
        """Return the last version committed to all tables (0 for history) or ``NO_VERSION``."""
        markers = filesystem.list_names(self.spark, f"{self.root}/_finished")
        return max(
            (int(marker) for marker in markers if marker.isdigit()), default=NO_VERSION
        )

    def read(self) -> StarSchema:
        """Return the tables as of the last committed load."""
        version = self.version()
        if version == NO_VERSION:
            raise WarehouseNotBuiltError(f"No warehouse is built at {self.root}")
        staging_df = (
            self._table("staging", version).read().select(*_STAGED_COLUMNS_WITH_KEYS)
        )
        fact_df = self._table("session_fact", version).read()
        return StarSchema(staging_df, *self._dimensions(version), fact_df)

    def create(self, history_df: DataFrame) -> None:
        """Build the warehouse from ``history_df`` unless it is already built."""
        if self.version() != NO_VERSION:
            return
        self._table("staging").upsert(0, _with_session_keys(history_df))
        staging_df = self._table("staging").read()

        def build_dimension(name: str) -> None:
            dimension_df = (
                _DIMENSIONS[name].derive(staging_df).withColumn("present", lit(True))
            )
            self._table(name).upsert(0, dimension_df)

        run_concurrently(
            self.spark, *[partial(build_dimension, name) for name in _DIMENSIONS]
        )
        self._finish(0, staging_df)

    def apply(self, loads_df: DataFrame) -> None:
        """Apply all pending loads, oldest first."""
        if self.version() == NO_VERSION:
            raise WarehouseNotBuiltError(f"No warehouse is built at {self.root}")
        for version, load_df in pending_loads(
            loads_df, self._table("staging").storage, self.version()
        ):
            self._apply(version, _with_session_keys(load_df))

    def _apply(self, version: int, load_df: DataFrame) -> None:
        keys = [spec.key for spec in _DIMENSIONS.values()]
        session_ids_df = load_df.select("session_id")
        previous_df = (
            self._table("staging", self.version()).read().select("session_id", *keys)
        )
        replaced_df = having_keys_of(previous_df, session_ids_df, ["session_id"])
        affected_keys_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                replaced_df.select(*keys).union(load_df.select(*keys)), "touched-keys"
            ),
            lambda: self._table("staging").upsert(version, load_df),
        )
        staging_df = self._table("staging").read()
        refresh_tasks = [
            partial(self._revise, name, version, staging_df, affected_keys_df)
            for name in _DIMENSIONS
        ]
        affected_sessions_df = reduce(
            DataFrame.union,
            run_concurrently(self.spark, *refresh_tasks),
            session_ids_df,
        )
        affected_sessions_df = materialize(
            affected_sessions_df.distinct(), "affected-sessions"
        )
        self._finish(
            version, prefilter_by_keys(staging_df, affected_sessions_df, ["session_id"])
        )

    def _revise(
        self,
        name: str,
        version: int,
        staging_df: DataFrame,
        affected_keys_df: DataFrame,
    ) -> DataFrame:
        """Upsert a dimension's changed rows and return the IDs of sessions with stale fact rows."""
        derive, key, _, fact_attributes = _DIMENSIONS[name]
        keys_df = materialize_for_join(
            affected_keys_df.select(key).dropna().distinct(), "revised-keys"
        )
        rebuilt_df = materialize_for_join(
            derive(prefilter_by_keys(staging_df, keys_df, [key])), "revised-rows"
        )
        rebuilt_df = rebuilt_df.withColumn("present", lit(True))
        previous_df = prefilter_by_keys(
            self._table(name, self.version()).read(), keys_df, [key]
        )
        deleted_df = without_keys_of(
            previous_df.filter("present").select(key), rebuilt_df, [key]
        )
        table = self._table(name)
        table.upsert(
            version,
            rebuilt_df.subtract(previous_df).unionByName(
                deleted_df, allowMissingColumns=True
            ),
        )

        diff_columns = [key, "present", *fact_attributes]
        written_df = table.storage.read_written(version).select(diff_columns)
        changed_df = materialize(
            written_df.subtract(previous_df.select(diff_columns)).select(key),
            "changed-keys",
        )
        return having_keys_of(
            staging_df.select("session_id", key), changed_df, [key]
        ).select("session_id")

    def _finish(self, version: int, staging_df: DataFrame) -> None:
        """Upsert the fact rows for the sessions in ``staging_df`` and commit the version."""
        fact_df = session_fact(
            staging_df.select(*_STAGED_COLUMNS_WITH_KEYS), *self._dimensions(version)
        )
        self._table("session_fact").upsert(version, fact_df)
        filesystem.create_text(self.spark, f"{self.root}/_finished/{version}", "")

    def _dimensions(self, version: int) -> list[DataFrame]:
        dimension_dfs = (self._table(name, version).read() for name in _DIMENSIONS)
        return [df.filter("present").drop("present") for df in dimension_dfs]

    def _table(self, name: str, as_of: int | None = None) -> UpsertTable:
        schema = build_schema(
            _TABLE_COLUMNS[name], present=BooleanType(), **WAREHOUSE_TYPES
        )
        return UpsertTable(
            self.spark, f"{self.root}/{name}", schema, schema.names[:1], as_of=as_of
        )


def _with_session_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(session_keys()).select(*_TABLE_COLUMNS["staging"])
