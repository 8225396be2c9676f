"""Versioned Parquet tables with atomic commits.

Plain Parquet has no atomic update, and a job cannot overwrite its own input. Each version is
therefore written to its own folder and committed by creating a small manifest that lists the
table's current folders. Data files are immutable: readers never see a partial version, and a
failed write leaves the previous version intact.
A single writer is assumed. Nothing is deleted; see ``superseded_folders``.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from cartlens.operators.joins import (
    prefilter_by_keys,
    having_keys_of,
    upsert,
    without_keys_of,
)
from cartlens.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    rebalance_for_write,
)
from cartlens.sources import filesystem
from cartlens.sources.partitioned import read_partitioned
from cartlens.sources.workspace import materialize

NO_VERSION = -1

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(folder: str) -> str:
    """Return the partition value of a path like ``version=3/day=2024-01-31``; empty if absent."""
    return folder.partition("/")[2].partition("=")[2]


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``root``, optionally partitioned by one date or simple string column.

    Writers assign increasing version numbers. Rewriting the latest version is a no-op, which
    makes reruns and replayed batches idempotent. With only a few partitions, ``regroup=False``
    skips the shuffle that rebalances rows by partition. Setting ``as_of`` hides later versions
    from the reader (time travel).
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str | None = None
    regroup: bool = True
    as_of: int | None = None

    def version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION``."""
        visible_versions = [
            v for v in self._versions() if self.as_of is None or v <= self.as_of
        ]
        return max(visible_versions, default=NO_VERSION)

    def awaits(self, version: int) -> bool:
        """Return whether ``version`` still needs to be written.

        Only the latest version can be replayed. An older one raises ``ValueError``: the writer
        has lost its progress, and skipping the version would silently drop its rows.
        """
        latest_version = self.version()
        if version < latest_version:
            raise ValueError(
                f"{self.root} is at version {latest_version} and cannot go back to {version}"
            )
        return version > latest_version

    def folders(self, partitions: Iterable[str | None] | None = None) -> list[str]:
        """List the table's current folders, oldest first, optionally limited to ``partitions``."""
        folders = self._folders_of(self.version())
        if partitions is None:
            return folders
        partition_values = {
            _NULL_PARTITION if value is None else value for value in partitions
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def superseded_folders(self) -> list[str]:
        """List folders used only by older versions, for the storage retention policy to remove."""
        all_folders = {
            folder
            for version in self._versions()
            for folder in self._folders_of(version)
        }
        return sorted(all_folders - set(self.folders()))

    def partitions(self) -> set[str]:
        """Return the non-null partition values that have rows, as strings."""
        return {_parse_partition_value(folder) for folder in self.folders()} - {
            _NULL_PARTITION
        }

    def touched_by(self, df: DataFrame) -> list[str | None]:
        """Collect the partition values in ``df`` as strings. The date range bounds their number."""
        values_df = df.select(col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, only those are listed and read."""
        return self.read_folders(self.folders(partitions)).drop("version")

    def read_written(self, version: int) -> DataFrame:
        """Read the rows written by ``version``."""
        version_folder = f"version={version}"
        folders = [
            name
            for name in self._folders_of(version)
            if name.partition("/")[0] == version_folder
        ]
        return self.read_folders(folders).drop("version")

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, including the ``version`` that wrote each row."""
        schema = StructType([*self.schema, StructField("version", LongType())])
        if not folders:
            return self.spark.range(0).to(schema).limit(0)
        return read_partitioned(self.spark, self.root, schema, folders).select(
            *schema.names
        )

    def append(
        self, version: int, df: DataFrame, superseding: Iterable[str] = ()
    ) -> None:
        """Append ``df`` to the table, replacing any folders listed in ``superseding``."""
        if self.awaits(version):
            replaced_folders = set(superseding)
            retained_folders = [
                folder for folder in self.folders() if folder not in replaced_folders
            ]
            self._commit(version, retained_folders + self._write(version, df))

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        if self.awaits(version):
            new_folders = self._write(version, df)
            partition_values = {
                _parse_partition_value(folder) for folder in new_folders
            }
            retained_folders = [
                folder
                for folder in self.folders()
                if _parse_partition_value(folder) not in partition_values
            ]
            self._commit(version, retained_folders + new_folders)

    def _write(self, version: int, df: DataFrame) -> list[str]:
        """Write the version's folder, first archiving any output left by a failed attempt."""
        folder = f"version={version}"
        path = f"{self.root}/{folder}"
        df = df.select(*self.schema.names).to(self.schema)
        filesystem.archive_existing_path(self.spark, path)
        # Snappy, Spark's default, compresses hashed keys poorly.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        if self.partition_by is None:
            df.write.parquet(path, compression=codec)
            return [folder]
        if self.regroup:
            df = rebalance_for_write(df, self.partition_by)
        df.write.partitionBy(self.partition_by).parquet(path, compression=codec)
        names = sorted(filesystem.list_names(self.spark, path))
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _commit(self, version: int, folders: list[str]) -> None:
        filesystem.create_text(
            self.spark, f"{self.root}/_versions/{version}", "\n".join(folders)
        )

    def _versions(self) -> list[int]:
        names = filesystem.list_names(self.spark, f"{self.root}/_versions")
        return [int(name) for name in names if name.isdigit()]

    def _folders_of(self, version: int) -> list[str]:
        if version == NO_VERSION:
            return []
        return filesystem.read_text(
            self.spark, f"{self.root}/_versions/{version}"
        ).splitlines()


class UpsertTable:
    """A merge-on-read table for upserts on keys that do not align with any partitioning.

    Changed users or emails are scattered across the table, so copy-on-write would rewrite
    everything. An upsert therefore stores only a delta, which supersedes older rows at read time.
    Once ``max_changes`` deltas have accumulated they are compacted into one. The base table is
    rewritten only when the deltas have reached a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 8,
        as_of: int | None = None,
    ) -> None:
        self.storage = VersionedTable(spark, root, schema, as_of=as_of)
        self.keys = list(keys)
        self.max_changes = max_changes

    def version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION``."""
        return self.storage.version()

    def read(self) -> DataFrame:
        """Read the current rows for every key."""
        return self._current_in(self.storage.folders())

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, replacing all existing rows for each key it contains."""
        folders_to_compact = self._due_for_merging()
        if folders_to_compact:
            changes_df = self._changed(self._current_in(folders_to_compact), changes_df)
        self.storage.append(version, changes_df, superseding=folders_to_compact)

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert(base_df, changes_df, self.keys)

    def _due_for_merging(self) -> list[str]:
        folders = self.storage.folders()
        if len(folders) <= self.max_changes:
            return []
        base_df, changes_df = map(self.storage.read_folders, (folders[:1], folders[1:]))
        return (
            folders[1:]
            if 4 * estimated_bytes(changes_df) < estimated_bytes(base_df)
            else folders
        )

    def _current_in(self, folders: list[str]) -> DataFrame:
        df = self.storage.read_folders(folders)
        if len(folders) <= 1:
            return df.drop("version")
        changes_df = self.storage.read_folders(folders[1:])
        changed_keys = [col(key).alias(f"_changed_{key}") for key in self.keys]
        latest_df = changes_df.groupBy(*changed_keys).agg(
            F.max("version").alias("_newest")
        )
        keys_match = [col(key).eqNullSafe(col(f"_changed_{key}")) for key in self.keys]
        is_stale = [*keys_match, col("version") < col("_newest")]
        if fits_broadcast(changes_df):
            return df.join(latest_df, is_stale, "left_anti").drop("version")

        # Without a broadcast, each use would shuffle the whole table, so join only the keys, once.
        versioned_key = [*self.keys, "version"]
        older_keys_df = self.storage.read_folders(folders[:-1]).select(*versioned_key)
        stale_keys_df = prefilter_by_keys(older_keys_df, changes_df, self.keys).join(
            latest_df, is_stale, "left_semi"
        )
        return without_keys_of(
            df, materialize(stale_keys_df, "replaced-keys"), versioned_key
        ).drop("version")


class AggregatingTable(UpsertTable):
    """A keyed table whose changes are combined with a key's rows instead of replacing them.

    ``combine`` reduces any rows to the current ones of their keys, and must give the same when
    applied in steps, as sums and minima do. A writer stores its own combined rows and reads
    nothing. Readers combine just the keys that have changed since the table was last rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, root, schema, keys)
        self._combine = combine

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table. It does not need to be pre-aggregated."""
        schema = self.storage.schema
        super().upsert(
            version, self._combine(changes_df.select(*schema.names)).to(schema)
        )

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = self._combine(
            having_keys_of(base_df, changes_df, self.keys).unionByName(changes_df)
        )
        unchanged_df = without_keys_of(base_df, changes_df, self.keys)
        return unchanged_df.unionByName(combined_df.to(self.storage.schema))

    def _current_in(self, folders: list[str]) -> DataFrame:
        base_df, changes_df = (
            self.storage.read_folders(subset).drop("version")
            for subset in (folders[:1], folders[1:])
        )
        return self._changed(base_df, changes_df) if len(folders) > 1 else base_df


class AppendOnlyTable:
    """An append-only table that deduplicates by key, however late a duplicate arrives.

    Duplicates share a date partition, so only the partitions of incoming rows are scanned for
    them. Unlike watermark-based deduplication state, keys never expire.
    A partition that reaches ``max_parts`` folders is compacted into one on the next append.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str,
        max_parts: int = 32,
    ) -> None:
        storage_schema = StructType([*schema, StructField("added_in", LongType())])
        self.storage = VersionedTable(spark, root, storage_schema, partition_by)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.storage.read().drop(self.storage.partition_by, "added_in")

    def read_before(self, version: int, near: DataFrame) -> DataFrame:
        """Read the rows stored before ``version`` from the partitions present in ``near``."""
        return replace(self.storage, as_of=version - 1).read(
            self.storage.touched_by(near)
        )

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append the rows of ``df`` that have new keys as ``version`` (default: the next version).

        Returns the inserted rows, even when the version is replayed. ``df`` is read twice, and its
        keys must be unique and non-null.
        """
        latest_version = self.storage.version()
        version = latest_version + 1 if version is None else version
        if self.storage.awaits(version):
            if latest_version != NO_VERSION:
                stored_keys_df = self.storage.read(self.storage.touched_by(df)).select(
                    *self.keys
                )
                # This join order broadcasts a small batch and avoids shuffling the stored keys.
                duplicate_keys_df = stored_keys_df.join(
                    df.select(*self.keys), self.keys, "left_semi"
                )
                df = df.join(duplicate_keys_df, self.keys, "left_anti")
            folder_counts = Counter(map(_parse_partition_value, self.storage.folders()))
            folders_to_compact = self.storage.folders(
                value
                for value in folder_counts
                if folder_counts[value] >= self.max_parts
            )
            versioned_df = df.withColumn("added_in", lit(version))
            merged_df = versioned_df.unionByName(
                self.storage.read_folders(folders_to_compact), allowMissingColumns=True
            )
            self.storage.append(version, merged_df, superseding=folders_to_compact)
        written_df = self.storage.read_written(version)
        return written_df.filter(col("added_in") == version).drop("added_in")
