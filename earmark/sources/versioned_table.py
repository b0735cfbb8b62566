"""A versioned merge-on-read table that supports upserts and deletes by key.

Parquet files are immutable, and a few thousand changed keys touch nearly every file of a large table. Each change
set is therefore written to its own versioned folder, and reads resolve every key to the latest folder that
contains it::

    root/snapshot-0    full snapshot at version 0
    root/changes-1     upserted rows, and tombstones for deleted keys
    root/changes-2
    root/snapshot-2    compacted snapshot, written once enough changes have accumulated

Only completed folders are visible and writing a version is idempotent, so a job that fails at any point can safely
be rerun. Cleanup of folders older than the latest snapshot is left to the storage lifecycle policy.

A *clustered* table sorts each folder by a hash bucket of some key columns. Key lookups push down a bucket filter,
so Parquet's statistics and dictionaries can be used to skip the pages and row groups of all other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.operators.joins import null_safe_join_condition
from earmark.operators.sieve import split_join_candidates
from earmark.schema import IS_REMOVED, concat_schemas
from earmark.sources.folders import (
    join_path,
    list_completed_folder_numbers,
    size_in_bytes,
    write_folder,
)

_SNAPSHOT, _CHANGES = "snapshot-", "changes-"
_VERSION = "table_version"

# Compact once the changes reach this fraction of the last snapshot's size, subject to these version count bounds.
_SNAPSHOT_THRESHOLD = 0.25
_FEWEST_VERSIONS, _MOST_VERSIONS = 4, 500

_BUCKET, _BUCKETS = "table_bucket", 2**16
# Above this many buckets, predicate pushdown would skip almost no row groups.
_MAX_PUSHDOWN_BUCKETS = _BUCKETS // 16
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``root`` with the given ``schema``. Concurrent writers are not supported.

    ``cluster_by`` is a subset of ``keys``. Leave it empty for a table that is only read with full scans.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    cluster_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the version of the latest completed change set, or 0 if there is none."""
        return max(
            list_completed_folder_numbers(self.spark, self.root, _CHANGES), default=0
        )

    def exists(self) -> bool:
        """Return whether the initial snapshot has been written."""
        return bool(list_completed_folder_numbers(self.spark, self.root, _SNAPSHOT))

    def start_with(self, df: DataFrame, shuffle: bool = True) -> None:
        """Write the initial snapshot unless it exists. Duplicate keys are allowed; missing columns are set to null.

        Without ``shuffle``, each file is clustered independently, so until the next snapshot a single-bucket lookup
        reads a page from every file.
        """
        if not self.exists():
            self._write(df.withColumn(IS_REMOVED, F.lit(False)), _SNAPSHOT, 0, shuffle)

    def write_changes(self, changes: DataFrame, version: int) -> None:
        """Upsert the rows of ``changes`` by key, deleting the keys whose ``is_removed`` is true."""
        if IS_REMOVED not in changes.columns:
            changes = changes.withColumn(IS_REMOVED, F.lit(False))
        self._write(changes, _CHANGES, version)
        if self._snapshot_is_due(version):
            self._write(self.entries(version), _SNAPSHOT, version, shuffle=True)

    def near(self, lookup_keys: DataFrame) -> Column | None:
        """Return a bucket filter covering ``lookup_keys`` (and possibly other keys), or ``None`` for a full scan."""
        if not self.cluster_by:
            return None
        buckets = [
            str(bucket)
            for (bucket,) in lookup_keys.select(self._bucket())
            .distinct()
            .take(_MAX_PUSHDOWN_BUCKETS + 1)
        ]
        return (
            F.expr(f"{_BUCKET} IN ({', '.join(buckets) or -1})")
            if len(buckets) <= _MAX_PUSHDOWN_BUCKETS
            else None
        )

    def read(
        self, version: int | None = None, bucket_filter: Column | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), with an optional ``bucket_filter`` from :meth:`near`."""
        return (
            self.entries(version, bucket_filter)
            .where(~F.col(IS_REMOVED))
            .drop(IS_REMOVED)
        )

    def entries(
        self, version: int | None = None, bucket_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows as of ``version``, including tombstones, which are flagged by ``is_removed``."""
        snapshot, changes = self._folders(version)
        df = self._scan(snapshot + changes, bucket_filter)
        if len(snapshot + changes) > 1:
            latest_versions = (
                self._scan(changes, bucket_filter)
                .groupBy(*self.keys)
                .agg(F.max(_VERSION).alias("newest_version"))
            )
            is_superseded = null_safe_join_condition("stored", "newest", self.keys) & (
                F.col(_VERSION) < F.col("newest_version")
            )
            candidates, unchanged = split_join_candidates(
                self._scan(snapshot, bucket_filter),
                self._scan(changes, bucket_filter).select(*self.keys),
            )
            candidates = candidates.union(self._scan(changes[:-1], bucket_filter))
            current = candidates.alias("stored").join(
                latest_versions.alias("newest"), is_superseded, "left_anti"
            )
            df = current.union(unchanged).union(self._scan(changes[-1:], bucket_filter))
        return df.select(*self.schema.names, IS_REMOVED)

    def changes(self, version: int) -> DataFrame:
        """Return the change set written at ``version``."""
        return self._scan([self._folder(_CHANGES, version)]).drop(_VERSION)

    def _folders(self, version: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the change sets after it, as of ``version``."""
        snapshot_versions, change_versions = (
            [
                number
                for number in list_completed_folder_numbers(
                    self.spark, self.root, prefix
                )
                if version is None or number <= version
            ]
            for prefix in (_SNAPSHOT, _CHANGES)
        )
        base_version = max(snapshot_versions, default=0)
        return (
            [self._folder(_SNAPSHOT, number) for number in snapshot_versions[-1:]],
            [
                self._folder(_CHANGES, number)
                for number in change_versions
                if number > base_version
            ],
        )

    def _snapshot_is_due(self, version: int) -> bool:
        snapshot, changes = self._folders(version)
        if len(changes) < _FEWEST_VERSIONS:
            return False
        return len(changes) >= _MOST_VERSIONS or self._size(
            changes
        ) >= _SNAPSHOT_THRESHOLD * self._size(snapshot)

    def _size(self, folders: Sequence[str]) -> int:
        return sum(size_in_bytes(self.spark, folder) for folder in folders)

    def _folder(self, prefix: str, version: int) -> str:
        return join_path(self.root, f"{prefix}{version}")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.cluster_by), F.lit(_BUCKETS))

    def _scan(
        self, folders: Sequence[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        metadata_schema = (
            StructType()
            .add(IS_REMOVED, "boolean")
            .add(_VERSION, "long")
            .add(_BUCKET, "integer")
        )
        df = self.spark.read.schema(
            concat_schemas(self.schema, metadata_schema)
        ).parquet(*folders)
        return (df if bucket_filter is None else df.where(bucket_filter)).drop(_BUCKET)

    def _write(
        self, df: DataFrame, prefix: str, version: int, shuffle: bool = False
    ) -> None:
        input_columns = set(df.columns)
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in input_columns
        }
        output = df.withColumns(
            {**missing_columns, _VERSION: F.lit(version).cast("long")}
        )
        output = output.select(*self.schema.names, IS_REMOVED, _VERSION)
        if self.cluster_by:
            output = output.withColumn(_BUCKET, self._bucket())
            if shuffle:
                # The row hash spreads a bucket with a hot key across several files.
                output = output.repartitionByRange(_BUCKET, F.hash(*self.schema.names))
            output = output.sortWithinPartitions(_BUCKET)
        page_options = _SMALL_PAGE_OPTIONS if self.cluster_by else {}
        write_folder(
            output, self._folder(prefix, version), compression="zstd", **page_options
        )
