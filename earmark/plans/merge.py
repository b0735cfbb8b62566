"""Merge change feeds into the stored session and title tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.operators.changes import ChangeFeedSpec, TableRevision
from earmark.schema import IS_REMOVED
from earmark.sources.batch_log import BatchLog
from earmark.sources.folders import join_path
from earmark.sources.versioned_table import VersionedTable


class MergeTable:
    """A table under ``root`` that merges change feeds according to ``spec``.

    Each changed key retains its change timestamp, even after deletion, so feeds may overlap, be replayed or arrive out
    of order. A merge writes about as much data as its feed contains, and a small merge reads only rows near its keys.
    """

    def __init__(self, spark: SparkSession, root: str, spec: ChangeFeedSpec) -> None:
        self._rules = spec
        schema = StructType(
            [field for field in spec.schema if field.name != IS_REMOVED]
        )
        self._rows = VersionedTable(
            spark, join_path(root, "rows"), schema, [spec.key], cluster_by=[spec.key]
        )
        self._rejected = BatchLog(spark, join_path(root, "rejected"), spec.schema)

    def start_with(self, export: DataFrame, shuffle: bool = True) -> None:
        """Initialize the table from an export, unless already initialized; see :meth:`VersionedTable.start_with`."""
        self._rows.start_with(export.select(*self._rules.table_columns), shuffle)

    def merge(self, feed: DataFrame, version: int | None = None) -> TableRevision:
        """Merge ``feed`` as the given version (by default the next) and quarantine changes with a null key."""
        spec = self._rules
        version = version or self._rows.version() + 1
        feed = feed.select(*spec.schema.names)
        change_id_col = spec.order[-1]
        rejects = spec.rejects(feed).dropDuplicates([change_id_col])
        self._rejected.write(
            rejects.join(
                self._rejected.read(before=version), change_id_col, "left_anti"
            ),
            version,
        )
        pruning_filter = self._rows.near(feed.where(F.col(spec.key).isNotNull()))
        # Any change supersedes an exported row, so only rows from earlier feeds need conflict resolution.
        prior_changes = self._rows.entries(version - 1, pruning_filter).where(
            F.col(spec.order[0]).isNotNull()
        )
        conflicts = prior_changes.join(
            feed.select(spec.key).distinct(), spec.key, "left_semi"
        )
        self._rows.write_changes(
            spec.latest(feed.unionByName(conflicts, allowMissingColumns=True)), version
        )
        return self._revision(version, pruning_filter)

    def revision(self, version: int) -> TableRevision:
        """Return the changes made by one merge, for refreshing downstream marts."""
        return self._revision(version, self._rows.near(self._rows.changes(version)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (by default the latest), with the export's columns."""
        return self._rows.read(version).select(*self._rules.table_columns)

    def rejected(self) -> DataFrame:
        """Return the deduplicated changes rejected by all merges so far."""
        return self._rejected.read()

    def _revision(self, version: int, pruning_filter: Column | None) -> TableRevision:
        pruned_snapshot = self._rows.read(version - 1, pruning_filter).select(
            *self._rules.table_columns
        )
        return TableRevision(
            self._rules,
            self.read(version - 1),
            self._rows.changes(version),
            pruned_snapshot,
        )
