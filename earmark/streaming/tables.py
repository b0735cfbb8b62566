"""Incremental maintenance of the catalog and marts, with support for out-of-order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.marts.builder import MartBuilder
from earmark.operators.changes import SESSION_FEED_SPEC, TITLE_FEED_SPEC
from earmark.operators.frames import union_all
from earmark.operators.joins import null_safe_semi_join
from earmark.operators.ranking import top_per_group
from earmark.operators.sieve import split_join_candidates
from earmark.plans.merge import MergeTable
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import clean
from earmark.preparation.usage import MART_COLUMNS, Usage
from earmark.schema import (
    BUSINESS_DATE,
    IS_REMOVED,
    MARTS,
    SESSION_DATE,
    SESSION_ID,
    SESSIONS,
    TITLE,
    USER,
)
from earmark.sources.folders import join_path
from earmark.sources.scratch import staged
from earmark.sources.versioned_table import VersionedTable
from earmark.streaming.job import StreamJob

# Marts in which each session contributes to one row, with each mart key column mapped to its source session column.
_GROUP_COLUMNS = {
    "user_content_mart": {USER: USER, TITLE: TITLE},
    "daily_user_mart": {USER: USER, SESSION_DATE: BUSINESS_DATE},
}

_NON_DATE_FIELDS = [
    SESSIONS[name] for name in (SESSION_ID, *MART_COLUMNS) if name != BUSINESS_DATE
]
_GROUPED_SESSIONS_SCHEMA = StructType(_NON_DATE_FIELDS).add(BUSINESS_DATE, "date")


class StreamingCatalog(StreamJob):
    """Merges title changes into a stored catalog. A change that arrives after a newer one is ignored."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._titles = MergeTable(spark, join_path(root, "titles"), TITLE_FEED_SPEC)

    def start_with(self, titles: DataFrame) -> None:
        """Write the initial catalog snapshot unless it already exists."""
        self._titles.start_with(titles)

    def store(self, batch: DataFrame, version: int) -> None:
        with staged(batch, "changes", self.spark) as changes:
            self._titles.merge(changes, version)

    def read(self) -> DataFrame:
        return self._titles.read()


class StreamingMart(StreamJob):
    """Incrementally maintains the user-content mart or the daily mart from the latest version of every session.

    Sessions are stored twice: clustered by ID, to look up the row a message replaces, and clustered by the mart's
    grouping keys. Groups that lost or gained a session are recomputed from the second table, since max dates and
    distinct counts cannot be retracted by subtraction. A small batch thus reads only the affected buckets of both
    tables. Only the affected groups are written, and groups with no remaining sessions are deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog: Catalog, mart_name: str
    ) -> None:
        if mart_name not in _GROUP_COLUMNS:
            raise ValueError(
                f"a stream can maintain {' or '.join(_GROUP_COLUMNS)}, not {mart_name}"
            )
        super().__init__(spark, root)
        self._name = mart_name
        self._groups = _GROUP_COLUMNS[mart_name]
        self._sessions = MergeTable(
            spark, join_path(root, "sessions"), SESSION_FEED_SPEC
        )
        group_keys = list(self._groups.values())
        self._grouped = VersionedTable(
            spark,
            join_path(root, "grouped"),
            _GROUPED_SESSIONS_SCHEMA,
            [*group_keys, SESSION_ID],
            group_keys,
        )
        self._mart = VersionedTable(
            spark, join_path(root, mart_name), MARTS[mart_name], list(self._groups)
        )
        self._usage = Usage.of(self._sessions.read(), catalog)

    def start_with(self, sessions: DataFrame) -> None:
        """Write the initial snapshots of the exported sessions and their mart unless they already exist."""
        self._sessions.start_with(sessions, shuffle=False)
        self._grouped.start_with(clean(sessions), shuffle=False)
        self._mart.start_with(self._mart_of(clean(sessions)))

    def store(self, batch: DataFrame, version: int) -> None:
        with staged(batch, "messages", self.spark) as messages:
            merge_result = self._sessions.merge(messages, version)
        _replace_rows(
            self._grouped,
            clean(merge_result.old_rows()),
            clean(merge_result.new_rows()),
            version,
        )
        affected_groups = (
            self._grouped.changes(version).select(*self._groups.values()).distinct()
        )
        bucket_sessions = self._grouped.read(
            version, self._grouped.near(affected_groups)
        )
        candidates, _ = split_join_candidates(bucket_sessions, affected_groups)
        with staged(
            null_safe_semi_join(candidates, affected_groups), "sessions"
        ) as sessions:
            _replace_rows(
                self._mart,
                affected_groups.toDF(*self._groups),
                self._mart_of(sessions),
                version,
            )

    def read(self) -> DataFrame:
        return self._mart.read()

    def _mart_of(self, cleaned_sessions: DataFrame) -> DataFrame:
        return MartBuilder(self._usage.with_sessions(cleaned_sessions)).build(
            self._name
        )


def _replace_rows(
    table: VersionedTable, old_rows: DataFrame, new_rows: DataFrame, version: int
) -> None:
    """Upsert ``new_rows`` and delete the keys that appear only in ``old_rows``."""
    tombstones = old_rows.select(*table.keys, F.lit(True).alias(IS_REMOVED))
    candidates = union_all(
        [new_rows.withColumn(IS_REMOVED, F.lit(False)), tombstones], fill_missing=True
    )
    table.write_changes(
        top_per_group(candidates, table.keys, [IS_REMOVED], 1, "rank"), version
    )
