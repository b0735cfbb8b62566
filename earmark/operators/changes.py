"""Apply a change feed with last-write-wins semantics per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.operators.frames import union_all
from earmark.operators.joins import adaptive_skew_join
from earmark.operators.ranking import top_per_group
from earmark.operators.sieve import split_join_candidates
from earmark.schema import (
    CHANGE_ID,
    CHANGED_AT,
    DELIVERY_ID,
    IS_REMOVED,
    SENT_AT,
    SESSION_FEED,
    SESSION_ID,
    TITLE,
    TITLE_FEED,
)
from earmark.sources.scratch import materialize


@dataclass(frozen=True)
class ChangeFeedSpec:
    """A change feed's ``schema``, its merge ``key`` and its ``order`` columns, where greater values are more recent."""

    schema: StructType
    key: str
    order: tuple[str, ...]

    @property
    def table_columns(self) -> list[str]:
        """The feed columns that belong to the target table."""
        return [
            name for name in self.schema.names if name not in (*self.order, IS_REMOVED)
        ]

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each non-null key. ``is_removed`` is false if the feed has no such column."""
        valid_changes = changes.where(F.col(self.key).isNotNull())
        if IS_REMOVED not in self.schema.names:
            valid_changes = valid_changes.withColumn(IS_REMOVED, F.lit(False))
        return top_per_group(
            valid_changes, [self.key], [F.desc(name) for name in self.order], 1, "_age"
        ).drop("_age")

    def rejects(self, changes: DataFrame) -> DataFrame:
        """Return the changes that cannot be applied because their key is null."""
        return changes.where(F.col(self.key).isNull())


SESSION_FEED_SPEC = ChangeFeedSpec(SESSION_FEED, SESSION_ID, (SENT_AT, DELIVERY_ID))
TITLE_FEED_SPEC = ChangeFeedSpec(TITLE_FEED, TITLE, (CHANGED_AT, CHANGE_ID))


@dataclass(frozen=True)
class TableRevision:
    """A table snapshot (``before``) and the latest change per key (``winners``) to apply to it.

    ``nearby`` is a subset of the table that contains all rows for the changed keys and is cheaper to scan.
    """

    rules: ChangeFeedSpec
    before: DataFrame
    winners: DataFrame
    nearby: DataFrame

    @classmethod
    def of(
        cls, spec: ChangeFeedSpec, snapshot: DataFrame, feed: DataFrame
    ) -> TableRevision:
        """Build the revision that applies ``feed`` to ``snapshot``, whose rows must predate every change in the feed."""
        snapshot = snapshot.select(*spec.table_columns)
        latest_changes = materialize(spec.latest(feed), "winners")
        # Filtering on the range of changed keys lets Parquet skip files that hold older ids.
        min_key, max_key = latest_changes.select(
            F.min(spec.key), F.max(spec.key)
        ).first()
        return cls(
            spec,
            snapshot,
            latest_changes,
            snapshot.where(F.col(spec.key).between(min_key, max_key)),
        )

    def mapped(self, transform: Callable[[DataFrame], DataFrame]) -> TableRevision:
        """Return this revision with a row-wise ``transform`` applied to both old and new rows."""
        return TableRevision(
            self.rules,
            transform(self.before),
            transform(self.winners),
            transform(self.nearby),
        )

    def after(self) -> DataFrame:
        """Return the updated table. Changed keys have at most one row; other keys keep all rows, including duplicates."""
        candidates, unchanged = split_join_candidates(
            self.before, self.winners.select(self.rules.key)
        )
        return union_all(
            [self._by_changed_key(candidates, "left_anti"), unchanged, self.new_rows()]
        )

    def old_rows(self) -> DataFrame:
        """Return the existing rows that are replaced or deleted."""
        candidates, _ = split_join_candidates(
            self.nearby, self.winners.select(self.rules.key)
        )
        return self._by_changed_key(candidates, "left_semi")

    def new_rows(self) -> DataFrame:
        """Return the upserted rows."""
        return self.winners.where(~F.col(IS_REMOVED)).select(*self.rules.table_columns)

    def touched(self) -> DataFrame:
        """Return the replaced or deleted rows together with the upserted rows."""
        return self.old_rows().unionByName(self.new_rows())

    def _by_changed_key(self, rows: DataFrame, how: str) -> DataFrame:
        key = self.rules.key
        return adaptive_skew_join(rows, self.winners.select(key), [key], how).select(
            *self.rules.table_columns
        )
