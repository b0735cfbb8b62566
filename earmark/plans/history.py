"""SCD Type 2 history of the catalog, for tracing past metrics to the title versions that were valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import DimensionJoin
from earmark.operators.ranking import successive_values, top_per_group
from earmark.schema import CHANGE_ID, CHANGED_AT, IS_REMOVED, TITLE, TITLES
from earmark.sources.scratch import materialize

_ATTRIBUTE_COLUMNS = [name for name in TITLES.names if name != TITLE]


def build_title_history(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all versions of titles with a non-null key, each valid over ``[valid_from, valid_to)``.

    Exported rows, including duplicates, have a null ``valid_from``, and current versions have a null ``valid_to``.
    Changes with the same title and timestamp are deduplicated to the highest change ID, and a change identical to the
    title's only current version is a no-op. Changes are range-partitioned to avoid skew from frequently updated titles.
    """
    export = export.where(F.col(TITLE).isNotNull()).select(TITLE, *_ATTRIBUTE_COLUMNS)
    valid_changes = feed.where(F.col(TITLE).isNotNull())
    deduplicated = top_per_group(
        valid_changes, [TITLE, CHANGED_AT], [F.desc(CHANGE_ID)], 1, "rank"
    )
    changes = deduplicated.select(
        TITLE,
        CHANGED_AT,
        F.when(~F.col(IS_REMOVED), F.struct(*_ATTRIBUTE_COLUMNS)).alias("entry"),
    )

    # A state holds a title's single entry as of a timestamp. The entry is null if the title has zero or multiple rows.
    export_states = export.groupBy(TITLE).agg(
        F.when(F.count("*") == 1, F.first(F.struct(*_ATTRIBUTE_COLUMNS))).alias("entry")
    )
    initial_states = materialize(
        valid_changes.select(TITLE).distinct().join(export_states, TITLE, "left"),
        "first-states",
    )
    transitions = _pair_adjacent_states(initial_states, changes, latest_first=False)
    is_effective = F.col("following.entry").isNull() | ~F.col(
        "following.entry"
    ).eqNullSafe(F.col("current.entry"))
    effective_changes = materialize(
        transitions.where(is_effective).select(TITLE, "following.*"),
        "effective-changes",
    )

    periods = _pair_adjacent_states(
        initial_states, effective_changes, latest_first=True
    ).where(F.col("following.entry").isNotNull())
    feed_versions = periods.select(
        TITLE,
        F.col("following")[CHANGED_AT].alias("valid_from"),
        F.col("current")[CHANGED_AT].alias("valid_to"),
        "following.entry.*",
    )
    end_times = effective_changes.groupBy(TITLE).agg(
        F.min(CHANGED_AT).alias("valid_to")
    )
    export_versions = DimensionJoin(export, effective_changes, TITLE)(
        export, end_times, "left", salt_by=_ATTRIBUTE_COLUMNS
    )
    return feed_versions.unionByName(export_versions, allowMissingColumns=True)


def _pair_adjacent_states(
    initial_states: DataFrame, changes: DataFrame, *, latest_first: bool
) -> DataFrame:
    """Pair each change (``following``) with the state before it in sort order (``current``).

    Initial states have a null timestamp and sort first in either direction.
    """
    states = initial_states.unionByName(changes, allowMissingColumns=True)
    states = states.select(
        TITLE, CHANGED_AT, F.struct(CHANGED_AT, "entry").alias("state")
    )
    sort_order = (
        F.desc_nulls_first(CHANGED_AT)
        if latest_first
        else F.asc_nulls_first(CHANGED_AT)
    )
    return successive_values(states, TITLE, [sort_order], "state")
