"""Report how catalog changes affect previously reported completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import completion_fraction
from earmark.operators.joins import DimensionJoin
from earmark.preparation.catalog import COPIES, Catalog
from earmark.preparation.sessions import drop_invalid
from earmark.schema import DURATION, HOURS, TITLE, USER
from earmark.sources.scratch import materialize


def find_completion_changes(
    sessions: DataFrame, old_catalog: Catalog, new_catalog: Catalog
) -> DataFrame:
    """Return user-title pairs that are ``added``, ``removed``, ``completed`` or ``reopened`` under ``new_catalog``.

    A pair's raw hours do not depend on the catalog. They are aggregated once, and only for titles whose duration or
    row count changed, to avoid building the progress mart twice.
    """
    old_durations, new_durations = (
        catalog.lengths().select(TITLE, F.struct(COPIES, DURATION).alias(version))
        for version, catalog in (("old", old_catalog), ("new", new_catalog))
    )
    changed_titles = old_durations.join(new_durations, TITLE, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    changed_titles = materialize(changed_titles, "revised-titles")
    valid_sessions = drop_invalid(sessions).select(USER, TITLE, HOURS)
    join_changed_titles = DimensionJoin(valid_sessions, changed_titles, TITLE)
    affected_sessions = join_changed_titles(
        valid_sessions, changed_titles, "left_semi", salt_by=[USER, HOURS]
    )
    user_title_hours = affected_sessions.groupBy(USER, TITLE).agg(
        F.sum(HOURS).alias(HOURS)
    )
    old_completion, new_completion = (
        F.when(
            version.isNotNull(),
            completion_fraction(F.col(HOURS) * version[COPIES], version[DURATION]),
        )
        for version in (F.col("old"), F.col("new"))
    )
    change_type = (
        F.when(old_completion.isNull(), "added")
        .when(new_completion.isNull(), "removed")
        .when((old_completion < 1) & (new_completion >= 1), "completed")
        .when((old_completion >= 1) & (new_completion < 1), "reopened")
    )
    return (
        join_changed_titles(user_title_hours, changed_titles, salt_by=[USER])
        .select(
            USER,
            TITLE,
            change_type.alias("change"),
            old_completion.alias("old_finished_percent"),
            new_completion.alias("new_finished_percent"),
        )
        .where(F.col("change").isNotNull())
    )
