"""Incrementally refresh stored marts after changes to sessions or titles.

Affected rows are always recomputed from the updated inputs rather than adjusted by a delta. Refreshes are
therefore idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.concurrency import run_concurrently
from earmark.marts.builder import MartBuilder
from earmark.marts.writer import write_marts
from earmark.operators.changes import TableRevision
from earmark.operators.joins import DimensionJoin, adaptive_skew_join
from earmark.operators.sieve import bloom_filter_rows
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import with_parsed_dates
from earmark.preparation.usage import MART_COLUMNS, Usage
from earmark.schema import (
    BUSINESS_DATE,
    CONTENT_TYPE,
    DURATION,
    GENRE_LIST,
    HOURS,
    MART_NAMES,
    MARTS,
    TITLE,
    USER,
)
from earmark.sources.dated_table import (
    DatePartitionedTable,
    distinct_dates,
    is_in_dates,
)
from earmark.sources.mart_store import MartStore
from earmark.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

# Above this fraction of affected users, a full rebuild is cheaper than an incremental refresh.
FULL_REBUILD_THRESHOLD = 0.5


def refresh_dates(
    daily_mart: DatePartitionedTable, sessions: TableRevision, catalog: Catalog
) -> None:
    """Overwrite the daily mart's date partitions where a session was inserted, updated or moved to another date.

    If the existing sessions are partitioned by date, only the affected partitions are read to compute the new rows.
    """
    sessions = sessions.mapped(with_parsed_dates)
    affected_dates = distinct_dates(sessions.touched(), F.col(BUSINESS_DATE))
    log.info("rewriting %d dates of %s", len(affected_dates), daily_mart.path)
    usage = Usage.of(
        sessions.after().where(is_in_dates(F.col(BUSINESS_DATE), affected_dates)),
        catalog,
    )
    with usage.gathered() as bucketed_usage:
        daily_mart.replace_dates(
            MartBuilder(bucketed_usage).daily_user_mart(), affected_dates
        )


def refresh_all(
    store: MartStore,
    sessions: TableRevision,
    titles: TableRevision,
    rebuild_above: float = FULL_REBUILD_THRESHOLD,
) -> None:
    """Apply the session and title revisions to all five marts in ``store``.

    Sessions of affected users and titles are staged in one pass, and only mart files containing those keys are
    rewritten. Falls back to a full rebuild if the fraction of affected users exceeds ``rebuild_above``, or if a
    previous run failed while updating a mart.
    """
    pairs = sessions.touched().select(USER, TITLE)
    if titles.winners.isEmpty():
        usage = Usage.of(sessions.after(), titles.before)
    else:
        usage = Usage.of(sessions.after(), materialize(titles.after(), "catalog"))
        changed_titles = materialize(
            _find_changed_titles(Catalog(titles.before), usage.catalog),
            "revised-titles",
        )
        candidates = bloom_filter_rows(
            usage.sessions.select(USER, TITLE), changed_titles
        ).distinct()
        pairs = pairs.union(
            adaptive_skew_join(candidates, changed_titles, [TITLE], "left_semi").select(
                USER, TITLE
            )
        )

    with staged(pairs.distinct(), "affected") as pairs:
        user_keys = pairs.select(USER).distinct()
        title_keys = pairs.select(TITLE).distinct()
        if (
            not store.is_complete()
            or user_keys.count() > rebuild_above * store.read("user_mart").count()
        ):
            write_marts(usage, store)
            return
        log.info("patching the marts under %s", store.root)
        flagged = _flag_matching_sessions(
            _flag_matching_sessions(
                usage.sessions.select(*MART_COLUMNS), user_keys, "of_user"
            ),
            title_keys,
            "of_title",
        )
        with staged(
            flagged.where(F.col("of_user") | F.col("of_title")), "affected-sessions"
        ) as affected_sessions:
            _refresh_users(
                store,
                usage.with_sessions(affected_sessions.where("of_user")),
                user_keys,
            )
            _refresh_titles(
                store,
                usage.with_sessions(affected_sessions.where("of_title")),
                title_keys,
            )


def _find_changed_titles(before: Catalog, after: Catalog) -> DataFrame:
    """Return titles that differ in any attribute the marts use, including durations imputed from a changed median."""
    old, new = (
        catalog.copies_by(CONTENT_TYPE, DURATION, GENRE_LIST)
        for catalog in (before, after)
    )
    return (
        old.unionByName(new)
        .groupBy(*old.columns)
        .count()
        .where(F.col("count") == 1)
        .select(TITLE)
        .distinct()
    )


def _flag_matching_sessions(
    sessions: DataFrame, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Set ``flag_column`` on sessions that match a row of ``keys``. The struct join key makes the match null-safe."""
    join_key = F.struct(*keys.columns).alias("key")
    facts = sessions.select("*", join_key)
    lookup = keys.select(join_key, F.lit(True).alias(flag_column))
    return DimensionJoin(facts, lookup, "key")(
        facts, lookup, "left", salt_by=[USER, TITLE, HOURS]
    ).drop("key")


def _refresh_users(store: MartStore, usage: Usage, user_keys: DataFrame) -> None:
    """Recompute all rows for the given users in the four marts keyed by user."""
    with MartBuilder(usage).sharing_plays() as builder:
        marts = [mart for mart in MART_NAMES if USER in MARTS[mart].names]
        run_concurrently(
            store.spark,
            lambda mart: store.patch(mart, user_keys, builder.build(mart)),
            marts,
        )


def _refresh_titles(store: MartStore, usage: Usage, title_keys: DataFrame) -> None:
    """Recompute the given titles and rescale every title's popularity using the already refreshed user mart."""
    popularity = F.col("unique_users") / store.read("user_mart").count()
    store.patch(
        "content_mart",
        title_keys,
        MartBuilder(usage).title_measures(),
        popularity=popularity,
    )
