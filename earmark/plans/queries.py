"""Query entry points that run the jobs on a data directory.

Each writes its tables under ``output_root`` (by default a new checkpoint subdirectory) and returns the written data
or a summary of it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earmark.defaults import DEFAULT_FILTER, PUBLISHED_DISTRIBUTIONS, RELOAD_DATE
from earmark.marts.builder import MartBuilder
from earmark.operators.changes import SESSION_FEED_SPEC, TITLE_FEED_SPEC, TableRevision
from earmark.operators.frames import union_all
from earmark.plans import session_archive
from earmark.plans.history import build_title_history
from earmark.plans.merge import MergeTable
from earmark.plans.publish import JoinFanOutError, publish_folder
from earmark.plans.refresh import refresh_all, refresh_dates
from earmark.plans.restatement import find_completion_changes
from earmark.plans.run_reports import audit_metrics, combine_reports
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import SessionFilter, with_parsed_dates
from earmark.preparation.usage import Usage
from earmark.quality.profiles import describe_table
from earmark.schema import BUSINESS_DATE, SESSION_DATE, TITLE, USER
from earmark.sources.dated_table import DatePartitionedTable
from earmark.sources.folders import join_path, write_folder
from earmark.sources.inputs import DataFolder
from earmark.sources.mart_store import MartStore, mart_totals
from earmark.sources.scratch import resolve_output_folder, materialize

log = logging.getLogger(__name__)


def publish_marts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish all five marts with default options and return the row count and total hours of each."""
    return mart_totals(publish_folder(spark, data_dir, output_root).marts)


def write_marts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish all five marts and return the columns, types and row counts read back from their files."""
    store = MartStore(spark, resolve_output_folder(spark, output_root, "marts"))
    published = publish_folder(spark, data_dir, store.root).marts
    return union_all(describe_table(store.read(mart), mart) for mart in published)


def publish_marts_filtered(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    session_filter: SessionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Publish all five marts for one date range and geography, and return the content mart."""
    return publish_folder(
        spark, data_dir, output_root, session_filter=session_filter
    ).marts["content_mart"]


def filtered_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    session_filter: SessionFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Publish all five marts for one date range and geography, and return the row count and total hours of each."""
    return mart_totals(
        publish_folder(
            spark, data_dir, output_root, session_filter=session_filter
        ).marts
    )


def publish_marts_audited(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish with diagnostics and return audit metrics. Mart metrics are omitted if join fan-out aborts the run."""
    try:
        result = publish_folder(spark, data_dir, output_root, diagnostics=True)
    except JoinFanOutError as error:
        log.error("%s", error)
        return audit_metrics(error.reports, {})
    return audit_metrics(result.reports, result.marts)


def publish_marts_with_reports(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    columns: Sequence[str] = PUBLISHED_DISTRIBUTIONS,
) -> DataFrame:
    """Publish the marts and return the combined distribution and audience reports for exploratory analysis."""
    return combine_reports(
        publish_folder(
            spark, data_dir, output_root, distributions=columns, analytics=True
        ).reports
    )


def store_sessions_by_date(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    reload_date: date | str = RELOAD_DATE,
) -> DataFrame:
    """Archive the cleaned sessions partitioned by date, reload one date, and return the archive's daily totals."""
    sessions = DataFolder(spark, data_dir).sessions()
    path = join_path(
        resolve_output_folder(spark, output_root, "archive"), "sessions.parquet"
    )
    archive = session_archive.archive_sessions(sessions, path)
    session_archive.reload_dates(archive, sessions, [reload_date])
    return session_archive.daily_totals(archive)


def upsert_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected sessions into the session table, initialized from the export."""
    folder = DataFolder(spark, data_dir)
    table = MergeTable(
        spark,
        join_path(resolve_output_folder(spark, output_root, "tables"), "sessions"),
        SESSION_FEED_SPEC,
    )
    table.start_with(folder.sessions(), shuffle=False)
    table.merge(folder.session_feed())
    return table.read()


def upsert_titles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the catalog table, initialized from the export."""
    folder = DataFolder(spark, data_dir)
    table = MergeTable(
        spark,
        join_path(resolve_output_folder(spark, output_root, "tables"), "titles"),
        TITLE_FEED_SPEC,
    )
    table.start_with(folder.titles(), shuffle=False)
    table.merge(folder.title_feed())
    return table.read()


def catalog_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write every version of each catalog entry with its validity period, overwriting any existing history."""
    folder = DataFolder(spark, data_dir)
    path = join_path(
        resolve_output_folder(spark, output_root, "tables"), "catalog_history.parquet"
    )
    return write_folder(build_title_history(folder.titles(), folder.title_feed()), path)


def refresh_daily_user_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the sessions and daily mart partitioned by date, then rewrite the dates affected by the session feed."""
    folder = DataFolder(spark, data_dir)
    root = resolve_output_folder(spark, output_root, "marts")
    sessions = with_parsed_dates(folder.sessions())
    catalog = Catalog(folder.titles())
    # Sorting sessions by user and date improves compression in both the shuffle and the output files.
    sessions = sessions.sortWithinPartitions(USER, BUSINESS_DATE, TITLE)
    sessions = DatePartitionedTable.store(
        sessions, join_path(root, "sessions_by_date.parquet"), BUSINESS_DATE
    ).read()
    path = join_path(root, "daily_user_mart_by_date.parquet")
    with Usage.of(sessions, catalog).gathered() as usage:
        mart = DatePartitionedTable.store(
            MartBuilder(usage).daily_user_mart(), path, SESSION_DATE
        )
    refresh_dates(
        mart,
        TableRevision.of(SESSION_FEED_SPEC, sessions, folder.session_feed()),
        catalog,
    )
    return mart.read()


def refresh_marts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish all five marts from the exports, refresh them from both change feeds, and return the user mart."""
    folder = DataFolder(spark, data_dir)
    store = MartStore(spark, resolve_output_folder(spark, output_root, "marts"))
    publish_folder(spark, data_dir, store.root)
    session_revision = TableRevision.of(
        SESSION_FEED_SPEC, folder.sessions(), folder.session_feed()
    )
    refresh_all(
        store,
        session_revision,
        TableRevision.of(TITLE_FEED_SPEC, folder.titles(), folder.title_feed()),
    )
    return store.read("user_mart")


def restate_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to users' completed titles that result from applying the title feed."""
    folder = DataFolder(spark, data_dir)
    title_revision = TableRevision.of(
        TITLE_FEED_SPEC, folder.titles(), folder.title_feed()
    )
    return find_completion_changes(
        folder.sessions(),
        Catalog(title_revision.before),
        Catalog(materialize(title_revision.after(), "catalog")),
    )
