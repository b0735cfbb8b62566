"""I/O cost tests for the larger jobs, using the largest sample (400,000 sessions)."""

import re

import pytest
from pyspark.sql import functions as F

from earmark.operators.changes import SESSION_FEED_SPEC, TITLE_FEED_SPEC, TableRevision
from earmark.plans.merge import MergeTable
from earmark.plans.publish import publish_folder
from earmark.plans.queries import refresh_daily_user_mart
from earmark.plans.refresh import refresh_all
from earmark.preparation.catalog import Catalog
from earmark.preparation.usage import Usage
from earmark.registry import all_queries
from earmark.sources.inputs import DataFolder
from earmark.sources.mart_store import MartStore
from earmark.streaming.tables import StreamingMart
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import frame, message, session, title, write_folder

SESSION_COUNT = 400_000


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory):
    """Write many identical sessions, so aggregates are tiny and session scans dominate the read metrics."""
    return write_folder(
        tmp_path_factory.mktemp("repetitive"), [session()] * 100_000, [title()]
    )


@pytest.fixture(scope="module")
def correction(spark, large_dir):
    """Return a single-message change feed that updates an existing session to 23.5 hours."""
    old = (
        Usage.read(spark, large_dir)
        .identified()
        .dated()
        .joined_rows()
        .orderBy(F.desc("audition_id"))
        .first()
    )
    new = session(
        old.audition_id,
        old.puid,
        old.main_content_id,
        str(old.msk_business_dt_str),
        23.5,
    )
    return frame(spark, "session_feed", [message(1, 0, new)])


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("content_mart", 1),
        ("content_mart_by_month_geo", 1),
        ("publish_marts_with_reports", 2),
        ("publish_marts_audited", 3),
        ("preview_rows", 4),
    ],
)
def test_jobs_scan_sessions_expected_number_of_times(
    spark, repetitive_dir, name, passes
):
    with metered(spark) as metrics:
        all_queries()[name](spark, repetitive_dir).collect()
    assert round(metrics.rows_read / 100_000) == passes


def test_incremental_refresh_reads_and_writes_fewer_rows_than_rebuild(
    spark, large_dir, correction, tmp_path, configure
):
    # Disable partition coalescing so the number of files per mart does not depend on the machine.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = DataFolder(spark, large_dir)
    store = MartStore(spark, str(tmp_path / "marts"))
    sessions_table = MergeTable(spark, str(tmp_path / "sessions"), SESSION_FEED_SPEC)
    sessions_table.start_with(folder.sessions())
    with metered(spark) as rebuild:
        publish_folder(spark, large_dir, store.root)
    unchanged_titles = TableRevision.of(
        TITLE_FEED_SPEC, folder.titles(), frame(spark, "title_feed", [])
    )
    with metered(spark) as incremental:
        refresh_all(store, sessions_table.merge(correction), unchanged_titles)
    assert (
        incremental.rows_read < rebuild.rows_read
        and incremental.rows_written < rebuild.rows_written
    )


def test_daily_refresh_reads_only_affected_date_partitions(spark, small_dir):
    with metered(spark) as metrics:
        refresh_daily_user_mart(spark, small_dir)
    assert any(
        re.search(r"PartitionFilters: \[.*msk_business_dt_str#\d+ IN", plan)
        for plan in metrics.plans
    )


def test_single_message_batch_reads_small_fraction_of_stored_sessions(
    spark, large_dir, correction, tmp_path
):
    folder = DataFolder(spark, large_dir)
    job = StreamingMart(
        spark, str(tmp_path), Catalog(folder.titles()), "user_content_mart"
    )
    job.start_with(folder.sessions())
    with metered(spark) as metrics:
        job.store(correction, 1)
    assert metrics.rows_read < SESSION_COUNT / 10
    [(hours,)] = rows_of(
        job.read().join(correction, ["puid", "main_content_id"]), "total_hours"
    )
    assert hours >= 23.5
