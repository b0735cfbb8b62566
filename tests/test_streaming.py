"""Tests that each stream converges to its SQL result regardless of arrival order, batching and failures."""

import random

import pyarrow.parquet as pq
import pytest

from earmark.preparation.catalog import Catalog
from earmark.sources.inputs import stream_feed
from earmark.sql_text import load_statement
from earmark.streaming.monitors import QualityMonitor, TopTitles
from earmark.streaming.sessions import LatestSessions, SessionIngest
from earmark.streaming.tables import StreamingCatalog, StreamingMart
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import (
    SCHEMAS,
    as_arrow,
    frame,
    message,
    messy_tables,
    session,
    title,
    write_folder,
)


def new_job(name, folder, root):
    spark = folder.spark
    catalog = Catalog(folder.titles())
    job = {
        "stream_ingest_sessions": lambda: SessionIngest(spark, root, catalog),
        "stream_latest_sessions": lambda: LatestSessions(spark, root),
        "stream_daily_user_mart": lambda: StreamingMart(
            spark, root, catalog, "daily_user_mart"
        ),
        "stream_user_progress": lambda: StreamingMart(
            spark, root, catalog, "user_content_mart"
        ),
        "stream_title_changes": lambda: StreamingCatalog(spark, root),
        "stream_top_titles": lambda: TopTitles(spark, root, catalog),
        "stream_quality_monitor": lambda: QualityMonitor(spark, root),
    }[name]()
    if name == "stream_user_progress":
        job.start_with(folder.sessions())
    if name == "stream_title_changes":
        job.start_with(folder.titles())
    return job


class FeedFolder:
    """Streaming source directory that receives a feed one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.table = table

    def deliver(self, rows):
        pq.write_table(
            as_arrow(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self):
        return stream_feed(
            self.spark, str(self.folder), SCHEMAS[self.table], files_per_batch=1
        )


def test_streaming_mart_retracts_completion_after_session_update(spark, tmp_path):
    job = StreamingMart(
        spark,
        str(tmp_path / "job"),
        Catalog(frame(spark, "titles", [title()])),
        "user_content_mart",
    )
    source = FeedFolder(spark, tmp_path / "inbox", "session_feed")
    query = job.start(source.stream(), every="1 second")
    try:
        for minute, (hours, expected) in enumerate(
            [(2.0, [(2.0, 1)]), (0.5, [(0.5, 0)]), (None, [])]
        ):
            source.deliver([message(minute, minute, session(hours=hours))])
            query.processAllAvailable()
            assert rows_of(job.read(), "total_hours", "is_completed") == expected
    finally:
        query.stop()


def test_top_titles_deduplicates_skewed_user_plays_before_shuffle(spark, tmp_path):
    job = TopTitles(
        spark, str(tmp_path / "job"), Catalog(frame(spark, "titles", [title()]))
    )
    source = FeedFolder(spark, tmp_path / "inbox", "session_feed")
    source.deliver(
        [
            message(id, 0, session(id, title="A" if id % 2 else f"unlisted {id}"))
            for id in range(10_000)
        ]
    )
    with metered(spark) as metrics:
        top_titles_df = job.catch_up(source.stream())
    assert rows_of(top_titles_df, "main_content_id", "users") == [("A", 1)] * 4
    assert metrics.rows_shuffled < 100


def test_ingest_quarantines_rejected_messages_and_preserves_spark_conf(spark, tmp_path):
    job = SessionIngest(
        spark,
        str(tmp_path / "job"),
        Catalog(frame(spark, "titles", [title(), title()])),
    )
    source = FeedFolder(spark, tmp_path / "inbox", "session_feed")
    sessions = [
        session(),
        session(title="unlisted"),
        session(title="unlisted", hours=25.0),
    ]
    source.deliver([message(id, 0, row) for id, row in enumerate(sessions)] * 2)
    original_conf = spark.conf.getAll
    job.catch_up(source.stream())
    assert rows_of(job.accepted.read(), "delivery_id", "app_version") == [
        (0, "unknown")
    ]
    assert rows_of(job.quarantine.read(), "delivery_id", "outcome") == [
        (1, "unknown_title"),
        (2, "invalid_hours"),
    ]
    assert spark.conf.getAll == original_conf


def test_streaming_rejects_mart_requiring_full_user_history(spark, tmp_path):
    with pytest.raises(ValueError, match="not user_mart"):
        StreamingMart(
            spark, str(tmp_path), Catalog(frame(spark, "titles", [])), "user_mart"
        )
