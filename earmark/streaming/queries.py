"""Query entry points that run the streaming jobs on a data folder.

Each query streams all available data from a feed and returns the stored output. Calling it again with the same
``output_root`` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earmark.preparation.catalog import Catalog
from earmark.schema import (
    APP_VERSION,
    DELIVERY_ID,
    SESSION_DATE,
    SESSION_ID,
    TITLE,
    USER,
)
from earmark.sources.folders import join_path
from earmark.sources.inputs import DataFolder
from earmark.sources.scratch import resolve_output_folder
from earmark.streaming.monitors import QualityMonitor, TopTitles
from earmark.streaming.sessions import LatestSessions, SessionIngest
from earmark.streaming.tables import StreamingCatalog, StreamingMart


def stream_ingest_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate incoming messages, accept or quarantine each one, and return the outcomes."""
    folder = DataFolder(spark, data_dir)
    job = SessionIngest(
        spark, _job_root(spark, output_root, "ingest"), Catalog(folder.titles())
    )
    messages = job.catch_up(folder.session_stream())
    return messages.select(
        DELIVERY_ID, "outcome", SESSION_ID, USER, TITLE, SESSION_DATE, APP_VERSION
    )


def stream_latest_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the latest version of every session in the feed."""
    job = LatestSessions(spark, _job_root(spark, output_root, "latest_sessions"))
    return job.catch_up(DataFolder(spark, data_dir).session_stream())


def stream_daily_user_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the daily user mart from the session feed, retracting values superseded by corrections."""
    folder = DataFolder(spark, data_dir)
    job = StreamingMart(
        spark,
        _job_root(spark, output_root, "daily_activity"),
        Catalog(folder.titles()),
        "daily_user_mart",
    )
    return job.catch_up(folder.session_stream())


def stream_user_progress(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Bootstrap the progress mart from the export and update it from the feed, so completions appear as they occur."""
    folder = DataFolder(spark, data_dir)
    job = StreamingMart(
        spark,
        _job_root(spark, output_root, "progress"),
        Catalog(folder.titles()),
        "user_content_mart",
    )
    job.start_with(folder.sessions())
    return job.catch_up(folder.session_stream())


def stream_title_changes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Apply the stream of title changes to the exported catalog."""
    folder = DataFolder(spark, data_dir)
    job = StreamingCatalog(spark, _job_root(spark, output_root, "catalog"))
    job.start_with(folder.titles())
    return job.catch_up(folder.title_stream())


def stream_top_titles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the top ten titles by distinct users in 24-hour windows that slide every six hours."""
    folder = DataFolder(spark, data_dir)
    job = TopTitles(
        spark, _job_root(spark, output_root, "top_titles"), Catalog(folder.titles())
    )
    return job.catch_up(folder.session_stream())


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Track hourly metrics for redeliveries, invalid hours, missing values and late sessions in the feed."""
    job = QualityMonitor(spark, _job_root(spark, output_root, "quality_monitor"))
    return job.catch_up(DataFolder(spark, data_dir).session_stream())


def _job_root(spark: SparkSession, output_root: str | None, job_name: str) -> str:
    return join_path(resolve_output_folder(spark, output_root, "streams"), job_name)
