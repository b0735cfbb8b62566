"""Readers for the session and title exports and their change feeds, with schema validation on read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from earmark.schema import (
    BUSINESS_DATE,
    SESSION_FEED,
    SESSIONS,
    TITLE_FEED,
    TITLES,
    require_columns,
)
from earmark.sources.folders import join_path, is_file

# Approximate micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 8 * 2**30


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the session log. The business date may be a string, as exported, or an already parsed date."""
    return require_columns(
        spark.read.parquet(path),
        SESSIONS,
        f"sessions at {path}",
        {BUSINESS_DATE: DateType()},
    )


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read the title catalog."""
    return require_columns(spark.read.parquet(path), TITLES, f"titles at {path}")


def read_session_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed of new, late-arriving and corrected sessions."""
    return require_columns(
        spark.read.parquet(path), SESSION_FEED, f"session feed at {path}"
    )


def read_title_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed of title inserts, updates and deletes."""
    return require_columns(
        spark.read.parquet(path), TITLE_FEED, f"title feed at {path}"
    )


def stream_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed as a stream of the existing and newly arriving Parquet files at ``path``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    if is_file(spark, path):
        # The streaming file source needs a folder or a glob, so wrap a single file's name in braces to make it a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder containing each input dataset as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return join_path(self.root, f"{name}.parquet")

    def sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.path("sessions"))

    def titles(self) -> DataFrame:
        return read_titles(self.spark, self.path("titles"))

    def session_feed(self) -> DataFrame:
        return read_session_feed(self.spark, self.path("session_feed"))

    def title_feed(self) -> DataFrame:
        return read_title_feed(self.spark, self.path("title_feed"))

    def session_stream(self) -> DataFrame:
        return stream_feed(self.spark, self.path("session_feed"), SESSION_FEED)

    def title_stream(self) -> DataFrame:
        return stream_feed(self.spark, self.path("title_feed"), TITLE_FEED)
