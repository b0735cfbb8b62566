"""Standalone queries over a data folder for each read, filter, clean and join step."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.defaults import DEFAULT_FILTER
from earmark.functions import dates
from earmark.functions.genres import split_genres
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import (
    SessionFilter,
    clean,
    drop_invalid,
    fill_versions,
)
from earmark.preparation.usage import Usage
from earmark.schema import (
    BUSINESS_DATE,
    GENRE,
    GENRE_LIST,
    HOURS,
    SESSION_DATE,
    SESSION_ID,
    TITLE,
    USER,
)
from earmark.sources.inputs import DataFolder


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw session export and validate its schema."""
    return DataFolder(spark, data_dir).sessions()


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog export and validate its schema."""
    return DataFolder(spark, data_dir).titles()


def parse_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's raw date string, parsed date and weekday."""
    parsed_date = dates.parse_date(BUSINESS_DATE)
    return scan_sessions(spark, data_dir).select(
        SESSION_ID,
        BUSINESS_DATE,
        parsed_date.alias(SESSION_DATE),
        dates.weekday_label(parsed_date).alias("day_of_week"),
    )


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business date with its weekday and session count."""
    by_date = scan_sessions(spark, data_dir).groupBy(
        dates.parse_date(BUSINESS_DATE).alias(SESSION_DATE)
    )
    daily_counts = by_date.agg(F.count("*").alias("sessions"))
    return daily_counts.select(
        SESSION_DATE, dates.weekday_label(SESSION_DATE).alias("day_of_week"), "sessions"
    )


def filter_sessions(
    spark: SparkSession, data_dir: str, session_filter: SessionFilter = DEFAULT_FILTER
) -> DataFrame:
    """Filter sessions by date range and geography. Dates are parsed, but no other cleaning is applied."""
    return session_filter.apply(scan_sessions(spark, data_dir))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str | None = DEFAULT_FILTER.start_date,
    end_date: date | str | None = DEFAULT_FILTER.end_date,
) -> DataFrame:
    """Filter sessions to an inclusive date range, across all geographies."""
    return filter_sessions(spark, data_dir, SessionFilter(start_date, end_date))


def filter_geo(
    spark: SparkSession, data_dir: str, geo_id: str | None = DEFAULT_FILTER.geo_id
) -> DataFrame:
    """Filter sessions to one geography, across all dates."""
    return filter_sessions(spark, data_dir, SessionFilter(geo_id=geo_id))


def drop_invalid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sessions with invalid hours, without any other cleaning."""
    return drop_invalid(scan_sessions(spark, data_dir))


def fill_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions with null app versions replaced by ``unknown``."""
    return fill_versions(scan_sessions(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with valid hours, with dates parsed and null app versions filled."""
    return clean(scan_sessions(spark, data_dir))


def impute_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with missing or invalid durations replaced by the median."""
    return Catalog(scan_catalog(spark, data_dir)).imputed()


def median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median title duration with at most 1% rank error."""
    return Catalog(scan_catalog(spark, data_dir)).estimate_median()


def parse_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalog row's genres with 1-based positions. A null string yields a null genre and position."""
    exploded_genres = F.posexplode_outer(split_genres(GENRE_LIST)).alias("index", GENRE)
    title_genres = scan_catalog(spark, data_dir).select(TITLE, exploded_genres)
    return title_genres.select(
        TITLE, (F.col("index") + 1).alias("genre_position"), GENRE
    )


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned sessions to the cleaned catalog, returning a flat table with ``|``-delimited genres."""
    return (
        Usage.read(spark, data_dir)
        .joined_rows()
        .withColumn(GENRE_LIST, F.array_join(GENRE_LIST, "|"))
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid sessions by their title's genres, attributing the full session hours to each genre."""
    usage = Usage.read(spark, data_dir)
    return usage.sessions_with(usage.catalog.spread_by(GENRE)).select(
        SESSION_ID, USER, TITLE, HOURS, GENRE
    )
