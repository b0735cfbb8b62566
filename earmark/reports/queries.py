"""Query entry points that run the reports against a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earmark.defaults import DISTRIBUTION_COLUMNS
from earmark.marts.builder import MartBuilder
from earmark.preparation.usage import Usage
from earmark.reports import audience, estimates, titles
from earmark.schema import GENRE, PLATFORM


def distribution_by_column(
    spark: SparkSession, data_dir: str, column: str = PLATFORM
) -> DataFrame:
    """Count users and sessions per value of any column in the joined data."""
    return audience.distribution(Usage.read(spark, data_dir), column)


def distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per genre."""
    return audience.distribution(Usage.read(spark, data_dir), GENRE)


def distribution_multi(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Return the top 20 values by user count for each of ``columns``."""
    return audience.top_values_by_audience(Usage.read(spark, data_dir), columns)


def content_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and users per content type (audiobooks, books and comics)."""
    return audience.content_type_mix(Usage.read(spark, data_dir))


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median session length per weekday."""
    return audience.session_length_by_weekday(Usage.read(spark, data_dir))


def geo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 geographies by session count."""
    return audience.top_geographies(Usage.read(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the audience by geography, platform and content type, with all subtotals and the grand total."""
    return audience.audience_cube(Usage.read(spark, data_dir))


def completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach 25%, 50%, 75% and completion for each title."""
    return titles.build_progress_funnel(
        MartBuilder(Usage.read(spark, data_dir)).user_content_mart()
    )


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that the marts count as both adult and kids content."""
    return titles.find_conflicting_flags(Usage.read(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length percentiles per platform and content type, within a 0.1% rank error."""
    return estimates.session_length_quantiles(Usage.read(spark, data_dir))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and popularity for each played title."""
    return estimates.title_reach(Usage.read(spark, data_dir))


def approx_rolling_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre and date over a trailing 28-day window."""
    return estimates.rolling_genre_audience(Usage.read(spark, data_dir))
