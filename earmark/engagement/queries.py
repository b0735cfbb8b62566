"""Retention, activity, segmentation and drift queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earmark.defaults import (
    BASELINE_PERIOD,
    COMPARISON_PERIOD,
    SERIES_END,
    SERIES_START,
)
from earmark.engagement import habits
from earmark.engagement.drift import compute_feature_drift
from earmark.engagement.segments import assign_quintile_segments
from earmark.marts.builder import MartBuilder
from earmark.preparation.sessions import SessionFilter
from earmark.preparation.usage import Usage


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return habits.compute_weekly_retention(Usage.read(spark, data_dir))


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active users, new users and stickiness for each day."""
    return habits.count_active_users(habits.active_days(Usage.read(spark, data_dir)))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity streaks, longest break and share of weekend days."""
    return habits.summarize_streaks(habits.active_days(Usage.read(spark, data_dir)))


def user_daily_series(
    spark: SparkSession,
    data_dir: str,
    start: date | str = SERIES_START,
    end: date | str = SERIES_END,
) -> DataFrame:
    """Build a gap-filled time series from the daily user mart for forecasting."""
    return habits.build_dense_daily_series(
        MartBuilder(Usage.read(spark, data_dir)).daily_user_mart(), start, end
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to recency, frequency and hours quintiles."""
    return assign_quintile_segments(
        habits.compute_activity_totals(Usage.read(spark, data_dir))
    )


def user_feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: SessionFilter = BASELINE_PERIOD,
    comparison: SessionFilter = COMPARISON_PERIOD,
) -> DataFrame:
    """Measure the drift of each user profile feature between two periods."""
    return compute_feature_drift(Usage.read(spark, data_dir), baseline, comparison)
