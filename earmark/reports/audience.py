"""Audience reports: users, sessions and hours by any dimension.

``users`` always counts distinct non-null user IDs, while ``sessions`` counts joined rows, including null user IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import weekday_label
from earmark.operators.quantiles import histogram_quantiles
from earmark.operators.ranking import top_per_group
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, CONTENT_TYPE, GEO, HOURS, PLATFORM, USER

TOP_VALUES = 20
TOP_GEOGRAPHIES = 15
REPORT_DECIMALS = 4


def _users() -> Column:
    return F.count_distinct(USER).alias("users")


def _sessions() -> Column:
    return F.sum("sessions").alias("sessions")


def _avg_hours() -> Column:
    return F.round(F.sum("total_hours") / F.sum("sessions"), REPORT_DECIMALS).alias(
        "avg_hours"
    )


def distribution(usage: Usage, column: str) -> DataFrame:
    """Count users and sessions per non-null value of ``column`` (which may be ``genre``), by descending user count."""
    counts_df = usage.tallies(USER, column).where(F.col(column).isNotNull())
    return (
        counts_df.groupBy(column)
        .agg(_users(), _sessions())
        .orderBy(F.desc("users"), column)
    )


def top_values_by_audience(
    usage: Usage, columns: Sequence[str], limit: int = TOP_VALUES
) -> DataFrame:
    """Return the top ``limit`` rows of each column's :func:`distribution` in one DataFrame, with values as strings."""
    counts_df = (
        usage.user_tallies_by(columns)
        .where(F.col("value").isNotNull())
        .groupBy(F.col("dimension").alias("column_name"), "value")
        .agg(_users(), _sessions())
    )
    ranked_df = top_per_group(
        counts_df, ["column_name"], [F.desc("users"), "value"], limit, "value_rank"
    )
    return ranked_df.select("column_name", "value_rank", "value", "users", "sessions")


def content_type_mix(usage: Usage, limit: int = TOP_VALUES) -> DataFrame:
    """Count sessions and users per content type, including null, ordered by descending session count."""
    counts_df = (
        usage.tallies(USER, CONTENT_TYPE)
        .groupBy(CONTENT_TYPE)
        .agg(_sessions(), _users())
    )
    return counts_df.orderBy(F.desc("sessions"), F.asc_nulls_last(CONTENT_TYPE)).limit(
        limit
    )


def session_length_by_weekday(usage: Usage) -> DataFrame:
    """Return the mean and lower median session length per weekday, ordered by weekday label.

    At 4 decimal places there are only 240,001 lengths from 0 to 24 hours, so a histogram gives the exact median.
    """
    histogram_df = (
        usage.with_column("day_of_week", weekday_label(BUSINESS_DATE))
        .with_column("shown_hours", F.round(HOURS, REPORT_DECIMALS))
        .tallies("day_of_week", "shown_hours")
        .groupBy("day_of_week", "shown_hours")
        .agg(_sessions(), F.sum("total_hours").alias("total_hours"))
    )
    return (
        histogram_quantiles(
            histogram_df,
            ["day_of_week"],
            "shown_hours",
            "sessions",
            {"median_hours": 0.5},
        )
        .groupBy("day_of_week")
        .agg(_avg_hours(), F.min("median_hours").alias("median_hours"), _sessions())
        .orderBy("day_of_week")
    )


def top_geographies(usage: Usage, limit: int = TOP_GEOGRAPHIES) -> DataFrame:
    """Return the top non-null geographies by session count, with their mean session length."""
    geo_stats_df = (
        usage.where(F.col(GEO).isNotNull())
        .tallies(GEO)
        .groupBy(GEO)
        .agg(_avg_hours(), _sessions())
    )
    return geo_stats_df.orderBy(F.desc("sessions"), GEO).limit(limit)


def audience_cube(
    usage: Usage, columns: Sequence[str] = (GEO, PLATFORM, CONTENT_TYPE)
) -> DataFrame:
    """Aggregate users, sessions and hours for every grouping set of ``columns``.

    ``total_level`` is the grouping ID: one bit per column, most significant first, set if the column is rolled up.
    The cube replicates its input once per grouping set, so sessions are pre-aggregated per user.
    """
    total_hours = F.sum("total_hours").alias("total_hours")
    grouping_id = F.grouping_id().cast("int").alias("total_level")
    cube_df = (
        usage.totals(USER, *columns)
        .cube(*columns)
        .agg(grouping_id, _users(), _sessions(), total_hours)
    )
    return cube_df.select("total_level", *columns, "users", "sessions", "total_hours")
