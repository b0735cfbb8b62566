"""Detailed data quality audits of the raw inputs, by issue type, title and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import (
    classify_duration,
    has_valid_hours,
    hours_state,
    total,
)
from earmark.operators.frames import union_all
from earmark.operators.joins import adaptive_skew_join
from earmark.preparation.catalog import COPIES, Catalog
from earmark.preparation.sessions import with_parsed_dates
from earmark.preparation.usage import Usage
from earmark.quality.profiles import repeated_keys
from earmark.schema import (
    APP_VERSION,
    BUSINESS_DATE,
    HOURS,
    LONG_HOURS,
    SESSION_DATE,
    SESSION_ID,
    TITLE,
    USER,
)


def invalid_hours(sessions: DataFrame) -> DataFrame:
    """Count the sessions that cleaning drops, grouped by the validation state of both hour columns."""
    states = hours_state(HOURS).alias("hours_state"), hours_state(LONG_HOURS).alias(
        "long_hours_state"
    )
    return (
        sessions.where(~has_valid_hours())
        .groupBy(*states)
        .agg(F.count("*").alias("sessions"))
    )


def count_duration_categories(titles: DataFrame) -> DataFrame:
    """Return one row with the catalog row count and counts of null, NaN, zero, negative and positive durations."""
    categories = ("null", "nan", "zero", "negative", "positive")
    return titles.select(classify_duration().alias("kind")).select(
        F.count("*").alias("title_rows"),
        *(F.count_if(F.col("kind") == c).alias(f"{c}_count") for c in categories),
    )


def find_unmatched_titles(usage: Usage) -> DataFrame:
    """Return played titles that are missing from the catalog, with the usage this excludes from the marts."""
    return (
        usage.sessions_with(usage.catalog.copies_by(), "left_anti")
        .groupBy(TITLE)
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct(USER).alias("users"),
            F.sum(HOURS).alias("total_hours"),
            F.min(BUSINESS_DATE).alias("first_date"),
            F.max(BUSINESS_DATE).alias("last_date"),
        )
    )


def audit_sessions_by_date(sessions: DataFrame, catalog: Catalog) -> DataFrame:
    """Run the session quality checks per business date to identify days with bad source data."""
    parsed = with_parsed_dates(sessions).withColumn(SESSION_DATE, F.col(BUSINESS_DATE))
    counts_by_title = (
        parsed.groupBy(SESSION_DATE, TITLE)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(~has_valid_hours()).alias("invalid_hours"),
            F.count_if(F.col(USER).isNull()).alias("null_users"),
            F.count_if(F.col(APP_VERSION).isNull()).alias("null_versions"),
        )
        .join(catalog.copies_by(), TITLE, "left")
        .withColumn("orphan_rows", F.when(F.col(COPIES).isNull(), F.col("sessions")))
    )
    duplicate_counts = (
        adaptive_skew_join(
            parsed.select(SESSION_ID, SESSION_DATE),
            repeated_keys(sessions, SESSION_ID),
            [SESSION_ID],
        )
        .groupBy(SESSION_DATE)
        .agg(F.count("*").alias("repeated_id_rows"))
    )
    count_columns = (
        "sessions",
        "invalid_hours",
        "null_users",
        "null_versions",
        "orphan_rows",
        "repeated_id_rows",
    )
    combined_counts = union_all([counts_by_title, duplicate_counts], fill_missing=True)
    return combined_counts.groupBy(SESSION_DATE).agg(
        *(total(name).alias(name) for name in count_columns)
    )
