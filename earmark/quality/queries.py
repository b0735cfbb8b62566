"""Profiling and audit queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.defaults import DEFAULT_FILTER
from earmark.marts.builder import MartBuilder
from earmark.operators.frames import add_line_numbers, union_all
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import ALL_SESSIONS, SessionFilter, with_parsed_dates
from earmark.preparation.usage import Usage
from earmark.quality import audits, profiles
from earmark.quality.run_audit import RunAudit
from earmark.schema import MART_NAMES, SESSION_ID, TITLE
from earmark.sources.inputs import DataFolder
from earmark.sources.scratch import materialize


def table_profile(
    spark: SparkSession, data_dir: str, session_filter: SessionFilter = DEFAULT_FILTER
) -> DataFrame:
    """Report the size and schema of both inputs and of the filtered sessions."""
    return _build_run_audit(spark, data_dir, session_filter).input_shapes()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in both inputs, treating unparseable dates as null."""
    folder = DataFolder(spark, data_dir)
    tables = {
        "sessions": with_parsed_dates(folder.sessions()),
        "titles": folder.titles(),
    }
    return union_all(profiles.count_nulls(df, name) for name, df in tables.items())


def invalid_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that cleaning would drop, grouped by the validation state of their hours."""
    return audits.invalid_hours(DataFolder(spark, data_dir).sessions())


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, zero, negative and positive title durations."""
    return audits.count_duration_categories(DataFolder(spark, data_dir).titles())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate session ID and catalog key, and whether its rows are identical or conflicting."""
    folder = DataFolder(spark, data_dir)
    session_duplicates = profiles.describe_duplicate_keys(
        folder.sessions(), "sessions", SESSION_ID
    )
    return session_duplicates.unionByName(
        profiles.describe_duplicate_keys(folder.titles(), "titles", TITLE)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all input checks into one report: nulls, invalid hours, invalid durations and duplicate keys."""
    return _build_run_audit(spark, data_dir).input_findings()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes that cleaning makes to both inputs."""
    return _build_run_audit(spark, data_dir).cleaning_effect()


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions dropped by the catalog join and, separately, rows added by fan-out."""
    return _build_run_audit(spark, data_dir).join_effect()


def orphan_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played titles that are missing from the catalog."""
    return audits.find_unmatched_titles(Usage.read(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session quality checks for each business date."""
    folder = DataFolder(spark, data_dir)
    return audits.audit_sessions_by_date(folder.sessions(), Catalog(folder.titles()))


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = profiles.PREVIEW_ROWS
) -> DataFrame:
    """Preview each pipeline stage as JSON: the first ``count`` rows of both inputs, the joined rows and each mart."""
    folder = DataFolder(spark, data_dir)
    tables = {"sessions": folder.sessions(), "titles": folder.titles()}
    usage = Usage.of(tables["sessions"], tables["titles"])
    tables["joined_rows"] = _filter_to_first_titles(usage, count).joined_rows()
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    with usage.gathered() as bucketed_usage, MartBuilder(
        bucketed_usage
    ).sharing_plays() as builder:
        tables |= {mart: builder.build(mart) for mart in MART_NAMES}
        previews = union_all(
            add_line_numbers(profiles.first_rows(df, count).select(row_json)).select(
                F.lit(name).alias("table_name"), "line_number", "row_json"
            )
            for name, df in tables.items()
        )
        return materialize(previews, "previews")


def _filter_to_first_titles(usage: Usage, count: int) -> Usage:
    """Filter to the first ``count`` matched titles. Joined rows sort by title, so these cover the first ``count`` rows."""
    max_title = (
        usage.distinct(TITLE)
        .orderBy(TITLE)
        .limit(count)
        .select(F.max(TITLE))
        .first()[0]
    )
    return usage.with_sessions(usage.sessions.where(F.col(TITLE) <= max_title))


def _build_run_audit(
    spark: SparkSession, data_dir: str, session_filter: SessionFilter = ALL_SESSIONS
) -> RunAudit:
    folder = DataFolder(spark, data_dir)
    return RunAudit.of(folder.sessions(), Catalog(folder.titles()), session_filter)
