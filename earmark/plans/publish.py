"""Batch job that publishes the marts from the session and title exports, with optional diagnostics and reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.marts.writer import StageListener, validate_mart_names, write_marts
from earmark.operators.frames import add_line_numbers
from earmark.plans.run_reports import RunReports
from earmark.preparation.sessions import ALL_SESSIONS, SessionFilter, with_parsed_dates
from earmark.preparation.usage import Usage
from earmark.quality.profiles import PREVIEW_ROWS
from earmark.quality.run_audit import RunAudit
from earmark.reports import audience
from earmark.schema import GEO, MART_NAMES, TITLE
from earmark.sources.inputs import DataFolder, read_sessions, read_titles
from earmark.sources.mart_store import MartStore
from earmark.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class PublishResult:
    """The outputs of a run: its written ``marts`` and its ``reports``, both keyed by name."""

    marts: dict[str, DataFrame]
    reports: dict[str, DataFrame]


class JoinFanOutError(RuntimeError):
    """Raised when the catalog join returns more rows than input sessions, indicating duplicate catalog titles."""

    def __init__(
        self, rows_before: int, rows_after: int, reports: dict[str, DataFrame]
    ) -> None:
        super().__init__(
            f"the catalog join added {rows_after - rows_before} rows to {rows_before} sessions; no mart was written"
        )
        self.rows_before = rows_before
        self.rows_after = rows_after
        self.reports = reports


def publish(
    spark: SparkSession,
    sessions_path: str,
    titles_path: str,
    output_root: str | None,
    *,
    session_filter: SessionFilter = ALL_SESSIONS,
    marts: Collection[str] = MART_NAMES,
    strict_dates: bool = False,
    diagnostics: bool = False,
    distributions: Sequence[str] = (),
    analytics: bool = False,
    report_root: str | None = None,
    run_id: str | None = None,
    after_stage: StageListener | None = None,
) -> PublishResult:
    """Read, validate, clean and join both exports, and overwrite the marts under ``output_root``.

    Args:
        output_root: Output directory for the marts. If ``None``, no marts are written.
        session_filter: Selects the sessions to include. The catalog and its median are never filtered.
        marts: Marts to write; the others are left unchanged.
        strict_dates: Fail on an unparseable date instead of keeping the session with a null date.
        diagnostics: Profile and audit the inputs, cleaning and join, and preview every stage. Findings are only
            warnings, but a net increase in rows from the join aborts the run before any mart is written.
        distributions: Columns, or ``genre``, whose top values are reported.
        analytics: Report on content types, weekdays and geographies.
        report_root: Output directory for reports, which are also logged; by default in the checkpoint directory.
        run_id: Run identifier. A retry with the same ID, input paths and options skips completed marts.
        after_stage: Callback invoked with each stage's marts once they are written.

    Raises:
        SchemaError: An input column is missing or has the wrong type.
        NoUsableDuration: Title durations need imputing but no median is available.
        JoinFanOutError: ``diagnostics`` is enabled and the join increased the row count.
    """
    validate_mart_names(marts)
    raw_sessions = read_sessions(spark, sessions_path)
    titles = read_titles(spark, titles_path)
    usage = Usage.of(
        session_filter.apply(with_parsed_dates(raw_sessions, strict_dates)), titles
    )
    usage.require_columns(distributions)
    reports = RunReports(spark, report_root)

    if diagnostics:
        _write_diagnostics(
            RunAudit.of(raw_sessions, usage.catalog, session_filter).counted_once(),
            usage,
            reports,
        )
    if run_id:
        arguments = repr((sessions_path, titles_path, session_filter, strict_dates))
        run_id += "-" + sha256(arguments.encode()).hexdigest()[:16]
    written_marts = {}
    needs_shared_scan = analytics or distributions
    with (
        usage.gathered(*distributions, *[GEO] * analytics)
        if needs_shared_scan
        else nullcontext(usage)
    ) as shared_usage:
        reports.deliver(
            _build_audience_reports(usage, shared_usage, distributions, analytics)
        )
        if output_root:
            written_marts = write_marts(
                shared_usage,
                MartStore(spark, output_root),
                marts,
                run_id=run_id,
                after_stage=after_stage,
            )
    if diagnostics:
        reports.preview(written_marts)
    return PublishResult(written_marts, reports.tables)


def publish_folder(
    spark: SparkSession, data_dir: str, output_root: str | None = None, **options: Any
) -> PublishResult:
    """Run :func:`publish` on the exports in ``data_dir``, writing to a new checkpoint subdirectory by default."""
    folder = DataFolder(spark, data_dir)
    root = new_scratch_path(spark, "marts") if output_root is None else output_root
    return publish(
        spark, folder.path("sessions"), folder.path("titles"), root, **options
    )


def _write_diagnostics(audit: RunAudit, usage: Usage, reports: RunReports) -> None:
    reports.deliver(
        {
            "table_profile": audit.input_shapes(),
            "quality_report": audit.input_findings(),
            "cleaning_audit": audit.cleaning_effect(),
            "join_audit": audit.join_effect(),
        },
        warnings=["quality_report"],
    )
    reports.preview({"sessions": audit.sessions, "titles": audit.catalog.titles})
    join_audit = reports.tables["join_audit"].first()
    if join_audit.rows_after > join_audit.rows_before:
        raise JoinFanOutError(
            join_audit.rows_before, join_audit.rows_after, reports.tables
        )
    preview_sessions = usage.sessions.where(
        F.col(TITLE).isin(audit.joined_titles(PREVIEW_ROWS))
    ).limit(PREVIEW_ROWS)
    reports.preview(
        {"joined_rows": usage.with_sessions(preview_sessions).joined_rows()}
    )


def _build_audience_reports(
    usage: Usage, shared_usage: Usage, distributions: Sequence[str], analytics: bool
) -> dict[str, DataFrame]:
    """Build reports from ``shared_usage``, except weekday medians, which scan a few columns of ``usage`` separately."""
    reports = {
        column: audience.distribution(shared_usage, column).limit(audience.TOP_VALUES)
        for column in distributions
    }
    if analytics:
        reports["content_type"] = audience.content_type_mix(shared_usage)
        reports["weekday"] = audience.session_length_by_weekday(usage)
        reports["geo"] = audience.top_geographies(shared_usage)
    return {name: add_line_numbers(report) for name, report in reports.items()}
