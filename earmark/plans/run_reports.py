"""Per-run reports: small tables that are written to storage, logged and returned to the caller."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.concurrency import run_concurrently
from earmark.functions.measures import total
from earmark.operators.frames import union_all
from earmark.quality.profiles import PREVIEW_ROWS
from earmark.sources.folders import join_path, write_folder
from earmark.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class RunReports:
    """Writes each report to ``<root>/<name>.parquet`` and exposes the results by name in ``tables``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._spark = spark
        self._root = root or new_scratch_path(spark, "reports")
        self.tables: dict[str, DataFrame] = {}

    def deliver(
        self, reports: Mapping[str, DataFrame], warnings: Collection[str] = ()
    ) -> None:
        """Write small reports and log every row, at WARNING for reports named in ``warnings`` and INFO otherwise."""
        stored_reports = run_concurrently(
            self._spark,
            lambda name: write_folder(
                reports[name], join_path(self._root, f"{name}.parquet")
            ),
            reports,
        )
        self.tables |= stored_reports
        for name, report in stored_reports.items():
            level = logging.WARNING if name in warnings else logging.INFO
            if log.isEnabledFor(level):
                for (row_json,) in report.select(
                    F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
                ).collect():
                    log.log(level, "%s: %s", name, row_json)

    def preview(self, tables: Mapping[str, DataFrame]) -> None:
        """Write and log up to five arbitrary rows of each table as ``<name>_preview``."""
        self.deliver(
            {f"{name}_preview": df.limit(PREVIEW_ROWS) for name, df in tables.items()}
        )


def audit_metrics(
    reports: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a diagnostic run's summary counts, then each stored mart's row count, as ``metric`` and ``value``."""

    def value_for_table(table_name: str, column: str) -> Column:
        return F.when(F.col("table_name") == table_name, F.col(column))

    duplicate_findings = reports["quality_report"].where(
        F.col("check_name") == "duplicate_keys"
    )
    metric_dfs = [
        reports["table_profile"].select(
            F.max(value_for_table("sessions", "row_count")).alias("sessions_read"),
            F.max(value_for_table("titles", "row_count")).alias("titles_read"),
        ),
        duplicate_findings.select(
            total(value_for_table("sessions", "violations")).alias(
                "repeated_session_ids"
            ),
            total(value_for_table("titles", "violations")).alias("repeated_title_ids"),
        ),
        reports["cleaning_audit"].select(
            "sessions_dropped",
            F.col("sessions_after").alias("sessions_valid"),
            "durations_replaced",
        ),
        reports["join_audit"].select(F.col("rows_after").alias("joined_rows")),
        *(mart.select(F.count("*").alias(name)) for name, mart in marts.items()),
    ]
    return union_all(df.unpivot([], df.columns, "metric", "value") for df in metric_dfs)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union audience reports into one table, filling missing measures with null."""
    measure_types = {"users": "long", "sessions": "long", "avg_hours": "double"}
    return union_all(
        report.select(
            F.lit(name).alias("report"),
            "line_number",
            report[0].cast("string").alias("label"),
            *(
                (F.col(measure) if measure in report.columns else F.lit(None))
                .cast(data_type)
                .alias(measure)
                for measure, data_type in measure_types.items()
            ),
        )
        for name, report in reports.items()
    )
