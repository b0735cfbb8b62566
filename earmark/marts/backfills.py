"""Backfill marts for multiple periods in a single pass over the sessions, instead of one filtered run per period."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from earmark.functions.dates import as_date, date_literal
from earmark.marts.builder import MartBuilder
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, GEO
from earmark.sources.dated_table import DatePartitionedTable, is_in_dates

MONTH_START = "month_start"
AS_OF_DATE = "as_of_date"


def backfill_monthly_content(
    usage: Usage, path: str, months: Iterable[date | str] | None = None
) -> DatePartitionedTable:
    """Write the content mart for every calendar month and geography, each computed only from its own sessions.

    If ``months`` is given, only those partitions are computed and overwritten. Any date in a month selects that month.
    """
    valid_usage = usage.where(F.col(BUSINESS_DATE).isNotNull() & F.col(GEO).isNotNull())
    monthly_usage = valid_usage.with_column(
        MONTH_START, F.trunc(BUSINESS_DATE, "month")
    )
    month_starts = (
        None if months is None else {as_date(day).replace(day=1) for day in months}
    )
    if month_starts is not None:
        monthly_usage = monthly_usage.where(
            is_in_dates(F.col(MONTH_START), month_starts)
        )
    return DatePartitionedTable.store(
        MartBuilder(monthly_usage, by=(MONTH_START, GEO)).content_mart(),
        path,
        MONTH_START,
        month_starts,
    )


def backfill_profiles(
    usage: Usage, path: str, dates: Iterable[date | str]
) -> DatePartitionedTable:
    """Write an end-of-day snapshot of the user mart for each of ``dates``. Other date partitions are unchanged."""
    snapshot_dates = sorted({as_date(day) for day in dates})
    if not snapshot_dates:
        raise ValueError("name at least one date")
    date_literals = [date_literal(day) for day in snapshot_dates]
    # Aggregate each session into the first snapshot that includes it. Only the aggregates are replicated to later ones.
    first_snapshot = F.coalesce(
        *(F.when(F.col(BUSINESS_DATE) <= day, day) for day in date_literals)
    )
    builder = MartBuilder(
        usage.until(snapshot_dates[-1]).with_column(AS_OF_DATE, first_snapshot),
        by=(AS_OF_DATE,),
    )
    applicable_snapshots = F.explode(
        F.filter(F.array(*date_literals), lambda day: day >= F.col(AS_OF_DATE))
    )
    profiles = replace(
        builder,
        shared_plays=builder.plays().withColumn(AS_OF_DATE, applicable_snapshots),
    ).user_mart()
    return DatePartitionedTable.store(profiles, path, AS_OF_DATE, snapshot_dates)
