"""Archive cleaned sessions partitioned by business date, so date-range runs benefit from partition pruning.

The archive path can be passed to any job in place of the session export.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import as_date
from earmark.preparation.sessions import clean
from earmark.schema import BUSINESS_DATE, HOURS, SESSION_DATE, USER
from earmark.sources.dated_table import DatePartitionedTable


def archive_sessions(sessions: DataFrame, path: str) -> DatePartitionedTable:
    """Write all valid sessions partitioned by date, with a separate partition for null dates."""
    return DatePartitionedTable.store(clean(sessions), path, BUSINESS_DATE)


def reload_dates(
    archive: DatePartitionedTable,
    sessions: DataFrame,
    dates: Collection[date | str | None],
) -> None:
    """Overwrite the given date partitions from ``sessions``, leaving other partitions unchanged."""
    archive.replace_dates(
        clean(sessions), [None if day is None else as_date(day) for day in dates]
    )


def daily_totals(archive: DatePartitionedTable) -> DataFrame:
    """Return the session count, distinct non-null user count and total hours for each archived date."""
    return (
        archive.read()
        .groupBy(F.col(BUSINESS_DATE).alias(SESSION_DATE))
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct(USER).alias("users"),
            F.sum(HOURS).alias("total_hours"),
        )
    )
