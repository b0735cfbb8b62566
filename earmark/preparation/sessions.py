"""Parse, filter and clean sessions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from earmark.functions.dates import as_date, date_literal, parse_date
from earmark.functions.measures import MAX_SESSION_HOURS, has_valid_hours
from earmark.schema import APP_VERSION, BUSINESS_DATE, GEO

UNKNOWN_VERSION = "unknown"


def with_parsed_dates(sessions: DataFrame, strict: bool = False) -> DataFrame:
    """Convert the business date column to ``DateType``. Unparseable values become null unless ``strict`` is set.

    A column that is already a date is left unchanged to preserve partition pruning and predicate pushdown.
    """
    if sessions.schema[BUSINESS_DATE].dataType == DateType():
        return sessions
    return sessions.withColumn(BUSINESS_DATE, parse_date(BUSINESS_DATE, strict))


@dataclass(frozen=True)
class SessionFilter:
    """Filters sessions by an inclusive business date range and an exact geography. Unset or empty fields are ignored."""

    start_date: date | str | None = None
    end_date: date | str | None = None
    geo_id: str | None = None

    def __post_init__(self) -> None:
        for bound in filter(None, (self.start_date, self.end_date)):
            as_date(bound)

    @property
    def is_active(self) -> bool:
        return any((self.start_date, self.end_date, self.geo_id))

    @property
    def condition(self) -> Column:
        """The filter predicate for sessions with parsed dates. A null in a filtered column never matches."""
        predicate = F.col(GEO) == self.geo_id if self.geo_id else F.lit(True)
        if self.start_date:
            predicate &= F.col(BUSINESS_DATE) >= date_literal(self.start_date)
        if self.end_date:
            predicate &= F.col(BUSINESS_DATE) <= date_literal(self.end_date)
        return predicate

    def apply(self, sessions: DataFrame) -> DataFrame:
        """Parse dates and return the matching sessions."""
        return with_parsed_dates(sessions).where(self.condition)


ALL_SESSIONS = SessionFilter()


def drop_invalid(
    sessions: DataFrame, max_hours: float = MAX_SESSION_HOURS
) -> DataFrame:
    """Keep sessions where both hour columns are between 0 and ``max_hours``."""
    return sessions.where(has_valid_hours(max_hours))


def fill_versions(sessions: DataFrame) -> DataFrame:
    """Replace null app versions with ``unknown``. Empty strings are preserved."""
    return sessions.withColumn(
        APP_VERSION, F.coalesce(APP_VERSION, F.lit(UNKNOWN_VERSION))
    )


def clean(sessions: DataFrame, max_hours: float = MAX_SESSION_HOURS) -> DataFrame:
    """Parse dates, drop sessions with invalid hours and fill app versions. Duplicates and other nulls are kept."""
    return fill_versions(drop_invalid(with_parsed_dates(sessions), max_hours))
