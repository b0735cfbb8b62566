"""Business dates, weekday labels and day bitmasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels used in the marts and reports, starting on Monday.
WEEKDAY_LABELS = (
    "понедельник",
    "вторник",
    "среда",
    "четверг",
    "пятница",
    "суббота",
    "воскресенье",
)

# Fixed UTC offset of the time zone that defines business dates.
BUSINESS_UTC_OFFSET_HOURS = 3

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def as_date(value: date | str) -> date:
    """Convert a job parameter to a date, rejecting strings not in ``yyyy-MM-dd`` format."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd") from None


def date_literal(value: date | str) -> Column:
    """Convert a job parameter to a literal date column."""
    return F.lit(as_date(value).isoformat()).cast("date")


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a string column as a date. Malformed values become null or, if ``strict``, fail the job."""
    parsed_date = F.try_to_date(text)
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("unreadable business date: "), text))
    return F.coalesce(parsed_date, F.when(F.isnotnull(text), parse_error))


def weekday_label(day: Column | str, labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Return a date's weekday label, or null for a null date. ``labels`` must start on Monday."""
    if len(labels) != 7:
        raise ValueError(f"a week needs 7 labels, got {len(labels)}")
    return F.get(F.lit(list(labels)), F.weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return F.date_sub(day, F.weekday(day))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def to_business_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its business date, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp) + BUSINESS_UTC_OFFSET_HOURS * _SECONDS_PER_HOUR
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def day_block(day: Column | str) -> Column:
    """Return the index of the 64-day block containing a date.

    Together with :func:`day_bitmask`, this encodes a set of days as a few bitmasks. Masks are merged with ``bit_or``
    and counted with ``bit_count``, so a regular aggregation can count exact distinct days alongside sums and counts.
    """
    return F.shiftright(F.unix_date(day), 6)


def day_bitmask(day: Column | str) -> Column:
    """Return the single-bit mask for a date within its :func:`day_block`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.unix_date(day).bitwiseAND(63)
    )
