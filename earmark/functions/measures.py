"""Validation and calculation rules for hours, durations, progress and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.schema import DURATION, HOURS, LONG_HOURS

MAX_SESSION_HOURS = 24.0

# Decimal places for comparing summed hours and similarity scores, so that summation order does not affect rankings.
HOURS_DECIMALS = 6
SCORE_DECIMALS = 9


def has_valid_hours(max_hours: float = MAX_SESSION_HOURS) -> Column:
    """Check that both hour columns of a session are in ``[0, max_hours]``. Never null, so it is safe to negate.

    NaN already fails the range check, but is tested explicitly because Parquet statistics exclude it: filtering for
    invalid rows by range alone would skip files whose only invalid values are NaN.
    """
    hours_valid, long_hours_valid = (
        F.col(name).isNotNull() & ~F.isnan(name) & F.col(name).between(0.0, max_hours)
        for name in (HOURS, LONG_HOURS)
    )
    return hours_valid & long_hours_valid


def hours_state(col_name: str, max_hours: float = MAX_SESSION_HOURS) -> Column:
    """Classify an hours value as ``null``, ``nan``, ``negative``, ``too_long`` or ``ok``."""
    hours = F.col(col_name)
    return (
        _classify_invalid_value(hours)
        .when(hours > max_hours, "too_long")
        .otherwise("ok")
    )


def classify_duration() -> Column:
    """Classify a title's duration as ``null``, ``nan``, ``negative``, ``zero`` or ``positive``."""
    duration = F.col(DURATION)
    return (
        _classify_invalid_value(duration)
        .when(duration == 0, "zero")
        .otherwise("positive")
    )


def _classify_invalid_value(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(value < 0, "negative")
    )


def has_valid_duration() -> Column:
    """Check that a title's duration is positive. Never null. NaN needs its own check, as Spark orders it above 0."""
    duration = F.col(DURATION)
    return duration.isNotNull() & ~F.isnan(duration) & (duration > 0)


def completion_fraction(hours: Column, duration: Column) -> Column:
    """Return ``hours`` as a fraction of a title's ``duration``, including replays and capped at 1."""
    return F.least(hours / duration, F.lit(1.0))


def round_hours(col_name: str) -> Column:
    """Round a column of summed hours to the precision used for ranking."""
    return _round_half_up(F.col(col_name), HOURS_DECIMALS)


def round_score(score: Column | str) -> Column:
    """Round a similarity or score column to the precision used for ranking."""
    return _round_half_up(
        F.col(score) if isinstance(score, str) else score, SCORE_DECIMALS
    )


def _round_half_up(value: Column, decimals: int) -> Column:
    """Round half up using arithmetic. Spark's ``round`` converts via a string, which is slow for a sort key."""
    return F.floor(value * 10**decimals + 0.5) / 10**decimals


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage with 2 decimals, or null if ``denominator`` is 0.

    Ties round away from zero. Integer arithmetic prevents floating-point error from changing how they round.
    """
    dividend = F.abs(numerator).cast("decimal(20,0)")
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    basis_points = F.call_function("div", dividend * 20_000 + divisor, divisor * 2)
    return F.when(numerator < 0, -basis_points).otherwise(basis_points) / 100
