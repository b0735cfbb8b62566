"""Convert sessions to *plays*: partial aggregates that can be rolled up to any coarser grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import day_bitmask, day_block
from earmark.preparation.usage import Usage
from earmark.schema import ADULT, BUSINESS_DATE, HOURS, KIDS, PLATFORM, TITLE, USER

DAY_BLOCK = "day_block"

# The finest grain required by any mart other than the daily mart.
PLAY_GRAIN = (USER, TITLE, PLATFORM, DAY_BLOCK)


def sessions_to_plays(usage: Usage, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project each cleaned session to the play schema, keeping ``extra_cols``."""
    return usage.sessions.select(
        *extra_cols,
        USER,
        TITLE,
        PLATFORM,
        day_block(BUSINESS_DATE).alias(DAY_BLOCK),
        day_bitmask(BUSINESS_DATE).alias("day_bits"),
        HOURS,
        F.lit(1).alias("sessions"),
        F.col(BUSINESS_DATE).alias("first_date"),
        F.col(BUSINESS_DATE).alias("last_date"),
        ADULT,
        KIDS,
    )


def roll_up(plays: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate plays by ``group_cols``. ``day_bits`` is only valid if they include the day block."""
    return plays.groupBy(*group_cols).agg(
        F.bit_or("day_bits").alias("day_bits"),
        F.sum(HOURS).alias(HOURS),
        F.sum("sessions").alias("sessions"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.bool_or(ADULT).alias(ADULT),
        F.bool_or(KIDS).alias(KIDS),
    )
