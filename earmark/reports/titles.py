"""Reports with one row per title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import total
from earmark.preparation.usage import Usage
from earmark.schema import ADULT, KIDS, TITLE, USER

FUNNEL_STEPS = (25, 50, 75)


def build_progress_funnel(user_content_df: DataFrame) -> DataFrame:
    """Count non-null users who start, reach each funnel step and complete a title, with median days to completion."""
    step_counts = (
        F.count_if(F.col("finished_percent") >= step / 100).alias(f"reached_{step}")
        for step in FUNNEL_STEPS
    )
    # The exact percentile stores one counter per distinct days_spent value, not one entry per user.
    median_days = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY IF(is_completed = 1, days_spent, NULL))"
    )
    return (
        user_content_df.where(F.col(USER).isNotNull())
        .groupBy(TITLE)
        .agg(
            F.count("*").alias("started"),
            *step_counts,
            F.sum("is_completed").alias("completed"),
            median_days.cast("int").alias("median_days_spent"),
        )
    )


def find_conflicting_flags(usage: Usage) -> DataFrame:
    """Find titles flagged as both adult and kids content across sessions, and count non-null users with both flags."""

    def count_flagged_sessions(flag: Column) -> Column:
        return total(F.when(flag, F.col("sessions")))

    by_user_df = (
        usage.tallies(TITLE, USER, ADULT, KIDS)
        .groupBy(TITLE, USER)
        .agg(
            F.sum("sessions").alias("sessions"),
            count_flagged_sessions(F.col(ADULT)).alias("adult_sessions"),
            count_flagged_sessions(F.col(KIDS)).alias("kids_sessions"),
            count_flagged_sessions(F.col(ADULT) & F.col(KIDS)).alias("both_sessions"),
        )
    )
    has_both = (F.col("adult_sessions") > 0) & (F.col("kids_sessions") > 0)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("sessions", "adult_sessions", "kids_sessions", "both_sessions")
    )
    by_title_df = by_user_df.groupBy(TITLE).agg(
        *sum_exprs, F.count(F.when(has_both, F.col(USER))).alias("users_with_both")
    )
    return by_title_df.where(has_both)
