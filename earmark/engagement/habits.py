"""Retention, active user and streak metrics derived from each user's active days.

Window functions here run over one row per user and day, so the date range bounds partition size even for heavy users.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.dates import date_literal, week_start
from earmark.functions.measures import total
from earmark.operators.ranking import leader
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, SESSION_DATE, USER

ACTIVITY_WINDOW_DAYS = (1, 7, 28)

_SATURDAY = 5


def active_days(usage: Usage) -> DataFrame:
    """Return the distinct non-null (user, date) pairs that have a valid session for a title in the catalog."""
    return usage.identified().dated().distinct(USER, SESSION_DATE)


def compute_activity_totals(usage: Usage) -> DataFrame:
    """Compute per-user ``total_hours``, ``active_days`` and ``last_date`` as in the user mart, at much lower cost."""
    return (
        usage.tallies(USER, BUSINESS_DATE)
        .groupBy(USER)
        .agg(
            F.sum("total_hours").alias("total_hours"),
            F.count_distinct(BUSINESS_DATE).alias("active_days"),
            F.max(BUSINESS_DATE).alias("last_date"),
        )
    )


def compute_weekly_retention(usage: Usage) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        usage.identified()
        .dated()
        .with_column("week", week_start(SESSION_DATE))
        .distinct(USER, "week")
    )
    counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(USER))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active in week 0, so the maximum count is the cohort size.
    cohorts = counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def count_active_users(user_days: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users, new users and stickiness for each date in ``user_days``.

    Each active day starts an interval that lasts until the user's next one, so a user is counted once per date, by
    their latest active day. Users are aggregated by interval start and length before exploding to one row per date.
    """
    user_window = Window.partitionBy(USER).orderBy(SESSION_DATE)
    days_until_next = F.datediff(F.lead(SESSION_DATE).over(user_window), SESSION_DATE)
    intervals = user_days.select(
        SESSION_DATE,
        F.least(days_until_next, F.lit(max(ACTIVITY_WINDOW_DAYS))).alias("stands_for"),
        F.lag(SESSION_DATE).over(user_window).isNull().alias("is_first"),
    )
    exploded_counts = (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
    )

    def count_users_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        exploded_counts.groupBy(F.date_add(SESSION_DATE, "age").alias(SESSION_DATE))
        .agg(
            *(
                count_users_if(F.col("age") < days).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            count_users_if(F.col("is_first") & (F.col("age") == 0)).alias("new_users"),
        )
        .where(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def summarize_streaks(user_days: DataFrame) -> DataFrame:
    """Compute each user's number of consecutive-day streaks, longest streak, longest break and weekend share."""
    user_window = Window.partitionBy(USER).orderBy(SESSION_DATE)
    gap_days = F.datediff(SESSION_DATE, F.lag(SESSION_DATE).over(user_window)) - 1
    streaks = (
        # Gaps and islands: date minus row number is constant within a streak, so it serves as the streak id.
        user_days.withColumns(
            {
                "run": F.unix_date(SESSION_DATE) - F.row_number().over(user_window),
                "idle": gap_days,
            }
        )
        .groupBy(USER, "run")
        .agg(
            F.min(SESSION_DATE).alias("start"),
            F.count("*").cast("int").alias("length"),
            F.max("idle").alias("idle"),
            F.count_if(F.weekday(SESSION_DATE) >= _SATURDAY).alias("weekend_days"),
        )
    )
    return streaks.groupBy(USER).agg(
        F.count("*").alias("streak_count"),
        F.max("length").alias("longest_streak"),
        leader(F.col("start"), F.col("length")).alias("longest_streak_start"),
        F.coalesce(F.max("idle"), F.lit(0)).alias("longest_break"),
        (F.sum("weekend_days") / F.sum("length")).alias("weekend_share"),
    )


def build_dense_daily_series(
    daily_user_mart: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return one row per identified user and day, from their first active day on or after ``start`` through ``end``.

    Inactive days are zero-filled. ``hours_7d`` is a rolling 7-day sum that includes the current day.
    """
    start_date = date_literal(start)
    end_date = date_literal(end)
    user_window = Window.partitionBy(USER).orderBy(SESSION_DATE)
    next_active_date = F.coalesce(
        F.lead(SESSION_DATE).over(user_window), F.date_add(end_date, 1)
    )
    is_active = F.col("days_since_active") == 0
    series = (
        daily_user_mart.where(
            F.col(USER).isNotNull() & F.col(SESSION_DATE).between(start_date, end_date)
        )
        .withColumn("idle_after", F.datediff(next_active_date, SESSION_DATE) - 1)
        .withColumn("days_since_active", F.explode(F.sequence(F.lit(0), "idle_after")))
        .withColumns(
            {
                SESSION_DATE: F.date_add(SESSION_DATE, "days_since_active"),
                "hours_spent": F.when(is_active, F.col("hours_spent")).otherwise(0.0),
                "sessions_count": F.when(is_active, F.col("sessions_count")).otherwise(
                    0
                ),
            }
        )
    )
    hours_7d = (
        F.sum("hours_spent")
        .over(user_window.rowsBetween(-6, Window.currentRow))
        .alias("hours_7d")
    )
    return series.select(
        USER,
        SESSION_DATE,
        "hours_spent",
        "sessions_count",
        hours_7d,
        "days_since_active",
    )
