"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.models.outcomes import SNAPSHOT, expand_to_snapshots, predict
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, USER

RECENT_DAYS = 28

_WINDOW_DAYS = (7, 14, RECENT_DAYS)


def churn_risk(
    usage: Usage, cutoff: date | str, horizon: int = 14, training_snapshots: int = 3
) -> DataFrame:
    """Predict the probability that a user is inactive for the ``horizon`` days after ``cutoff``.

    Only users active in the four weeks up to ``cutoff`` are scored. ``churned`` is the observed label and does not
    affect the prediction. The model is trained on all users at ``training_snapshots`` earlier cutoffs, one horizon
    apart.
    """
    daily_totals = usage.identified().totals(USER, BUSINESS_DATE)
    age = F.col("age")
    history_age = F.when(age >= 0, age)
    examples = (
        expand_to_snapshots(daily_totals, cutoff, horizon, training_snapshots)
        .groupBy(USER, SNAPSHOT)
        .agg(
            F.min(history_age).alias("idle_days"),
            F.max(history_age).alias("tenure"),
            F.count(history_age).alias("active_days"),
            *(
                F.count_if(history_age < days).alias(f"active_in_{days}")
                for days in _WINDOW_DAYS
            ),
            F.sum(F.when(history_age < RECENT_DAYS, F.col("total_hours"))).alias(
                "recent_hours"
            ),
            (F.min(age) >= 0).cast("int").alias("churned"),
        )
        .where(F.col("idle_days") < RECENT_DAYS)
    )
    # Scale idle days by the user's visit frequency: inactivity is a stronger churn signal for frequent users.
    missed_visits = (
        F.col("idle_days")
        * F.col("active_days")
        / (F.col("tenure") - F.col("idle_days") + 7)
    )
    measures = [
        "idle_days",
        "tenure",
        "active_days",
        *(f"active_in_{days}" for days in _WINDOW_DAYS),
        "recent_hours",
    ]
    features = [F.log1p(measure) for measure in (*measures, missed_visits)]
    return predict(examples, features, "churned", "churn_probability").select(
        USER, "churn_probability", "churned"
    )
