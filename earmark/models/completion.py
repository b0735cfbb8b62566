"""Completion prediction for titles in progress."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import completion_fraction
from earmark.models.outcomes import SNAPSHOT, expand_to_snapshots, predict
from earmark.preparation.catalog import COPIES
from earmark.preparation.usage import Usage
from earmark.schema import DURATION, HOURS, TITLE, USER

RECENT_DAYS = 14

# Offset added to hours before the log transform to avoid log(0).
_HOURS_FLOOR = 0.01


def completion_chance(
    usage: Usage, cutoff: date | str, horizon: int = 14, training_snapshots: int = 2
) -> DataFrame:
    """Predict the probability that a user completes a title within ``horizon`` days after ``cutoff``.

    Only unfinished titles played in the two weeks up to ``cutoff`` are scored. ``completed`` is the observed label and
    does not affect the prediction. The model is trained on all titles in progress at ``training_snapshots`` earlier
    cutoffs, one horizon apart.
    """
    history_age = F.when(F.col("age") >= 0, F.col("age"))
    hours = F.col(HOURS)
    pairs = (
        expand_to_snapshots(
            usage.identified().sessions, cutoff, horizon, training_snapshots
        )
        .groupBy(USER, TITLE, SNAPSHOT)
        .agg(
            F.min(history_age).alias("idle_days"),
            F.max(history_age).alias("days_since_start"),
            F.count(history_age).alias("sessions"),
            F.sum(F.when(history_age.isNotNull(), hours)).alias("hours_so_far"),
            F.sum(F.when(history_age < RECENT_DAYS, hours)).alias("recent_hours"),
            F.sum(hours).alias("final_hours"),
        )
        .where(F.col("idle_days") < RECENT_DAYS)
    )
    duration, copies = F.col(DURATION), F.col(COPIES)
    progress, end_progress = (
        completion_fraction(F.col(c) * copies, duration)
        for c in ("hours_so_far", "final_hours")
    )
    in_progress = usage.join_titles(
        pairs, usage.catalog.lengths(), salt_by=[USER]
    ).where(progress < 1)
    examples = in_progress.withColumn("completed", (end_progress >= 1).cast("int"))

    # Cap infinite durations so the log transform stays finite.
    length = F.least(duration, F.lit(sys.float_info.max))
    features = [
        progress,
        *(
            F.log(value + _HOURS_FLOOR)
            for value in (length, length * (1 - progress), F.col("recent_hours"))
        ),
        *map(F.log1p, ("idle_days", "days_since_start", "sessions")),
    ]
    predictions = predict(examples, features, "completed", "completion_probability")
    return predictions.select(USER, TITLE, "completion_probability", "completed")
