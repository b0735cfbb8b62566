"""User segmentation by recency, frequency and hours."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.concurrency import run_concurrently
from earmark.functions.measures import round_hours
from earmark.operators.quantiles import exact_quantiles
from earmark.schema import USER
from earmark.sources.scratch import materialize

_QUINTILES = [Fraction(i, 5) for i in range(1, 5)]


def assign_quintile_segments(users: DataFrame) -> DataFrame:
    """Score each user with a non-null id and last date from 1 to 5 on recency, frequency and hours.

    ``users`` must have the columns ``last_date``, ``active_days`` and ``total_hours``, as in the user mart.

    A score is 1 plus the number of whole fifths of the users that have a strictly smaller value, so ties get the
    same score. This equals the number of exact quintile boundaries below the value, which avoids a global sort.
    """
    measures = materialize(
        users.where(F.col(USER).isNotNull() & F.col("last_date").isNotNull()).select(
            USER,
            F.unix_date("last_date").alias("recency"),
            F.col("active_days").alias("frequency"),
            round_hours("total_hours").alias("hours"),
        ),
        "user-measures",
    )
    quintiles = run_concurrently(
        measures.sparkSession,
        lambda name: exact_quantiles(measures, name, _QUINTILES),
        measures.columns[1:],
    )
    scores = {
        f"{name}_score": 1 + sum((F.col(name) > bound).cast("int") for bound in bounds)
        for name, bounds in quintiles.items()
    }
    return measures.withColumns(scores).select(
        USER, *scores, F.concat_ws("", *scores).alias("segment")
    )
