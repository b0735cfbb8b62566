"""Forecast daily hours as a recent level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import date_literal
from earmark.functions.measures import total
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE
from earmark.sources.scratch import materialize

# Level weights for the last four weeks, most recent first. Using whole weeks cancels out day-of-week seasonality.
WEEK_WEIGHTS = (8, 4, 2, 1)


def forecast_hours(
    usage: Usage,
    series_col: str,
    cutoff: date | str,
    horizon: int,
    active_within: int | None = None,
) -> DataFrame:
    """Forecast daily hours for the ``horizon`` days after ``cutoff``, for each non-null value of ``series_col``.

    A series is included if it has a catalog-matched session on or before the cutoff, within the last ``active_within``
    days if set. The level is estimated per series. Day-of-week seasonality is pooled, since most series are too sparse
    to estimate it. ``actual_hours`` is the observed value for the day and does not affect the forecast.
    """
    age, hours = F.col("age"), F.col("total_hours")
    in_history = age.between(0, 7 * len(WEEK_WEIGHTS) - 1)
    weight = F.get(F.lit(list(WEEK_WEIGHTS)), (age / 7).cast("int")) / (
        7 * sum(WEEK_WEIGHTS)
    )
    summaries = (
        usage.tallies(series_col, BUSINESS_DATE)
        .withColumn("age", F.datediff(date_literal(cutoff), BUSINESS_DATE))
        .where(F.col(series_col).isNotNull() & (age >= -horizon))
        .groupBy(series_col)
        .agg(
            F.min(F.when(age >= 0, age)).alias("idle_days"),
            total(F.when(in_history, hours * weight)).alias("level"),
            # Element i corresponds to the weekday of cutoff + (i + 1) days.
            F.array(
                *(
                    total(F.when(in_history & (age % 7 == 6 - i), hours))
                    for i in range(7)
                )
            ).alias("by_weekday"),
            F.array(
                *(total(F.when(age == -1 - i, hours)) for i in range(horizon))
            ).alias("actuals"),
        )
    )
    idle_days = F.col("idle_days")
    summaries = materialize(
        summaries.where(
            idle_days < active_within if active_within else idle_days.isNotNull()
        ),
        "series",
    )

    weekday_totals = summaries.select(
        *(total(F.col("by_weekday")[i]) for i in range(7))
    ).first()
    seasonality = F.lit(
        [
            7 * value / sum(weekday_totals) if sum(weekday_totals) else 1.0
            for value in weekday_totals
        ]
    )
    return summaries.select(
        series_col, "level", F.posexplode("actuals").alias("index", "actual_hours")
    ).select(
        series_col,
        F.date_add(date_literal(cutoff), F.col("index") + 1).alias("forecast_date"),
        (F.col("level") * F.get(seasonality, F.col("index") % 7)).alias(
            "forecast_hours"
        ),
        "actual_hours",
    )
