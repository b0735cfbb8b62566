"""Each user's top value by hours for any dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import round_hours
from earmark.operators.ranking import top_per_group
from earmark.preparation.usage import Usage
from earmark.schema import USER


def get_top_values(usage: Usage, dimensions: Sequence[str]) -> DataFrame:
    """Return the value with the most hours (as a string) and its total hours, per user and dimension.

    Null is ranked like any other value. Ties are broken by value in ascending order, nulls last.
    """
    totals = (
        usage.user_tallies_by(dimensions)
        .groupBy(USER, "dimension", F.col("value").alias("top_value"))
        .agg(F.sum("total_hours").alias("top_hours"))
    )
    order_by = [round_hours("top_hours").desc(), F.col("top_value").asc_nulls_last()]
    return top_per_group(totals, [USER, "dimension"], order_by, 1, "rank").drop("rank")
