"""Distributed quantiles that avoid collecting a group's values in a single task.

The quantile for a fraction ``q`` of ``n`` values is discrete: it is the value at ascending position ``ceil(q * n)``.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum row count for Spark's exact percentile, which holds all values in a single task.
MAX_SINGLE_TASK_ROWS = 100_000

_PIVOT_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[Fraction],
    max_single_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> list[float | None]:
    """Compute exact quantiles of a NaN-free numeric column, ignoring nulls. All are ``None`` if it has no values."""
    values = df.select(F.col(column).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )
    count = values.count()
    if not count:
        return [None] * len(fractions)
    positions = [max(1, math.ceil(fraction * count)) for fraction in fractions]
    values_by_position = _find_values_at_positions(
        values, count, set(positions), max_single_task_rows
    )
    return [values_by_position[position] for position in positions]


def _find_values_at_positions(
    values: DataFrame, count: int, positions: Collection[int], max_single_task_rows: int
) -> dict[int, float]:
    """Find the values at the given ascending ``positions`` among ``count`` values by recursive selection.

    A quantile sketch picks pivots just below and above each position. Exact counts then show whether the position
    falls on a pivot or in the interval between two, and only those intervals are searched further. An interval holds
    about 1 in 2,000 values, so even a trillion values take three steps. An inaccurate sketch only affects run time.
    """
    if count <= max_single_task_rows:
        midpoints = [(position - 0.5) / count for position in positions]
        percentile_exprs = [
            f"percentile_disc({midpoint!r}D) WITHIN GROUP (ORDER BY value)"
            for midpoint in midpoints
        ]
        return dict(zip(positions, values.selectExpr(*percentile_exprs).first()))

    margin = 2 / _PIVOT_ACCURACY
    pivot_fractions = [
        min(1.0, max(0.0, position / count + delta))
        for position in positions
        for delta in (-margin, margin)
    ]
    pivots = sorted(
        set(
            values.select(
                F.percentile_approx("value", pivot_fractions, _PIVOT_ACCURACY)
            ).first()[0]
        )
    )
    # Segment IDs alternate: an even ID is an interval between pivots, and 2 * i + 1 is pivot i itself.
    value = F.col("value")
    segment = sum(
        (value >= pivot).cast("int") + (value > pivot).cast("int") for pivot in pivots
    )

    values_by_position, offset = {}, 0
    for segment_id, size in sorted(values.groupBy(segment).count().collect()):
        local_positions = {
            position - offset
            for position in positions
            if offset < position <= offset + size
        }
        if local_positions and segment_id % 2:
            values_by_position.update(
                {
                    offset + position: pivots[segment_id // 2]
                    for position in local_positions
                }
            )
        elif local_positions:
            local_values = _find_values_at_positions(
                values.where(segment == segment_id),
                size,
                local_positions,
                max_single_task_rows,
            )
            values_by_position.update(
                {
                    offset + position: selected
                    for position, selected in local_values.items()
                }
            )
        offset += size
    return values_by_position


def histogram_quantiles(
    bins: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Mark the bins where each group's cumulative weight reaches the given fractions of its total.

    Adds one column per entry of ``fractions``, holding ``value_col`` from that bin onwards and null before it, so its
    minimum within a group is the quantile. A group's bins are processed in one task, so their number must be bounded.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy(value_col)
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = bins.withColumns(
        {
            "_reached": F.sum(weight_col).over(cumulative_window),
            "_all": F.sum(weight_col).over(total_window),
        }
    )
    quantile_cols = {
        name: F.when(F.col("_reached") >= F.col("_all") * fraction, F.col(value_col))
        for name, fraction in fractions.items()
    }
    return with_totals.withColumns(quantile_cols).drop("_reached", "_all")


def approx_weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute each group's total weight and approximate quantiles, weighting rows by ``weight_col``.

    Spark's sketch does not support weights, and replicating rows could cause unbounded fan-out. Instead, rows of equal
    weight share a sketch, each sketch is sampled at evenly spaced ranks, and the samples form a small weighted
    histogram. The sketch and the sampling each contribute less than half of ``rank_error``.
    """
    num_points = math.ceil(1.25 / rank_error)
    ranks = ", ".join(f"{(index + 0.5) / num_points!r}D" for index in range(num_points))
    sketch = F.percentile_approx(
        value_col, F.expr(f"array({ranks})"), math.ceil(5 / rank_error)
    )
    sketches = df.groupBy(*group_cols, weight_col).agg(
        sketch.alias("_points"), F.sum(weight_col).alias("_weight")
    )
    bins = sketches.select(
        *group_cols, "_weight", F.posexplode("_points").alias("_index", value_col)
    )
    return (
        histogram_quantiles(bins, group_cols, value_col, "_weight", fractions)
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(F.col("_index") == 0, F.col("_weight"))).alias(weight_col),
            *(F.min(name).alias(name) for name in fractions),
        )
    )
