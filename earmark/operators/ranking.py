"""Ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only a few rows per task.
    This holds for limits below ``spark.sql.optimizer.windowGroupLimitThreshold``; for larger limits, use
    :func:`number_rows`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1, without shuffling a whole group into one task.

    Rows are range-partitioned evenly and numbered within each partition. Only the per-partition row counts are
    combined, to compute each partition's offset. ``order_by`` must not produce ties.
    """
    partitioned = _range_partition_and_sort(df, group_col, order_by)
    partition_stats = partitioned.groupBy(group_col, "_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_slice")
    )
    offsets = partition_stats.select(
        group_col, "_slice", (last_row_number - F.col("last_serial")).alias("_shift")
    )
    with_offsets = partitioned.join(offsets, [group_col, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def running_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace the non-null ``value_cols`` with their inclusive cumulative sums within each non-null group.

    As in :func:`number_rows`, only per-partition totals are combined in one task. ``order_by`` must not produce ties.
    """
    partitioned = _range_partition_and_sort(df, group_col, order_by)
    totals = partitioned.groupBy(group_col, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    preceding_sums = F.struct(
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in value_cols
        )
    )
    offsets = totals.select(group_col, "_slice", preceding_sums.alias("_before"))
    partition_window = Window.partitionBy(group_col, "_slice").orderBy("_serial")
    sums = {
        name: F.sum(name).over(partition_window) + F.col("_before")[name]
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [group_col, "_slice"])
        .withColumns(sums)
        .select(*df.columns)
    )


def successive_values(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Pair the non-null ``value_col`` of consecutive rows in each group as ``current`` and ``following``.

    Rows are range-partitioned evenly, so a skewed group is spread over many tasks. Only the boundary rows are then
    combined, to link adjacent partitions. ``order_by`` must not produce ties.
    """
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    pairs = _range_partition_and_sort(df, group_col, order_by).select(
        group_col,
        "_slice",
        F.col(value_col).alias("current"),
        F.lead(value_col).over(partition_window).alias("following"),
        F.first(value_col).over(partition_window).alias("opens_slice"),
    )
    next_partition_first_value = F.lead("opens_slice").over(
        Window.partitionBy(group_col).orderBy("_slice")
    )
    boundary_pairs = pairs.where(F.col("following").isNull()).withColumn(
        "following", next_partition_first_value
    )
    return (
        pairs.unionByName(boundary_pairs)
        .where(F.col("following").isNotNull())
        .select(group_col, "current", "following")
    )


def _range_partition_and_sort(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, add a partition ID (``_slice``) and row ID (``_serial``), and materialize to keep both stable."""
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols), "slices")


def leader(value: Column, weight: Column, among: Column | None = None) -> Column:
    """Build an argmax aggregate: the ``value`` with the highest ``weight``, optionally filtering rows by ``among``.

    A null value can be selected. Ties resolve to the smallest value, nulls last. Unlike a window function, this
    supports partial aggregation before the shuffle.
    """
    sort_key = F.struct(
        (-weight).alias("weight"), value.isNull().alias("missing"), value.alias("value")
    )
    return F.min(sort_key if among is None else F.when(among, sort_key))["value"]
