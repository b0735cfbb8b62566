"""Small helpers for reshaping and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def unpivot_values(
    values: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator column that unpivots each row into one ``(label_col, value_col)`` row per entry of ``values``."""
    entries = (
        F.struct(F.lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    )
    return F.inline(F.array(*entries))


def add_line_numbers(report: DataFrame) -> DataFrame:
    """Add a 1-based ``line_number`` column to a small, sorted report."""
    return report.coalesce(1).withColumn(
        "line_number", (F.monotonically_increasing_id() + 1).cast("int")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by input bytes and would coalesce this small input into too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
