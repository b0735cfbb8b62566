"""Generic table profiling: size, schema, null counts, duplicate keys and sample rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import percent
from earmark.operators.frames import unpivot_values
from earmark.operators.joins import null_safe_semi_join
from earmark.operators.sieve import bloom_filter_rows
from earmark.sources.scratch import materialize

PREVIEW_ROWS = 5


def describe_table(
    df: DataFrame, table_name: str, row_count: DataFrame | None = None
) -> DataFrame:
    """Return one row per column with its position and data type, plus the table's column and row counts.

    Pass a precomputed ``row_count`` (a DataFrame with one row and one column) to skip counting the rows.
    """
    row_count = df.select(F.count("*")) if row_count is None else row_count
    column_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return row_count.toDF("row_count").select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*column_structs)),
        F.lit(len(df.columns)).alias("column_count"),
        "row_count",
    )


def build_null_checks(df: DataFrame) -> dict[str, Column]:
    """Return an is-null predicate for each column. NaN and empty strings do not count as null."""
    return {
        column: F.isnull("`" + column.replace("`", "``") + "`") for column in df.columns
    }


def count_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the null count and percentage for each column that contains nulls, in a single pass."""
    null_counts = {
        column: F.count_if(is_null) for column, is_null in build_null_checks(df).items()
    }
    return (
        df.select(
            F.count("*").alias("row_count"),
            unpivot_values(null_counts, "column_name", "null_count"),
        )
        .where(F.col("null_count") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "null_count",
            percent(F.col("null_count"), F.col("row_count")).alias("null_percent"),
        )
    )


def list_violations(
    df: DataFrame, table_name: str, violation_counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate ``violation_counts`` in a single pass, returning one row per (check, column) with a nonzero count."""
    findings = (
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            count.alias("violations"),
        )
        for (check, column), count in violation_counts.items()
    )
    return (
        df.select(F.array(*findings).alias("findings"))
        .select(F.lit(table_name).alias("table_name"), F.inline("findings"))
        .where(F.col("violations") > 0)
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of ``key``, treating nulls as equal."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key)
    )


def describe_duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return total and distinct row counts for each duplicate key. One distinct row means exact duplicates.

    Duplicates are first detected from the key column alone, so only the affected rows are shuffled and compared.
    """
    keys = materialize(repeated_keys(df, key), "repeated-keys")
    duplicate_rows = null_safe_semi_join(bloom_filter_rows(df, keys), keys).select(
        F.struct("*").alias("row")
    )
    return (
        duplicate_rows.groupBy("row")
        .count()
        .groupBy(F.col("row")[key].cast("string").alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def first_rows(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first ``count`` rows ordered by all columns, nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(count)
