"""Skew-resistant relational operations for corpora where a single key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.llm.expressions import typed_literal, unit_hash
from earmark.operators.frames import get_shuffle_partitions
from earmark.sources.scratch import materialize

# Broadcast threshold. With a few fixed-width columns, a hash table of this many rows takes tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Maximum number of hot keys salted per join. Any other key holds at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 50_000

MAX_CLASSES = 10_000

_ROWS_PER_SALT = 128
_SPLITS_PER_PARTITION = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory, clean up its shuffle files, and return the stored DataFrame.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step pipeline over a corpus
    would need disk space for all of its shuffles at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized, fixed-width DataFrame is small enough, otherwise a sort-merge join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, salting hot keys to avoid skew.

    ``lookup_df`` must be materialized and have one row per fixed-width key, with that key's row count in ``rows``
    in its ``weight`` column. Rows with a hot key are spread across tasks by a hash of ``salt_by``, and the matching
    lookup rows are replicated for each salt.
    """
    max_salts = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_keys = (
        lookup_df.where(F.col(weight) > _ROWS_PER_SALT)
        .orderBy(F.desc(weight), *join_keys)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_key = F.least(F.ceil(F.col(weight) / _ROWS_PER_SALT), F.lit(max_salts))
    hot_keys = F.broadcast(
        hot_keys.select(*join_keys, salts_per_key.cast("int").alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*salt_by), salt_count).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted_df = (
        rows.join(hot_keys, list(join_keys), "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys, list(join_keys), "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")


def add_running_total(
    rows: DataFrame,
    group_col: str,
    position_col: str,
    amount: Column,
    output_col: str,
    *,
    ties_together: bool = False,
) -> DataFrame:
    """Add the running total of ``amount`` per non-null ``group_col``, ordered by a ``position_col`` from 0 to 1.

    Positions are split into range buckets that are summed in parallel, and only the bucket totals are combined. A
    group of any size is therefore spread across tasks, provided that its positions are well distributed. With
    ``ties_together``, tied rows all get the total that includes every one of them.
    """
    num_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn("_cell", F.floor(F.col(position_col) * num_buckets))
    bucket_totals = bucketed.groupBy(group_col, "_cell").agg(
        F.sum(amount).alias("_sum")
    )
    bucket_offset = F.sum("_sum").over(
        Window.partitionBy(group_col).orderBy("_cell")
    ) - F.col("_sum")
    offsets = bucket_totals.select(group_col, "_cell", bucket_offset.alias("_offset"))
    window = Window.partitionBy(group_col, "_cell").orderBy(position_col)
    if not ties_together:
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = bucketed.withColumn(output_col, F.sum(amount).over(window)).join(
        offsets, [group_col, "_cell"], "left"
    )
    return totals.select(
        *rows.columns, (F.col(output_col) + F.col("_offset")).alias(output_col)
    )


def sample_balanced(examples: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``examples``, with an equal quota for each non-null label.

    Rows are selected by a hash of the other columns, so the sample is deterministic and independent of partitioning.
    If the labels come from a join, rows that cannot be sampled under any label are filtered out before the join and
    are never shuffled.
    """
    label = F.col(label_col).cast("string")
    class_counts = dict(
        examples.where(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    row_hash = unit_hash(*examples.drop(label_col).columns)
    quota = max_rows / max(len(class_counts), 1)
    expected_rank = row_hash * F.try_element_at(
        typed_literal(class_counts, "map<string, long>"), label
    )
    candidates = examples.where(
        row_hash * min(class_counts.values(), default=0) < quota
    )
    return (
        candidates.where(expected_rank < quota)
        .distinct()
        .orderBy(expected_rank, label)
        .limit(max_rows)
    )
