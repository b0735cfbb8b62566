"""Joins that handle key skew on the left side."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from earmark.operators.frames import get_shuffle_partitions

# A key with at least this share of the rows is hot, so there are at most 200 hot keys.
HOT_KEY_SHARE = 0.005

# Salts hash to arbitrary partitions, so each must be a small fraction of a partition to balance the load.
_SALTS_PER_PARTITION = 32

# Approximate ratio of a nested value's in-memory size to its string length, due to offsets and padding.
_NESTED_OVERHEAD = 4

_ROUTE, _SALT = "_route", "_salt"


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return reduce(
        and_,
        (
            F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def null_safe_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality."""
    return _filter_by_keys(rows, keys_df, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`null_safe_semi_join`."""
    return _filter_by_keys(rows, keys_df, "left_anti")


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return rows.alias("kept").join(
        keys_df.alias("listed"),
        null_safe_join_condition("kept", "listed", keys_df.columns),
        how,
    )


def adaptive_skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step relies on the
    join's partitioning. Aggregating by the join key before or after the join silently disables this. Adding the
    keys' hash as an extra join key forces dedicated shuffles without changing the result. Spark still broadcasts
    a side that it considers small enough.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn(_ROUTE, key_hash)
        .join(lookup.withColumn(_ROUTE, key_hash), [_ROUTE, *keys], how)
        .drop(_ROUTE)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold`` in memory. This runs a job to measure it.

    Spark's own estimate starts from compressed files and ignores rows that a generator adds.
    """
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("long")
    for index, field in enumerate(df.schema):
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(df[index]))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(
                _NESTED_OVERHEAD * F.octet_length(df[index].cast("string")).cast("long")
            )
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is based on file sizes. This does not run a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast_by_estimate(df: DataFrame, size_factor: int = 1) -> bool:
    """Check whether Spark's size estimate for ``df``, multiplied by ``size_factor``, is within the broadcast threshold."""
    return size_factor * estimate_size_bytes(df) <= _get_broadcast_threshold(
        df.sparkSession
    )


def get_hot_key_shares(rows: DataFrame, key: str) -> dict[int, float]:
    """Map the hash of each hot key, including null, to its share of the rows."""
    return dict(
        _compute_key_shares(rows, key)
        .where(F.col("share") >= HOT_KEY_SHARE)
        .drop("count")
        .collect()
    )


def count_with_hot_keys(rows: DataFrame, key: str) -> tuple[int, list[int]]:
    """Return the row count and the hashes of the hot keys, including null, in a single pass."""
    hot_hash = F.when(F.col("share") >= HOT_KEY_SHARE, F.col(key))
    return tuple(
        _compute_key_shares(rows, key)
        .select(F.zeroifnull(F.sum("count")), F.collect_list(hot_hash))
        .first()
    )


def _compute_key_shares(rows: DataFrame, key: str) -> DataFrame:
    counts = rows.groupBy(F.xxhash64(key).alias(key)).count()
    return counts.withColumn(
        "share", F.col("count") / counts.select(F.sum("count")).scalar()
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


class DimensionJoin:
    """Joins DataFrames derived from a ``facts`` table to lookups derived from a ``dimension`` table, on ``key``.

    A lookup is broadcast if its measured size is within the session's broadcast threshold. Larger lookups are
    shuffled: hot keys are salted to spread their rows across tasks, and their lookup rows are replicated per salt.
    """

    def __init__(self, facts: DataFrame, dimension: DataFrame, key: str) -> None:
        self._facts = facts
        self._dimension = dimension
        self._key = key
        self._measured: list[tuple[DataFrame, bool]] = []

    def for_facts(self, facts: DataFrame) -> DimensionJoin:
        """Return the same join for another fact table, sharing the cached lookup size checks."""
        join = DimensionJoin(facts, self._dimension, self._key)
        join._measured = self._measured
        return join

    def broadcasts(self, lookup: DataFrame) -> bool:
        """Check whether ``lookup`` is broadcast. It is measured once, or not at all if the dimension's files are large."""
        if not self._has_small_files:
            return False
        fits = next(
            (
                fits
                for cached_lookup, fits in self._measured
                if cached_lookup.sameSemantics(lookup)
            ),
            None,
        )
        if fits is None:
            fits = fits_broadcast(lookup)
            self._measured.append((lookup, fits))
        return fits

    @cached_property
    def _has_small_files(self) -> bool:
        return fits_broadcast_by_estimate(self._dimension)

    @cached_property
    def hot_shares(self) -> dict[int, float]:
        """A mapping from the hash of each hot key, including null, to its share of the fact rows."""
        return get_hot_key_shares(self._facts, self._key)

    def __call__(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        salt_by: Sequence[str],
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        The salt is a hash of the ``salt_by`` columns, which should vary within a key. They must not be floating-point
        sums: their last bits can change when recomputed after an executor loss, which would duplicate or drop rows.
        If ``rows`` is already unique by key, pass only the key as ``salt_by`` to skip salting and hot key detection.
        """
        if self.broadcasts(lookup):
            return rows.join(F.broadcast(lookup), self._key, how)
        # The merge hints prevent Spark from broadcasting based on its own size estimate.
        if set(salt_by) <= {self._key}:
            return rows.join(lookup.hint("merge"), self._key, how)
        salt_count = self._salt_count()
        salted = rows.withColumn(
            _SALT, F.pmod(F.xxhash64(*salt_by), salt_count).cast("int")
        )
        non_null_lookup = lookup.where(F.col(self._key).isNotNull())
        replicated = non_null_lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted.join(replicated.hint("merge"), [self._key, _SALT], how).drop(
            _SALT
        )

    def _salt_count(self) -> Column:
        """Return the number of salts for a row's key: proportional to its share if it is hot, otherwise 1."""
        key_hash = F.xxhash64(self._key)
        total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(
            self._facts.sparkSession
        )
        salt_counts = (
            F.when(key_hash == value, math.ceil(share * total_salts))
            for value, share in self.hot_shares.items()
        )
        return F.coalesce(*salt_counts, F.lit(1))
