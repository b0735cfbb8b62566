"""Bucketing that shuffles rows once and reuses the partitioning in later steps.

Aggregations that also group by the bucket need no further shuffle, and joins shuffle the lookup side to the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from earmark.operators.frames import get_shuffle_partitions, union_all
from earmark.operators.joins import count_with_hot_keys, estimate_size_bytes

BUCKET = "_bucket"

# A hot key's buckets hash to arbitrary partitions, so each must be a small fraction of a partition to balance the load.
_HOT_BUCKETS_PER_PARTITION = 16

# With this many candidate bucket ids per partition, each partition almost certainly gets one. If not, it stays empty.
_TRIES_PER_PARTITION = 32

# A table up to this size is too small for any key to overload a task.
_TRIFLING_BYTES = 2**20


@dataclass(frozen=True)
class BucketLayout:
    """A distribution of rows by ``key`` across ``width`` partitions, each holding one bucket id from ``numbers``.

    Rows whose key hash is in ``hot`` are salted by the ``spread_by`` columns across many additional buckets, all
    with negative ids.
    """

    key: str
    width: int
    numbers: Sequence[int]
    hot: Sequence[int] = ()
    spread_by: Sequence[str] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, spread_by: Sequence[str], rows_per_task: int
    ) -> BucketLayout:
        """Build a layout for ``rows``, counting them and detecting hot keys unless the input is very small."""
        count, hot_hashes = (
            count_with_hot_keys(rows, key)
            if estimate_size_bytes(rows) > _TRIFLING_BYTES
            else (0, [])
        )
        return replace(
            cls.for_count(rows.sparkSession, key, count, rows_per_task),
            hot=hot_hashes,
            spread_by=spread_by,
        )

    @classmethod
    def for_count(
        cls, spark: SparkSession, key: str, count: int, rows_per_task: int
    ) -> BucketLayout:
        """Build a layout for ``count`` rows with no hot keys. Larger inputs get more partitions to avoid spills."""
        num_partitions = max(
            get_shuffle_partitions(spark), math.ceil(count / rows_per_task)
        )
        candidate_ids = spark.range(
            0, _TRIES_PER_PARTITION * num_partitions, numPartitions=1
        ).select(F.col("id").cast("int"))
        bucket_ids = candidate_ids.groupBy(F.pmod(F.hash("id"), num_partitions)).agg(
            F.min("id")
        )
        return cls(
            key,
            num_partitions,
            sorted(bucket_id for _, bucket_id in bucket_ids.collect()),
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a ``BUCKET`` column with each row's bucket id."""
        bucket_ids = F.expr(f"array({', '.join(map(str, self.numbers))})")
        bucket = bucket_ids[F.pmod(F.xxhash64(self.key), len(self.numbers)).cast("int")]
        if self.hot:
            salted_bucket = -1 - F.pmod(
                F.xxhash64(self.key, *self.spread_by),
                _HOT_BUCKETS_PER_PARTITION * self.width,
            )
            bucket = F.when(
                F.xxhash64(self.key).isin(*self.hot), salted_bucket
            ).otherwise(bucket)
        return rows.withColumn(BUCKET, bucket.cast("int"))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add a ``BUCKET`` column and repartition by it."""
        # Sorting puts rows with the same key together, so the shuffle data compresses much better.
        return self.label(
            rows.sortWithinPartitions(self.key, *self.spread_by)
        ).repartition(self.width, BUCKET)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        asking: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Run an ``inner`` or ``left`` join to a ``lookup`` with few rows per key, without reshuffling ``rows``.

        ``asking`` holds the (bucket, key) pairs to look up. Each pair receives its lookup rows once, so a hot key
        is replicated at most once per bucket.
        """
        # Arrays take the most space. Sorting by them first puts similar values together, which improves compression.
        fields = sorted(
            lookup.drop(key).schema,
            key=lambda field: not isinstance(field.dataType, ArrayType),
        )
        entry_list = F.collect_list(F.struct(*(field.name for field in fields)))
        entries_by_key = lookup.groupBy(key).agg(entry_list.alias("_answer"))
        buckets_by_key = asking.groupBy(key).agg(F.collect_set(BUCKET).alias("_askers"))
        matched = buckets_by_key.join(entries_by_key.hint("merge"), key).withColumn(
            "_text", F.col("_answer").cast("string")
        )
        replicated = matched.sortWithinPartitions("_text").select(
            F.explode("_askers").alias(BUCKET), key, "_answer"
        )
        return _join_bucket_entries(
            rows, replicated.repartition(self.width, BUCKET), key, how
        )

    def per_key(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to bucketed rows, shuffling only the hot keys.

        Every step of ``transform`` must group by the columns passed to it.
        """
        if not self.hot:
            return transform(rows, [self.key, BUCKET]).drop(BUCKET)
        is_salted = F.col(BUCKET) < 0
        unsalted_result = transform(rows.where(~is_salted), [self.key, BUCKET]).drop(
            BUCKET
        )
        return unsalted_result.unionByName(
            transform(rows.where(is_salted).drop(BUCKET), [self.key])
        )


def colocated_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join without a shuffle. ``lookup`` must be bucketed like ``rows``, with one row per key in each bucket."""
    entry_list = F.array(F.struct(*lookup.drop(BUCKET, key).columns))
    return _join_bucket_entries(
        rows, lookup.select(BUCKET, key, entry_list.alias("_answer")), key, "inner"
    )


def _join_bucket_entries(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join each row to every entry of the ``_answer`` array with the same bucket and key."""
    lookup_first_window = (
        Window.partitionBy(key, BUCKET)
        .orderBy("_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
    return (
        union_all([rows.withColumn("_asks", F.lit(True)), lookup], fill_missing=True)
        .withColumn("_answer", F.first("_answer").over(lookup_first_window))
        .where("_asks")
        .select(*rows.columns, inline_fn("_answer"))
    )
