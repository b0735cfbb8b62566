import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from earmark.operators.joins import (
    DimensionJoin,
    adaptive_skew_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from earmark.operators.quantiles import approx_weighted_quantiles, exact_quantiles
from earmark.operators.ranking import leader, number_rows, successive_values
from tests.comparison import assert_same_rows, final_plan, rows_of
from tests.samples import plain_frame


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Dimension table with keys 0-899, where keys 0-99 appear twice."""
    return spark.range(1000).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("value")
    )


def dimension_join(facts, dimension, how="inner"):
    return DimensionJoin(facts, dimension, "key")(facts, dimension, how, salt_by=["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, facts, dimension, how):
    assert_same_rows(
        dimension_join(facts, dimension, how), facts.join(dimension, "key", how)
    )


def test_salting_spreads_hot_keys_evenly(no_broadcast, configure, facts, dimension):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = dimension_join(facts, dimension, "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_dimension_is_broadcast_only_within_threshold(configure, facts, dimension):
    assert DimensionJoin(facts, dimension, "key").broadcasts(dimension)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1kb"})
    assert "Broadcast" not in final_plan(dimension_join(facts, dimension))


def test_unique_join_keys_skip_hot_key_detection(no_broadcast, facts, dimension):
    unreadable_df = facts.where(F.raise_error("the facts were scanned").isNull())
    totals_df = facts.groupBy("key").count()
    joined_df = DimensionJoin(unreadable_df, dimension, "key")(
        totals_df, dimension, salt_by=["key"]
    )
    assert_same_rows(joined_df, totals_df.join(dimension, "key"))


def test_adaptive_skew_join_splits_skewed_partitions_between_aggregations(
    no_broadcast, configure, facts
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
        }
    )
    totals_df = facts.groupBy("key").count()
    plain_df, adaptive_df = (
        joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")).alias("sum"))
        for joined_df in (
            facts.join(totals_df, "key"),
            adaptive_skew_join(facts, totals_df, ["key"]),
        )
    )
    assert "skew=true" not in final_plan(plain_df)
    assert "skew=true" in final_plan(adaptive_df)
    assert_same_rows(adaptive_df, plain_df)


def test_null_safe_semi_and_anti_joins_match_null_keys(spark):
    df = plain_frame(
        spark, "a string, b int", [("x", 1), (None, 1), (None, None), ("", 0)]
    )
    keys_df = plain_frame(spark, "a string, b int", [(None, None), ("x", 1), ("x", 1)])
    assert rows_of(null_safe_semi_join(df, keys_df)) == [("x", 1), (None, None)]
    assert rows_of(null_safe_anti_join(df, keys_df)) == [("", 0), (None, 1)]


def test_leader_allows_null_but_breaks_ties_nulls_last(spark):
    rows = [
        (1, None, 2.0),
        (1, "a", 1.0),
        (2, None, 1.0),
        (2, "b", 1.0),
        (2, "a", 1.0),
        (3, "b", 0.0),
        (3, "a", -0.0),
    ]
    grouped = plain_frame(spark, "id int, value string, weight double", rows).groupBy(
        "id"
    )
    assert rows_of(grouped.agg(leader(F.col("value"), F.col("weight")))) == [
        (1, None),
        (2, "a"),
        (3, "a"),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaabc"), rng.randrange(5), id) for id in range(2000)]
    expected = []
    for group in "abc":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, position) for position, row in enumerate(group_rows, start=1)
        ]
    df = plain_frame(spark, "grp string, score int, id int", rows)
    assert rows_of(
        number_rows(df, "grp", [F.desc("score"), "id"], "position")
    ) == sorted(expected)


def test_successive_values_span_partitions_but_not_groups(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)
    rows = [
        (rng.choice("abbbbbbc"), rng.choice([1, 2, None]), id) for id in range(2000)
    ] + [("alone", 1, -1)]
    ordered = sorted(rows, key=lambda row: (row[0], row[1] or math.inf, row[2]))
    expected = [
        (row[0], row[2], next_row[2])
        for row, next_row in zip(ordered, ordered[1:])
        if row[0] == next_row[0]
    ]
    df = plain_frame(spark, "grp string, day int, id int", rows)
    assert rows_of(
        successive_values(df, "grp", [F.asc_nulls_last("day"), "id"], "id")
    ) == sorted(expected)


@pytest.mark.parametrize(
    "values",
    [
        [random.Random(seed).lognormvariate(0, 3) for seed in range(30_001)],
        [float(i % 3) for i in range(1000)],
        [-math.inf, -1e300, 0.0, 5e-324, 1.0, math.inf],
        [7.0],
    ],
    ids=["spread", "repeated", "extreme", "single"],
)
@pytest.mark.parametrize("in_one_task", [4, 100_000])
def test_exact_quantiles_match_sorting(spark, values, in_one_task):
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    df = plain_frame(spark, "value double", [(value,) for value in [*values, None]])
    expected = [
        sorted(values)[math.ceil(probability * len(values)) - 1]
        for probability in probabilities
    ]
    assert exact_quantiles(df, "value", probabilities, in_one_task) == expected


def test_weighted_quantiles_stay_within_rank_error(spark):
    rng = random.Random(2)
    rows = [
        (None, value, 40 if value > 0.95 else 1)
        for value in (rng.random() for _ in range(30_000))
    ]
    df = plain_frame(spark, "grp string, value double, weight long", rows)
    result = approx_weighted_quantiles(
        df, ["grp"], "value", "weight", {"low": 0.1, "high": 0.9}, 0.001
    ).first()
    expanded = sorted(value for _, value, weight in rows for _ in range(weight))
    assert result.weight == len(expanded)
    for estimate, probability in ((result.low, 0.1), (result.high, 0.9)):
        lower_bound, upper_bound = (
            expanded[int((probability + error) * len(expanded))]
            for error in (-0.001, 0.001)
        )
        assert lower_bound <= estimate <= upper_bound and estimate in expanded
