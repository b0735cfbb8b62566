"""Check co-occurrence results against brute force, using low basket limits to exercise heavy-member handling."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from earmark.discovery.similarity import find_nearest_titles
from earmark.operators import cooccurrence
from earmark.operators.cooccurrence import (
    OverlapCriteria,
    find_nearest_items,
    find_overlapping_items,
)
from tests.brute_force import smallest_in_component
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import plain_frame


@pytest.fixture(scope="module")
def memberships():
    """Return skewed (member, item) pairs: many small baskets, a few medium ones, and three with nearly every item."""
    rng = random.Random(5)
    items = [f"i{i:03}" for i in range(120)]
    basket_sizes = [rng.randint(1, 6) for _ in range(60)] + [
        15,
        20,
        25,
        25,
        110,
        120,
        120,
    ]
    return [
        (f"m{member}", item)
        for member, basket_size in enumerate(basket_sizes)
        for item in rng.sample(items[: 30 if basket_size <= 6 else None], basket_size)
    ]


def brute_force(memberships, criteria):
    members = defaultdict(set)
    for member, item in memberships:
        members[item].add(member)
    pairs = (
        (a, b, len(members[a]), len(members[b]), len(members[a] & members[b]))
        for a, b in combinations(sorted(members), 2)
    )
    return [
        (a, b, size_a, size_b, overlap)
        for a, b, size_a, size_b, overlap in pairs
        if overlap >= criteria.min_shared
        and overlap / max(size_a, size_b) >= criteria.min_share
        and min(size_a, size_b) >= criteria.min_size
    ]


def compute_spark_overlaps(spark, memberships, criteria, basket_limit):
    memberships_df = plain_frame(spark, "who string, what string", memberships)
    return rows_of(
        find_overlapping_items(memberships_df, "who", "what", criteria, basket_limit)
    )


def select_top_neighbours(pairs, limit):
    neighbours = defaultdict(list)
    for a, b, size_a, size_b, overlap in pairs:
        cosine = round(overlap / math.sqrt(size_a * size_b), 9)
        neighbours[a].append((-cosine, b))
        neighbours[b].append((-cosine, a))
    return {item: sorted(candidates)[:limit] for item, candidates in neighbours.items()}


@pytest.mark.parametrize("basket_limit", [1, 10, 500])
@pytest.mark.parametrize(
    "wanted",
    [OverlapCriteria(2), OverlapCriteria(3, min_share=0.6, min_size=5)],
    ids=["by count", "by share"],
)
def test_finds_all_qualifying_pairs_with_exact_counts(
    spark, memberships, wanted, basket_limit
):
    expected = brute_force(memberships, wanted)
    assert (
        expected
        and compute_spark_overlaps(spark, memberships, wanted, basket_limit) == expected
    )


def compute_spark_rankings(spark, memberships, limit, basket_limit=500):
    memberships_df = plain_frame(spark, "who string, what string", memberships)
    ranked_df = find_nearest_items(
        memberships_df, "who", "what", limit, 2, basket_limit
    )
    neighbours = defaultdict(list)
    for item, _, neighbour, cosine in rows_of(
        ranked_df, "item", "rank", "partner", "cosine"
    ):
        neighbours[item].append((-round(cosine, 9), neighbour))
    return neighbours


@pytest.mark.parametrize("basket_limit", [3, 10, 50])
def test_pruning_preserves_top_neighbours(spark, memberships, basket_limit):
    expected = select_top_neighbours(brute_force(memberships, OverlapCriteria(2)), 3)
    assert compute_spark_rankings(spark, memberships, 3, basket_limit) == expected


@pytest.mark.parametrize("limit", [3, 10])
@pytest.mark.parametrize("load", [500, 501])
def test_rounding_ties_break_by_id_at_and_above_basket_limit(spark, load, limit):
    """Two users share a popular title and 20 others with near-equal audiences; larger audiences have smaller IDs."""
    sizes = {"A": 200_000} | {f"b{i:02}": 50_019 - i for i in range(20)}
    baskets = [
        (user, item)
        for user in "xy"
        for item in (*sizes, *(f"{user}{n}" for n in range(load - len(sizes))))
    ]
    other_plays_df = plain_frame(
        spark, "main_content_id string, size int", list(sizes.items())
    ).select(F.explode(F.sequence(F.lit(3), "size")).alias("user"), "main_content_id")
    plays_df = plain_frame(spark, "puid string, main_content_id string", baskets).union(
        other_plays_df.select(
            F.concat_ws("-", "user", "main_content_id"), "main_content_id"
        )
    )
    expected = sorted(
        set(sizes) - {"A"},
        key=lambda item: (-round(2 / math.sqrt(sizes["A"] * sizes[item]), 9), item),
    )
    neighbours_df = find_nearest_titles(plays_df, limit).where("main_content_id = 'A'")
    assert rows_of(neighbours_df, "neighbour_rank", "similar_content_id") == list(
        enumerate(expected[:limit], start=1)
    )


def test_many_heavy_users_with_different_titles_yield_few_candidates(
    spark, monkeypatch
):
    plays = np.random.default_rng(1).random((30, 3000)) < 0.2
    candidate_dfs = []
    original_fn = cooccurrence._uncounted_pairs
    monkeypatch.setattr(
        cooccurrence,
        "_uncounted_pairs",
        lambda df: candidate_dfs.append(df) or original_fn(df),
    )
    actual = compute_spark_rankings(
        spark,
        [(f"m{member}", f"{item:04}") for member, item in zip(*plays.nonzero())],
        10,
    )

    overlaps = plays.T.astype(float) @ plays
    sizes = plays.sum(axis=0)
    for item in range(0, 3000, 10):
        neighbours = (
            other for other in np.flatnonzero(overlaps[item] >= 2) if other != item
        )
        cosines = (
            (
                -round(overlaps[item, b] / math.sqrt(sizes[item] * sizes[b]), 9),
                f"{b:04}",
            )
            for b in neighbours
        )
        assert actual[f"{item:04}"] == sorted(cosines)[:10]
    naive_pair_count = sum(
        math.comb(basket_size, 2) for basket_size in plays.sum(axis=1)
    )
    assert sum(df.count() for df in candidate_dfs) < naive_pair_count / 10


@pytest.mark.parametrize("min_cosine", [0.6, 0.9])
def test_connect_only_preserves_connected_components(spark, memberships, min_cosine):
    def find_components(pairs):
        edges = [
            (a, b)
            for a, b, size_a, size_b, overlap in pairs
            if overlap / math.sqrt(size_a * size_b) >= min_cosine
        ]
        return smallest_in_component(edges)

    criteria = OverlapCriteria(3, min_share=min_cosine**2, connect_only=True)
    assert find_components(
        compute_spark_overlaps(spark, memberships, criteria, 10)
    ) == find_components(brute_force(memberships, OverlapCriteria(3)))


def test_users_playing_entire_catalog_do_not_cause_pair_explosion(spark):
    """Naive pairing would generate 600 million pairs for three users with 20,000 titles each."""
    row_id = F.col("id")
    plays_df = spark.range(60_000).select(
        (row_id % 3).cast("string").alias("puid"),
        F.format_string("t%05d", F.floor(row_id / 3)).alias("main_content_id"),
    )
    counts_df = (
        find_nearest_titles(plays_df, limit=2)
        .groupBy("similar_content_id", "shared_users", "similarity")
        .count()
    )
    assert rows_of(counts_df) == [
        ("t00000", 3, 1.0, 19_999),
        ("t00001", 3, 1.0, 19_999),
        ("t00002", 3, 1.0, 2),
    ]


def test_single_member_pairs_are_not_shuffled_as_individual_rows(spark, no_broadcast):
    rng = random.Random(3)
    baskets = [range(start, start + 40) for start in range(0, 1_600, 40)] + [
        range(n, 1_600, 40) for n in range(40)
    ]
    baskets += [
        rng.sample(range(1_600), basket_size) for basket_size in (30, 30, 60, 70)
    ]
    memberships = [
        (f"m{member}", f"{item:04}")
        for member, basket in enumerate(baskets)
        for item in basket
    ]
    with metered(spark) as metrics:
        actual = compute_spark_rankings(spark, memberships, 3, basket_limit=50)
    assert actual == select_top_neighbours(
        brute_force(memberships, OverlapCriteria(2)), 3
    )
    assert metrics.rows_shuffled < sum(math.comb(len(basket), 2) for basket in baskets)


def test_single_heavy_member_does_not_materialize_all_pairs_twice(spark):
    baskets = [range(200), range(200), range(195, 400)]
    memberships = [
        (f"m{member}", f"{item:03}")
        for member, basket in enumerate(baskets)
        for item in basket
    ]
    with metered(spark) as metrics:
        actual = compute_spark_rankings(spark, memberships, 3, basket_limit=200)
    assert actual == select_top_neighbours(
        brute_force(memberships, OverlapCriteria(2)), 3
    )
    assert metrics.rows_written < 1.5 * math.comb(200, 2)
