import random

import pytest
from pyspark.sql import functions as F

from earmark.discovery.queries import cold_start_neighbours
from earmark.operators.nearest_sets import find_nearest_sets
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import plain_frame, session, title, write_folder


def random_sets(seed, count):
    """Generate random sets of up to nine tags, skewed so that most contain tag 0."""
    rng = random.Random(seed)
    sizes = rng.choices(range(9), k=count)
    return [
        sorted({0, *rng.sample(range(14), size)} - {rng.randrange(7)}) for size in sizes
    ]


@pytest.mark.parametrize("narrow_tags", [0, 4, 10])
def test_neighbours_match_brute_force_across_set_size_thresholds(
    spark, no_broadcast, narrow_tags
):
    query_sets = random_sets(1, 60)
    candidates = [(tags, i, i % 3) for i, tags in enumerate(random_sets(2, 200))]
    expected = []
    for tags in map(set, {tuple(tags) for tags in query_sets}):
        scored = [
            (len(tags & {*other}) / len(tags | {*other}), popularity, -i)
            for other, i, popularity in candidates
            if other
        ]
        top_matches = sorted((entry for entry in scored if entry[0]), reverse=True)[:3]
        expected += [
            (sorted(tags), rank, -neg_id, similarity)
            for rank, (similarity, _, neg_id) in enumerate(top_matches, 1)
        ]
    actual_df = find_nearest_sets(
        plain_frame(spark, "tags array<int>", [(tags,) for tags in query_sets]),
        plain_frame(spark, "tags array<int>, id int, fans int", candidates),
        [F.desc("fans"), "id"],
        3,
        narrow_tags,
    )
    assert rows_of(actual_df, "tags", "rank", "id", "similarity") == sorted(expected)


def test_cold_start_neighbours_match_expected_rows(spark, tmp_path):
    titles = [
        title("A", genres="'x', 'y'", author="ann"),
        title("B", genres="'x'", author=""),
        title("C", genres="'x', 'x'", author=None),
        title("N", genres="'x'", author="ann"),
        title("N", genres="'y'", author="ann"),
        title("O", genres="'ann'", author=""),
        title(None),
    ]
    sessions = [
        session(1, "u1", "A"),
        session(2, None, "B"),
        session(3, "u1", "C"),
        session(4, "u1", "N", hours=25.0),
    ]
    assert rows_of(
        cold_start_neighbours(spark, write_folder(tmp_path, sessions, titles))
    ) == [
        ("N", 1, "A", 3, 1.0),
        ("N", 2, "C", 1, 1 / 3),
        ("N", 3, "B", 1, 1 / 3),
    ]


def test_sets_differing_only_by_rare_tag_are_searched_together(spark, no_broadcast):
    tag_sets = [[*range(40 if i % 100 == 0 else 6), 1_000 + i] for i in range(1_000)]
    queries_df = plain_frame(spark, "tags array<int>", [(tags,) for tags in tag_sets])
    candidates_df = plain_frame(
        spark, "tags array<int>, id int", [(tags, tags[-1]) for tags in tag_sets]
    )
    with metered(spark) as metrics:
        actual = rows_of(
            find_nearest_sets(queries_df, candidates_df, ["id"], 2),
            "tags",
            "rank",
            "id",
        )
    second_ids = (
        min(
            other[-1] for other in tag_sets if len(other) == len(tags) and other != tags
        )
        for tags in tag_sets
    )
    assert actual == sorted(
        row
        for tags, second_id in zip(tag_sets, second_ids)
        for row in ((tags, 1, tags[-1]), (tags, 2, second_id))
    )
    assert metrics.rows_shuffled < 60 * len(tag_sets)
