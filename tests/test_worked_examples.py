"""Test query results against expected rows calculated by hand from the query definitions."""

from datetime import date

import pytest

from earmark.discovery.queries import genre_affinity
from tests.comparison import rows_of
from tests.samples import change, session, title, write_folder

# March 2 and 9 are Sundays. Title A has two rows, so the join duplicates its sessions; its length resolves to 4.
FEB_24, MAR_2, MAR_3, MAR_8, MAR_9, MAR_10 = date(2025, 2, 24), *(
    date(2025, 3, day) for day in (2, 3, 8, 9, 10)
)
TITLES = [
    title("A", 4.0, "'x', 'y'", author="ann"),
    title("A", 2.0, "'x'", author="ann"),
    title("B", 2.0, "'x'", "Audiobook", "ann"),
    title("C", 4.0, "'y'", author=""),
    title(None),
]
SESSIONS = [
    session(1, "u1", "A", "2025-03-02", 1.0, adult=True),
    session(2, "u1", "B", "2025-03-03", 2.0),
    session(3, "u1", "A", "2025-03-08", 1.0, kids=True),
    session(4, "u1", "C", "2025-03-09", 1.0),
    session(5, "u2", "B", "2025-03-03", 1.0),
    session(6, "u2", "A", "2025-03-03", 0.5, adult=True, kids=True),
    session(7, "u3", "B", "2025-03-09", 0.0),
    session(8, "u3", "C", "oops", 3.0, geo=None),
    session(9, None, "A", "2025-03-03", 1.0, adult=True, kids=True),
    session(10, None, "B", "2025-03-10", 4.0),
    session(11, "u1", "Z", "2025-03-02", 1.0),
    session(11, None, "Z", "2025-03-03", 2.0),
    session(12, "u2", None, "oops", 1.0),
    session(13, "u3", "A", "2025-03-03", 25.0, version="1"),
    session(14, "u3", "B", "2025-03-10", 0.0),
]
TITLE_FEED = [
    change(1, 0, title("A", 1.0)),
    change(3, 0, title("B", 4.0)),
    change(2, 0, title("B", 1.0)),
    change(4, 0, {"main_content_id": "C"}, removed=True),
    change(5, 0, title("Z", 2.0)),
]

# Expected floats are rounded to four decimal places.
EXPECTED = {
    "author_mart": [("ann", 2, 3, 14.0, 2, "A"), ("", 1, 2, 4.0, 0, "C")],
    "user_title_features": [
        ("u1", "A", 1.0, 7.0, 0.75, 0.5, 58.3333, 9.0, 1),
        ("u1", "B", 1.0, 7.0, 0.75, 0.75, 62.5, 6.0, 1),
        ("u1", "C", 0.25, 7.0, 0.75, 0.5, 50.0, 3.0, 2),
        ("u2", "A", 0.25, 2.0, 0.375, 0.5, 58.3333, 2.5, 1),
        ("u2", "B", 0.5, 2.0, 0.375, 0.75, 62.5, 2.0, 1),
        ("u3", "B", 0.0, 3.0, 0.375, 0.75, 62.5, 0.0, 2),
        ("u3", "C", 0.75, 3.0, 0.375, 0.5, 50.0, 3.0, 1),
    ],
    "orphan_titles": [("Z", 2, 1, 3.0, MAR_2, MAR_3), (None, 1, 1, 1.0, None, None)],
    "daily_quality_trend": [
        (MAR_2, 2, 0, 0, 2, 1, 1),
        (MAR_3, 6, 1, 2, 5, 1, 1),
        (MAR_8, 1, 0, 0, 1, 0, 0),
        (MAR_9, 2, 0, 0, 2, 0, 0),
        (MAR_10, 2, 0, 1, 2, 0, 0),
        (None, 2, 0, 0, 2, 1, 0),
    ],
    "audience_breakdown": [
        (level + platform_bit, geo, platform, content_type, *measures)
        for platform_bit, platform in ((0, "web"), (2, None))
        for level, geo, content_type, *measures in (
            (0, "g1", "Book", 2, 9, 8.0),
            (0, "g1", "Audiobook", 3, 5, 7.0),
            (0, None, "Book", 1, 1, 3.0),
            (1, "g1", None, 3, 14, 15.0),
            (1, None, None, 1, 1, 3.0),
            (4, None, "Book", 3, 10, 11.0),
            (4, None, "Audiobook", 3, 5, 7.0),
            (5, None, None, 3, 15, 18.0),
        )
    ],
    "completion_funnel": [
        ("A", 2, 2, 1, 1, 1, 7),
        ("B", 3, 2, 2, 1, 1, 1),
        ("C", 2, 2, 1, 1, 0, None),
    ],
    "flag_conflicts": [("A", 8, 6, 6, 4, 2)],
    "retention_cohorts": [
        (FEB_24, 0, 1, 1, 1.0),
        (FEB_24, 1, 1, 1, 1.0),
        (MAR_3, 0, 2, 2, 1.0),
        (MAR_3, 1, 1, 2, 0.5),
    ],
    "active_users_daily": [
        (MAR_2, 1, 1, 1, 1, 1.0),
        (MAR_3, 2, 2, 2, 1, 1.0),
        (MAR_8, 1, 2, 2, 0, 0.5),
        (MAR_9, 2, 3, 3, 1, 0.6667),
        (MAR_10, 1, 2, 3, 0, 0.3333),
    ],
    "activity_streaks": [
        ("u1", 2, 2, MAR_2, 4, 0.75),
        ("u2", 1, 1, MAR_3, 0, 0.0),
        ("u3", 1, 2, MAR_9, 0, 0.5),
    ],
    "restate_completion": [
        (None, "A", "completed", 0.5, 1.0),
        ("u1", "B", "reopened", 1.0, 0.5),
        ("u1", "C", "removed", 0.25, None),
        ("u3", "C", "removed", 0.75, None),
        ("u1", "Z", "added", None, 0.5),
        (None, "Z", "added", None, 1.0),
    ],
    "trending_titles": [
        (FEB_24, 1, "A", 1, 0, 1),
        (MAR_3, 1, "B", 3, 0, 3),
        (MAR_3, 2, "A", 2, 1, 1),
        (MAR_3, 3, "C", 1, 0, 1),
    ],
    "top_titles_by_genre": [
        ("x", 1, "B", 3, 62.5),
        ("x", 2, "A", 2, 58.3333),
        ("y", 1, "A", 2, 58.3333),
        ("y", 2, "C", 2, 50.0),
    ],
    "continue_listening": [
        ("u1", 1, "C", 0.25, MAR_9),
        ("u2", 1, "A", 0.25, MAR_3),
        ("u2", 2, "B", 0.5, MAR_3),
        ("u3", 1, "C", 0.75, None),
    ],
    "item_based_recommendations": [
        ("u2", 1, "C", 0.8165, 1),
        ("u3", 1, "A", 0.8165, 1),
    ],
    "next_title_transitions": [
        ("A", "B", 1, 1.0),
        ("B", "A", 1, 0.5),
        ("B", "C", 1, 0.5),
    ],
}


class TestThreeTitles:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(run_ahead, tmp_path_factory):
        return run_ahead(
            write_folder(
                tmp_path_factory.mktemp("worked"),
                SESSIONS,
                TITLES,
                title_feed=TITLE_FEED,
            )
        )

    @pytest.mark.parametrize("name", EXPECTED)
    def test_query_returns_expected_rows(self, results, name):
        rows = [row.values() for row in results[name].result().to_pylist()]
        rounded = [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]
        assert sorted(rounded, key=repr) == sorted(EXPECTED[name], key=repr)


def test_genre_affinity_requires_five_shared_non_null_users(spark, tmp_path):
    plays = [(f"p{i}", "A") for i in range(5)] + [(f"p{i}", "D") for i in range(4)]
    plays += [("q", "B"), ("r", "C"), (None, "A"), (None, "D")]
    data_dir = write_folder(
        tmp_path,
        [session(1, *play) for play in plays],
        [*TITLES, title("D", genres="'z'")],
    )
    assert rows_of(genre_affinity(spark, data_dir)) == [("x", "y", 6, 6, 5, 35 / 36)]
