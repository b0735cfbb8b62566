from itertools import accumulate

import pytest

from earmark.defaults import BASELINE_PERIOD, COMPARISON_PERIOD
from earmark.engagement.queries import user_feature_drift
from earmark.operators.ranking import running_sums
from tests.comparison import rows_of
from tests.samples import plain_frame, session, title, write_folder


def test_running_sums_accumulate_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = {"large": [position % 7 for position in range(300)], "small": [5, 0, 2]}
    rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    sums_df = running_sums(
        plain_frame(spark, "name string, place int, n long", rows[::-1]),
        "name",
        ["place"],
        ["n"],
    )
    assert [total for *_, total in rows_of(sums_df)] == [
        *accumulate(amounts["large"]),
        5,
        5,
        7,
    ]


def test_drift_distances_match_expected_values_and_are_symmetric(spark, tmp_path):
    sessions = [
        session(1, "u1", day="2025-03-03", hours=1.0),
        session(2, "u2", day="2025-03-30", hours=3.0, platform="app"),
        session(3, "u1", day="2025-03-31", hours=2.0),
        session(4, "u2", day="2025-04-27", hours=4.0),
        session(5, "u3", day="2025-04-01", hours=4.0, platform=None),
        session(6, None, day="2025-04-01"),
        session(7, "u4", day="2025-04-28"),
        session(8, "u5", day="oops"),
    ]
    data_dir = write_folder(tmp_path, sessions, [title(genres=None)])
    drift = {
        feature: stats
        for feature, *stats in rows_of(user_feature_drift(spark, data_dir))
    }
    assert len(drift) == 10
    assert drift["total_hours"] == [2, 3, pytest.approx(2 / 3)]
    assert drift["active_days"] == [2, 3, 0.0]
    assert drift["favourite_platform"] == [2, 2, 0.5]
    assert drift["favorite_genre"] == [0, 0, None]
    swapped = rows_of(
        user_feature_drift(spark, data_dir, COMPARISON_PERIOD, BASELINE_PERIOD)
    )
    assert {
        feature: [new, old, distance] for feature, old, new, distance in swapped
    } == drift
