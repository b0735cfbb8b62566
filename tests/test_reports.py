from datetime import date

import pytest

from earmark.engagement.queries import user_daily_series
from earmark.engagement.segments import assign_quintile_segments
from earmark.marts.queries import top_value_by_hours
from earmark.reports import queries
from tests.comparison import rows_of
from tests.samples import NOV_26, NOV_27, plain_frame


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        ("main_content_id", [("A", 2, 3), ("B", 1, 2), ("C", 1, 1), ("D", 1, 1)]),
        ("hours", [(1.0, 2, 3), (0.0, 1, 1), (0.5, 1, 1), (1.5, 1, 1), (24.0, 1, 1)]),
        ("puid", [("u1", 1, 3), ("u2", 1, 2), ("u3", 1, 1)]),
        ("app_version", [("unknown", 3, 7)]),
        ("main_content_duration_hours", [(2.0, 2, 3), (4.0, 2, 4)]),
    ],
)
def test_distribution_by_column_uses_cleaned_values(spark, tiny_dir, column, expected):
    assert [
        tuple(row)
        for row in queries.distribution_by_column(spark, tiny_dir, column).collect()
    ] == expected


def test_distribution_multi_deduplicates_requested_columns(spark, tiny_dir):
    report_df = queries.distribution_multi(
        spark, tiny_dir, ["kids_content_flg", "kids_content_flg"]
    )
    assert rows_of(report_df) == [
        ("kids_content_flg", 1, "false", 2, 4),
        ("kids_content_flg", 2, "true", 2, 2),
    ]


@pytest.mark.parametrize("query", [queries.distribution_multi, top_value_by_hours])
@pytest.mark.parametrize(
    ("columns", "message"),
    [(["genre", "typo"], "unknown column typo"), ([], "at least one")],
)
def test_invalid_column_list_is_rejected(spark, tiny_dir, query, columns, message):
    with pytest.raises(ValueError, match=message):
        query(spark, tiny_dir, columns)


def test_daily_series_excludes_days_outside_date_range(spark, tiny_dir):
    assert rows_of(user_daily_series(spark, tiny_dir, NOV_26, NOV_27)) == [
        ("u1", NOV_27, 2.0, 2, 2.0, 0),
        ("u2", NOV_26, 1.0, 1, 1.0, 0),
        ("u2", NOV_27, 0.0, 0, 1.0, 1),
        ("u3", NOV_26, 0.0, 1, 0.0, 0),
        ("u3", NOV_27, 0.0, 0, 0.0, 1),
    ]


def test_tied_values_get_same_quintile_score(spark):
    users = [(f"u{i}", date(2025, 1, 1), min(i, 2), float(i)) for i in range(7)]
    users_df = plain_frame(
        spark,
        "puid string, last_date date, active_days long, total_hours double",
        users,
    )
    segments = [
        segment
        for _, segment in rows_of(assign_quintile_segments(users_df), "puid", "segment")
    ]
    assert segments == ["111", "111", "122", "123", "123", "124", "125"]
