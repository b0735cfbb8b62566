import math

from pyspark.sql import functions as F

from earmark.plans.history import build_title_history
from earmark.schema import DURATION, TITLE
from tests.comparison import rows_of
from tests.samples import FEED_START, change, frame, title


def versions(spark, titles, changes):
    """Return (title, valid_from, valid_to, duration) for each version, with validity in minutes since FEED_START."""
    history_df = build_title_history(
        frame(spark, "titles", titles), frame(spark, "title_feed", changes)
    )
    minute_cols = (
        (F.unix_seconds(name) - FEED_START.timestamp()) / 60
        for name in ("valid_from", "valid_to")
    )
    return rows_of(
        history_df.select(TITLE, *minute_cols, F.nanvl(DURATION, F.lit(-1.0)))
    )


def test_title_history_matches_expected_versions(spark):
    nan_duration_title = title("A", math.nan, author=None)
    titles = [nan_duration_title, title("B"), title("B"), title("C"), title(None)]
    changes = [
        change(1, 1, nan_duration_title),
        change(3, 2, title("A", 3.0)),
        change(2, 2, title("A", 9.0)),
    ]
    changes += [
        change(4, 3, title("A", 3.0)),
        change(5, 4, title("A", 3.0), True),
        change(6, 5, title("A"), True),
    ]
    changes += [
        change(7, 6, title("A", 3.0)),
        change(8, 1, title("B")),
        change(9, 1, title("Y"), True),
    ]
    changes += [change(10, 1, title("Z")), change(11, 1, title(None))]
    assert versions(spark, titles, changes[::-1]) == [
        ("A", 2, 4, 3.0),
        ("A", 6, None, 3.0),
        ("A", None, 2, -1.0),
        ("B", 1, None, 2.0),
        ("B", None, 1, 2.0),
        ("B", None, 1, 2.0),
        ("C", None, None, 2.0),
        ("Z", 1, None, 2.0),
    ]


def test_frequently_updated_title_is_versioned_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    changes = [
        change(minute, minute, title("A", float(minute // 70))) for minute in range(280)
    ]
    expected = [
        ("A", 0, 70, 0.0),
        ("A", 70, 140, 1.0),
        ("A", 140, 210, 2.0),
        ("A", 210, None, 3.0),
    ]
    assert versions(spark, [], changes) == expected
