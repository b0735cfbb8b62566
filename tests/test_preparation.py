import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from earmark.functions.dates import day_bitmask, day_block, parse_date, weekday_label
from earmark.functions.genres import split_genres
from earmark.functions.measures import percent
from earmark.preparation.catalog import Catalog, NoValidDurationError
from earmark.preparation.sessions import SessionFilter, clean
from earmark.preparation.usage import Usage
from earmark.schema import APP_VERSION, DURATION, GENRE_LIST, SESSION_ID, TITLE
from tests.comparison import assert_same_rows, rows_of
from tests.samples import frame, plain_frame, session, title


def evaluate(spark, ddl, inputs, expression):
    df = plain_frame(
        spark,
        ddl,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [row[0] for row in df.select(expression).collect()]


def test_dates_are_parsed_without_errors(spark):
    cases = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        " \t2024-01-05\n": date(2024, 1, 5),
        "2024-01-05T23:59:59-08:00": date(2024, 1, 5),
        "2024-01-05 anything": date(2024, 1, 5),
        "2024-03": date(2024, 3, 1),
        "2024": date(2024, 1, 1),
        "1970-01-01": date(1970, 1, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "oops",
                "2024-02-30",
                "05.01.2024",
                "2024-01-05x",
                "2024-03 10:00",
                "24-01-05",
            ]
        ),
    }
    assert evaluate(spark, "text string", cases, parse_date("text")) == list(
        cases.values()
    )


def test_weekday_labels(spark):
    days = [date(2024, 11, 25), date(2024, 12, 1), None]
    assert evaluate(spark, "day date", days, weekday_label("day")) == [
        "понедельник",
        "воскресенье",
        None,
    ]
    assert evaluate(spark, "day date", days, weekday_label("day", "1234567")) == [
        "1",
        "7",
        None,
    ]
    with pytest.raises(ValueError, match="7 labels"):
        weekday_label("day", ["Mon"])


def test_each_day_maps_to_unique_bit_including_before_epoch(spark):
    days_df = spark.range(-200, 200).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    masks_df = (
        days_df.union(days_df)
        .groupBy(day_block("day"))
        .agg(F.bit_or(day_bitmask("day")).alias("bits"))
    )
    assert masks_df.select(F.sum(F.bit_count("bits"))).first()[0] == 400


def test_genres_are_split_on_literal_delimiter(spark):
    cases = {
        "'a', 'b'": ["a", "b"],
        "'a','b'": ["a','b"],
        "'a, b'": ["a", "b"],
        "'a', 'a'": ["a", "a"],
        "'it's'": ["it's"],
        "''a''": ["'a'"],
        "  ' a '  ": [" a "],
        "'a'\n": ["a'\n"],
        "'a', ": ["a", ""],
        "'": [""],
        "''": [""],
        "": [""],
        None: None,
    }
    assert evaluate(spark, "text string", cases, split_genres("text")) == list(
        cases.values()
    )


def test_percent_rounds_half_away_from_zero(spark):
    cases = {(201, 20_000): 1.01, (-201, 20_000): -1.01, (1, 3): 33.33, (0, 5): 0.0}
    cases |= {(0, 0): None, (2**62, 2**62): 100.0}
    percent_expr = percent(F.col("part"), F.col("whole"))
    assert evaluate(spark, "part long, whole long", cases, percent_expr) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("session_filter", "ids"),
    [
        (SessionFilter(), [1, 2, 3, 4]),
        (SessionFilter("", "", ""), [1, 2, 3, 4]),
        (SessionFilter(start_date="2025-02-02"), [2, 3]),
        (SessionFilter(end_date=date(2025, 2, 2)), [1, 2]),
        (SessionFilter("2025-02-02", "2025-2-2"), [2]),
        (SessionFilter(geo_id="g1"), [1, 4]),
        (SessionFilter("2025-01-01", "2025-12-31", "g1"), [1]),
        (SessionFilter("2025-02-03", "2025-02-01"), []),
    ],
)
def test_filter_bounds_are_optional_and_inclusive(spark, session_filter, ids):
    rows = [
        session(1, day="2025-02-01"),
        session(2, day=" 2025-2-2", geo="G1"),
        session(3, day="2025-02-03", geo=None),
        session(4, day="oops"),
    ]
    assert rows_of(
        session_filter.apply(frame(spark, "sessions", rows)), SESSION_ID
    ) == [(id,) for id in ids]


@pytest.mark.parametrize("bound", ["01.02.2025", "2025-02-30", "soon", 20250201])
def test_malformed_date_bound_is_rejected(bound):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        SessionFilter(end_date=bound)


def test_clean_keeps_boundary_values_and_is_idempotent(spark):
    valid_rows = [
        session(1, hours=0.0, version=""),
        session(2, None, "unlisted", None, 24.0, long_hours=24.0),
    ]
    bad_hours = [None, math.nan, -0.001, 24.001, math.inf]
    invalid_rows = [session(hours=value) for value in bad_hours] + [
        session(long_hours=value) for value in bad_hours
    ]
    cleaned_df = clean(frame(spark, "sessions", valid_rows + invalid_rows))
    assert rows_of(cleaned_df, SESSION_ID, APP_VERSION) == [(1, ""), (2, "unknown")]
    assert_same_rows(clean(cleaned_df), cleaned_df)
    assert rows_of(clean(cleaned_df, max_hours=12), SESSION_ID) == [(1,)]


def test_invalid_durations_are_imputed_with_lower_median(spark):
    durations = [1.0, 2.0, 3.0, 4.0, None, math.nan, 0.0, -1.0]
    catalog = Catalog(
        frame(spark, "titles", [title(None, hours) for hours in durations])
    )
    assert [hours for (hours,) in rows_of(catalog.imputed(), DURATION)] == [
        1.0,
        2.0,
        2.0,
        2.0,
        2.0,
        2.0,
        3.0,
        4.0,
    ]


def test_missing_median_raises_only_when_imputation_is_needed(spark):
    invalid_catalog = Catalog(
        frame(spark, "titles", [title(duration=math.nan), title(duration=0.0)])
    )
    assert invalid_catalog.median_duration is None
    with pytest.raises(NoValidDurationError):
        invalid_catalog.imputed()
    assert Catalog(frame(spark, "titles", [])).imputed().isEmpty()


def test_joined_rows_fan_out_on_duplicate_titles_and_include_genre_list(spark):
    sessions_df = frame(
        spark, "sessions", [session(title="A"), session(title="a"), session(title=None)]
    )
    titles_df = frame(
        spark,
        "titles",
        [title("A", genres="'x', 'y'"), title("A", genres=None), title(None)],
    )
    assert rows_of(
        Usage.of(sessions_df, titles_df).joined_rows(), TITLE, GENRE_LIST
    ) == [("A", ["x", "y"]), ("A", None)]


def test_extra_columns_pass_through_despite_name_collisions(spark):
    extra_columns = {
        "note": F.lit("session"),
        "genre": F.lit("stale"),
        DURATION: F.lit(0.0),
    }
    sessions_df = frame(spark, "sessions", [session()]).withColumns(extra_columns)
    titles_df = frame(spark, "titles", [title()]).withColumns(
        {"note": F.lit("title"), "imprint": F.lit("north")}
    )
    usage = Usage.of(sessions_df, titles_df)
    assert rows_of(usage.joined_rows(), "note", "imprint", DURATION) == [
        ("session", "north", 2.0)
    ]
    assert rows_of(usage.tallies("note", "imprint", "genre")) == [
        ("session", "north", "x", 1, 1.0)
    ]
