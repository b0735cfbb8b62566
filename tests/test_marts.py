import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earmark.marts import queries
from earmark.marts.builder import MartBuilder
from earmark.preparation.usage import Usage
from earmark.schema import MART_NAMES, MARTS
from earmark.sources.mart_store import hours_column
from earmark.sql_text import load_statement
from tests.comparison import assert_same_rows, data_files, rows_of, run_duckdb_sql
from tests.samples import DEC_1, TINY_MARTS, frame, session, title, write_folder


def make_mart_builder(spark, sessions, titles):
    return MartBuilder(
        Usage.of(frame(spark, "sessions", sessions), frame(spark, "titles", titles))
    )


@pytest.mark.parametrize("mart", MART_NAMES)
def test_marts_match_expected_schema_and_rows(spark, tiny_dir, tmp_path, mart):
    returned_df = getattr(queries, mart)(spark, tiny_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / f"{mart}.parquet"))
    assert stored_df.schema == MARTS[mart]
    assert rows_of(stored_df) == rows_of(returned_df) == TINY_MARTS[mart]
    assert [path.name for path in tmp_path.iterdir()] == [f"{mart}.parquet"]


def test_completion_threshold_is_exact_title_duration(spark):
    duration = 0.160495
    sessions = [
        session(user="exact", hours=duration),
        session(user="short", hours=math.nextafter(duration, 0)),
    ]
    mart_df = make_mart_builder(
        spark, sessions, [title(duration=duration)]
    ).user_content_mart()
    assert rows_of(mart_df, "puid", "is_completed") == [("exact", 1), ("short", 0)]


def test_duplicate_title_doubles_sessions_and_uses_max_duration(spark):
    titles = [title("A", 1.0, "'x', 'y'", "Book"), title("A", 8.0, "'y'", "Audiobook")]
    builder = make_mart_builder(spark, [session(hours=2.0)], titles)
    assert rows_of(
        builder.user_content_mart(), "total_hours", "sessions_count", "finished_percent"
    ) == [(4.0, 2, 0.5)]
    assert rows_of(builder.user_genre_mart(), "genre", "total_hours", "genre_rank") == [
        ("x", 2.0, 2),
        ("y", 4.0, 1),
    ]
    assert rows_of(builder.user_mart(), "favorite_genre", "favorite_content_type") == [
        ("y", "Audiobook")
    ]


def test_floating_point_error_does_not_affect_favourites(spark):
    sessions = [session(title="B", hours=hours, platform="b") for hours in (0.1, 0.2)]
    sessions.append(session(title="A", hours=0.3, platform="a"))
    builder = make_mart_builder(
        spark,
        sessions,
        [title("A", genres="'a'", kind="a"), title("B", genres="'b'", kind=None)],
    )
    favourites = rows_of(
        builder.user_mart(),
        "favorite_genre",
        "favorite_content_type",
        "favourite_platform",
    )
    assert favourites == [("a", "a", "a")]


def test_user_snapshots_are_partitioned_by_as_of_date(spark, tiny_dir, tmp_path):
    snapshots_df = queries.user_mart_as_of(
        spark, tiny_dir, str(tmp_path), dates=[DEC_1, "2024-11-25", DEC_1, "2020-01-01"]
    )
    assert (
        rows_of(snapshots_df.where(F.col("as_of_date") == DEC_1).drop("as_of_date"))
        == TINY_MARTS["user_mart"]
    )
    first_day_df = spark.read.parquet(
        str(tmp_path / "user_mart_as_of.parquet" / "as_of_date=2024-11-25")
    )
    assert rows_of(first_day_df, "puid", "total_hours", "completion_rate") == [
        ("u1", 1.0, 0.5)
    ]
    with pytest.raises(ValueError, match="at least one date"):
        queries.user_mart_as_of(spark, tiny_dir, dates=[])


def test_content_backfill_overwrites_only_requested_month_partition(
    spark, tiny_dir, tmp_path
):
    root = tmp_path / "backfill"
    queries.content_mart_by_month_geo(spark, tiny_dir, str(root))
    november_partition = (
        root / "content_mart_by_month_geo.parquet" / "month_start=2024-11-01"
    )
    november_files = data_files(november_partition)
    corrected_dir = write_folder(
        tmp_path / "corrected",
        [session(day="2024-11-02"), session(day="2024-12-02")],
        [title()],
    )
    mart_df = queries.content_mart_by_month_geo(
        spark, corrected_dir, str(root), months=["2024-12-31"]
    )
    assert rows_of(mart_df.where(F.col("month_start") == DEC_1)) == [
        (DEC_1, "g1", "A", 1, 1.0, 50.0, 1, 1.0)
    ]
    assert data_files(november_partition) == november_files


def test_heavily_duplicated_title_does_not_cause_join_explosion(spark, no_broadcast):
    """A naive join would produce 400 million rows."""
    builder = make_mart_builder(
        spark, [session(user=f"u{i % 2}") for i in range(20_000)], [title()] * 20_000
    )
    for mart in MART_NAMES:
        assert (
            builder.build(mart).select(F.sum(hours_column(mart))).first()[0]
            == 20_000**2
        )


def test_marts_are_correct_after_cached_plays_are_evicted(
    spark, messy_dir, no_broadcast
):
    with MartBuilder(Usage.read(spark, messy_dir)).sharing_plays() as builder:
        jvm_context = spark.sparkContext._jsc.sc()
        for rdd_info in jvm_context.getRDDStorageInfo():
            jvm_context.env().blockManager().master().removeRdd(rdd_info.id(), True)
        for mart in MART_NAMES:
            assert_same_rows(
                builder.build(mart), run_duckdb_sql(load_statement(mart), messy_dir)
            )


FLAGS = st.sampled_from([True, False, None])
ANY_SESSION = st.builds(
    session,
    user=st.sampled_from(["u1", "u2", "", None]),
    title=st.sampled_from(["A", "B", "C", None]),
    day=st.sampled_from(["2025-01-01", "2025-01-02", "1969-07-20", "oops"]),
    hours=st.sampled_from([0.0, 0.5, 1.0, 24.0, 25.0]),
    platform=st.sampled_from(["web", "app", None]),
    adult=FLAGS,
    kids=FLAGS,
)
ANY_TITLE = st.builds(
    title,
    id=st.sampled_from(["A", "B", None]),
    duration=st.sampled_from([1.0, 2.0, 0.0, None]),
    genres=st.sampled_from(["'x'", "'y', 'x', 'y'", "", None]),
    kind=st.sampled_from(["Book", "Audiobook", None]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    sessions=st.lists(ANY_SESSION, min_size=12, max_size=30),
    titles=st.lists(ANY_TITLE, min_size=3, max_size=6),
)
def test_marts_match_reference_sql_on_generated_rows(
    spark, tmp_path_factory, sessions, titles
):
    data_dir = write_folder(
        tmp_path_factory.mktemp("drawn"), sessions, [*titles, title("unplayed")]
    )
    with MartBuilder(Usage.read(spark, data_dir)).sharing_plays() as builder:
        for mart in MART_NAMES:
            assert_same_rows(
                builder.build(mart), run_duckdb_sql(load_statement(mart), data_dir)
            )
