"""Check approximate aggregates against exact results, on groups large enough for the sketches to be inexact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from earmark.preparation.queries import median_duration
from earmark.preparation.usage import Usage
from earmark.reports import estimates, queries
from earmark.sql_text import expand_subqueries
from tests.comparison import assert_same_rows, rows_of, run_duckdb_sql
from tests.samples import frame, session, title

HOURS_BY_GROUP_SQL = expand_subqueries(
    'SELECT usage_platform_ru, main_content_type, list("hours") FROM $joined_rows GROUP BY ALL'
)
EXACT_REACH_SQL = expand_subqueries("""
SELECT main_content_id, count(*) AS sessions, count(DISTINCT puid) AS approx_users,
       any_value(audience) AS approx_audience, approx_users / approx_audience AS approx_popularity
FROM (SELECT *, $audience_size AS audience FROM $joined_rows)
GROUP BY main_content_id
""")
EXACT_ROLLING_SQL = expand_subqueries("""
WITH played AS (SELECT DISTINCT genre, session_date, puid FROM $genre_rows WHERE puid IS NOT NULL)
SELECT today.genre, today.session_date, count(DISTINCT puid) AS approx_users_28d
FROM (SELECT DISTINCT genre, session_date FROM played) AS today
JOIN played ON played.genre = today.genre AND today.session_date - played.session_date BETWEEN 0 AND 27
GROUP BY ALL
""")


def assert_rank_is_near(value, values, probability, relative_error):
    left_rank, right_rank = (
        np.searchsorted(np.sort(values), value, side) for side in ("left", "right")
    )
    tolerance = relative_error * len(values) + 1
    assert (
        left_rank < right_rank
        and left_rank + 1 - tolerance
        <= probability * len(values)
        <= right_rank + tolerance
    )


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_median_duration_is_within_one_percent_rank_error(spark, data_dir):
    durations = run_duckdb_sql(
        "SELECT main_content_duration_hours FROM titles", data_dir
    )[0].to_numpy()
    estimate = median_duration(spark, data_dir).first()
    assert estimate.usable_rows == (durations > 0).sum()
    assert_rank_is_near(estimate.median_hours, durations[durations > 0], 0.5, 0.01)


def test_session_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_duckdb_sql(HOURS_BY_GROUP_SQL, data_dir)
    exact = {
        (platform, content_type): hours
        for platform, content_type, hours in zip(*groups.to_pydict().values())
    }
    actual = queries.approx_session_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for platform, content_type, session_count, *quantiles in actual:
        assert session_count == len(
            exact[platform, content_type]
        ) and quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_rank_is_near(
                value, exact[platform, content_type], probability, 0.001
            )


def test_small_audiences_are_counted_exactly(spark, messy_dir, no_broadcast):
    assert_same_rows(
        queries.approx_title_reach(spark, messy_dir),
        run_duckdb_sql(EXACT_REACH_SQL, messy_dir),
    )
    assert_same_rows(
        queries.approx_rolling_genre_audience(spark, messy_dir),
        run_duckdb_sql(EXACT_ROLLING_SQL, messy_dir),
    )


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    """A single title gains 4,000 new users per day for 30 days."""
    template_df = frame(spark, "sessions", [session()])
    columns = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    columns["puid"] = F.col("id").cast("string")
    columns["msk_business_dt_str"] = F.date_from_unix_date(
        (F.col("id") % 30).cast("int")
    )
    sessions_df = spark.range(120_000, numPartitions=1).withColumns(columns)
    titles_df = frame(spark, "titles", [title()])
    usage = Usage.of(sessions_df, titles_df)
    duplicated_usage = Usage.of(
        sessions_df.union(sessions_df).repartition(7), titles_df
    )

    [reach] = rows_of(estimates.title_reach(usage), "approx_users", "approx_audience")
    assert reach == pytest.approx((120_000, 120_000), rel=0.05)
    assert rows_of(
        estimates.title_reach(duplicated_usage), "approx_users", "approx_audience"
    ) == [reach]
    rolling = rows_of(estimates.rolling_genre_audience(usage))
    assert [users for *_, users in rolling] == pytest.approx(
        [4000 * min(day, 28) for day in range(1, 31)], rel=0.05
    )
    assert rows_of(estimates.rolling_genre_audience(duplicated_usage)) == rolling
