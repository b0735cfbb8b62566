import pytest
from pyspark.sql import functions as F

from earmark.discovery.recommendations import recommend_similar_titles
from earmark.operators import buckets
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import plain_frame


@pytest.mark.parametrize(
    "trifling_bytes", [0, 2**70], ids=["huge account apart", "all users alike"]
)
def test_neighbours_are_shuffled_as_arrays(
    spark, no_broadcast, monkeypatch, trifling_bytes
):
    monkeypatch.setattr(buckets, "_TRIFLING_BYTES", trifling_bytes)
    plays = [(f"u{i:04}", "A") for i in range(1_000)] + [
        ("x", title_id) for title_id in ("A", "B", *"012345678")
    ]
    edges = [
        (source, str(target), 1 / 2**target) for source in "AB" for target in range(10)
    ]
    plays_df = plain_frame(spark, "puid string, main_content_id string", plays)
    neighbours_df = plain_frame(
        spark,
        "main_content_id string, similar_content_id string, similarity double",
        edges,
    )
    with metered(spark) as metrics:
        recommendations = rows_of(
            recommend_similar_titles(plays_df, neighbours_df, limit=1)
        )
    assert recommendations == [(user, 1, "0", 1.0, 1) for user, _ in plays[:1_000]] + [
        ("x", 1, "9", 2 / 2**9, 2)
    ]
    assert metrics.rows_shuffled < 6 * len(plays)


def test_shuffles_plays_once_and_each_neighbour_array_once_per_task(
    spark, no_broadcast
):
    row_id = F.col("id")
    user_col = F.floor(row_id / 20)
    source_col = F.floor(row_id / 10)
    plays_df = spark.range(20_000).select(
        user_col.alias("puid"), (row_id % 20).alias("main_content_id")
    )
    neighbours_df = spark.range(200).select(
        source_col.alias("main_content_id"),
        (20 + row_id % 10).alias("similar_content_id"),
        F.lit(0.5).alias("similarity"),
    )
    with metered(spark) as metrics:
        recommendations = rows_of(
            recommend_similar_titles(plays_df, neighbours_df, limit=1)
        )
    assert recommendations == [(user, 1, 20, 10.0, 20) for user in range(1_000)]
    assert metrics.rows_shuffled < 1.2 * 20_000
