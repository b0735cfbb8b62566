from earmark.discovery.recommendations import get_top_unplayed, evaluate_recommendations
from tests.comparison import rows_of
from tests.samples import plain_frame

PAIR_SCHEMA = "puid string, main_content_id string"


def test_recommendations_skip_any_number_of_played_titles(spark):
    rankings = [("long", f"t{rank}", rank) for rank in range(1, 2501)] + [
        ("short", "t7", 1),
        ("short", "t9", 2),
    ]
    charts_df = plain_frame(
        spark, "chart string, main_content_id string, place long", rankings
    )
    users = [("new", "long"), ("avid", "long"), ("picky", "short"), ("done", "short")]
    played = [("avid", f"t{rank}") for rank in range(1, 2499) if rank != 1001]
    played += [("picky", "t1"), ("picky", "t7"), ("done", "t7"), ("done", "t9")]
    recs_df = get_top_unplayed(
        charts_df,
        plain_frame(spark, "puid string, chart string", users),
        plain_frame(spark, PAIR_SCHEMA, played),
        "chart",
        2,
    )
    assert rows_of(recs_df, "puid", "title_rank", "main_content_id") == [
        ("avid", 1, "t1001"),
        ("avid", 2, "t2499"),
        ("new", 1, "t1"),
        ("new", 2, "t2"),
        ("picky", 1, "t9"),
    ]


def test_user_without_recommendations_counts_as_miss(spark):
    recs_df = plain_frame(
        spark,
        f"{PAIR_SCHEMA}, title_rank int",
        [("a", "x", 1), ("a", "y", 2), ("bystander", "x", 1)],
    )
    targets_df = plain_frame(spark, PAIR_SCHEMA, [("a", "y"), ("a", "z"), ("b", "x")])
    assert rows_of(evaluate_recommendations(recs_df, targets_df, [1, 2])) == [
        (1, 2, 0.0, 0.0, 0.0),
        (2, 2, 0.5, 0.25, 0.25),
    ]
