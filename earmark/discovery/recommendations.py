"""Top-N recommendations of unplayed titles, and their offline evaluation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import round_score
from earmark.operators.buckets import BUCKET, BucketLayout
from earmark.operators.frames import repartition_for_fan_out, union_all
from earmark.operators.joins import adaptive_skew_join
from earmark.operators.ranking import number_rows, top_per_group
from earmark.preparation.catalog import Catalog
from earmark.schema import GENRE, TITLE, USER
from earmark.sources.scratch import materialize

RECOMMENDATION_LIMIT = 10

# Each user's candidate ranks are generated in chunks of this size, so they can be distributed across tasks.
_RANKS_PER_CHUNK = 1_000

# Number of (user, title) pairs whose candidates one task can score in memory.
_PLAYS_PER_TASK = 60_000


def count_users_per_title(played: DataFrame) -> DataFrame:
    """Count ``unique_users`` per title. ``played`` must contain distinct (user, title) pairs."""
    return played.groupBy(TITLE).agg(F.count(USER).alias("unique_users"))


def get_top_unplayed(
    rankings: DataFrame, users: DataFrame, played: DataFrame, group_col: str, limit: int
) -> DataFrame:
    """Return the ``limit`` highest-ranked titles that each user in ``users`` has not ``played``.

    ``group_col`` maps each user to a ranking, and ``rankings`` holds each title's rank in ``place``. For a user who
    has played ``p`` titles in a ranking, only the top ``p + limit`` ranks need scanning, so the cost is linear in
    the number of users and plays, regardless of ranking length.
    """
    max_plays = (
        played.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .count()
        .select(F.max("count"))
        .scalar()
    )
    rankings = materialize(
        rankings.where(F.col("place") <= F.zeroifnull(max_plays) + limit), "chart-heads"
    )
    ranked_plays = adaptive_skew_join(
        played, rankings.select(TITLE), [TITLE], "left_semi"
    )
    ranks = rankings.select(group_col, TITLE, "place")
    played_ranks = adaptive_skew_join(
        adaptive_skew_join(ranked_plays, users, [USER]), ranks, [group_col, TITLE]
    )
    played_ranks = materialize(
        played_ranks.select(USER, group_col, "place"), "taken-places"
    )
    play_counts = (
        union_all([users, played_ranks], fill_missing=True)
        .groupBy(USER, group_col)
        .agg(F.count("place").alias("taken"))
    )
    max_rank = F.col("taken") + limit
    chunks = play_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK)))
    )
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_CHUNK - 1, max_rank)
    )
    chunk_start = (F.col("place") - (F.col("place") - 1) % _RANKS_PER_CHUNK).alias(
        "start"
    )
    played_by_chunk = played_ranks.groupBy(USER, chunk_start).agg(
        F.collect_list("place").alias("gaps")
    )
    top_unplayed_ranks = F.slice(
        F.array_except(chunk_ranks, F.coalesce("gaps", F.array())), 1, limit
    )
    candidates = repartition_for_fan_out(chunks, USER, "start").join(
        played_by_chunk, [USER, "start"], "left"
    )
    candidates = candidates.select(
        USER, group_col, F.explode(top_unplayed_ranks).alias("place")
    )
    return adaptive_skew_join(
        top_per_group(candidates, [USER], ["place"], limit, "title_rank"),
        rankings,
        [group_col, "place"],
    )


def recommend_by_favourite_genre(
    favourites: DataFrame,
    played: DataFrame,
    catalog: Catalog,
    limit: int = RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Recommend the most popular unplayed titles in each user's ``genre`` from ``favourites``.

    ``played`` may contain null users. They are excluded from user counts, but their titles are still candidates.
    """
    by_genre = count_users_per_title(played).join(catalog.genres(), TITLE)
    rankings = number_rows(by_genre, GENRE, [F.desc("unique_users"), TITLE], "place")
    recommendations = get_top_unplayed(rankings, favourites, played, GENRE, limit)
    return recommendations.select(USER, "title_rank", TITLE, GENRE, "unique_users")


def recommend_most_popular(
    users: DataFrame, played: DataFrame, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """For each user in ``users``, recommend the unplayed titles with the most unique users in ``played``."""
    global_key = F.lit("overall")
    ranking = number_rows(
        count_users_per_title(played).withColumn("chart", global_key),
        "chart",
        [F.desc("unique_users"), TITLE],
        "place",
    )
    recommendations = get_top_unplayed(
        ranking, users.select(USER, global_key.alias("chart")), played, "chart", limit
    )
    return recommendations.select(USER, "title_rank", TITLE, "unique_users")


def recommend_from_candidates(
    played: DataFrame,
    edges: DataFrame,
    rank_candidates: Callable[[DataFrame, Sequence[str]], DataFrame],
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    """Generate candidates by following ``edges`` from each user's ``played`` titles, then rank them per user.

    An edge links a title to a ``similar_content_id`` with a ``weight``. ``rank_candidates`` receives each ``played``
    row once per outgoing edge, with the edge's target title and ``weight``, plus the original row with a null
    weight. ``extra_rows`` adds rows of the same form. ``rank_candidates`` also receives the columns that identify a
    user, and must group by them.

    Each title must have few edges, because they are sent as one array to every task that holds any of its users.
    """
    adjacency = edges.groupBy(TITLE).agg(
        F.collect_list(F.struct("similar_content_id", "weight")).alias("leads")
    )
    adjacency = adjacency.select(
        TITLE,
        F.col("leads.similar_content_id").alias("ends"),
        F.col("leads.weight").alias("weights"),
    )
    rows = played.withColumn("weight", F.lit(None).cast("double"))
    if extra_rows is not None:
        rows = union_all([rows, extra_rows], fill_missing=True)
    buckets = BucketLayout.of(played, USER, [TITLE], _PLAYS_PER_TASK)
    rows = buckets.join(
        buckets.gather(rows), adjacency, TITLE, asking=buckets.label(played), how="left"
    )
    original = F.array(
        F.struct(F.col(TITLE).alias("ends"), F.col("weight").alias("weights"))
    )
    out_edges = F.when(F.col("weight").isNull(), F.arrays_zip("ends", "weights"))
    exploded = F.inline(F.concat(original, F.coalesce(out_edges, F.array()))).alias(
        TITLE, "weight"
    )
    passthrough_cols = [name for name in played.columns if name != TITLE]
    return buckets.per_key(
        rows.select(BUCKET, *passthrough_cols, exploded), rank_candidates
    )


def recommend_similar_titles(
    played: DataFrame, neighbours: DataFrame, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Recommend unplayed ``neighbours`` of each user's played titles, ranked by summed similarity."""

    def rank_candidates(candidates: DataFrame, user_cols: Sequence[str]) -> DataFrame:
        scored = candidates.groupBy(*user_cols, TITLE).agg(
            F.sum("weight").alias("score"),
            F.count("*").alias("source_titles"),
            F.every(F.col("weight").isNotNull()).alias("unplayed"),
        )
        order = [round_score("score").desc(), TITLE]
        return top_per_group(
            scored.where("unplayed"), user_cols, order, limit, "title_rank"
        )

    ranked = recommend_from_candidates(
        played, neighbours.withColumnRenamed("similarity", "weight"), rank_candidates
    )
    return ranked.select(USER, "title_rank", TITLE, "score", "source_titles")


def evaluate_recommendations(
    predictions: DataFrame, targets: DataFrame, k_values: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute hit rate, mean precision and mean recall at ``k`` against ``targets``, for each ``k`` in ``k_values``.

    Every user with a target is included, even without recommendations. The metrics are null if no user has a target.
    """
    ranked_targets = targets.join(
        predictions.select(USER, TITLE, "title_rank"), [USER, TITLE], "left"
    )
    hits_per_user = ranked_targets.groupBy(USER).agg(
        F.count("*").alias("targets"),
        *(F.count_if(F.col("title_rank") <= k).alias(f"hits_{k}") for k in k_values),
    )
    metrics = (
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.avg(F.sign(f"hits_{k}")).alias("hit_rate"),
            F.avg(F.col(f"hits_{k}") / k).alias("mean_precision"),
            F.avg(F.col(f"hits_{k}") / F.col("targets")).alias("mean_recall"),
        )
        for k in k_values
    )
    return hits_per_user.select(F.array(*metrics).alias("measures")).select(
        F.inline("measures")
    )
