"""Title and genre similarity based on audience overlap.

``played`` always holds distinct (user, title) pairs for identified users, as returned by :func:`played_titles`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import SCORE_DECIMALS
from earmark.operators.buckets import BUCKET, BucketLayout
from earmark.operators.cooccurrence import (
    OverlapCriteria,
    find_nearest_items,
    find_overlapping_items,
)
from earmark.operators.graphs import connected_components, propagate_from_seeds
from earmark.operators.joins import adaptive_skew_join
from earmark.preparation.catalog import Catalog
from earmark.preparation.usage import Usage
from earmark.schema import GENRE, TITLE, USER
from earmark.sources.scratch import materialize

# Number of sessions whose (user, title) pairs one task can sort in memory.
_SESSIONS_PER_TASK = 500_000


def played_titles(usage: Usage) -> DataFrame:
    """Return distinct (user, title) pairs, materialized because downstream jobs scan them several times.

    Sessions are shuffled once, by user. Each user's rows are stored contiguously, which keeps the files and all
    later shuffles by user small.
    """
    sessions = usage.identified().sessions.select(USER, TITLE)
    buckets = BucketLayout.of(sessions, USER, [TITLE], _SESSIONS_PER_TASK)
    titles_per_user = (
        buckets.gather(sessions)
        .groupBy(USER, BUCKET)
        .agg(F.collect_set(TITLE).alias("titles"))
    )
    try:
        titles_per_user.persist().count()
        pairs = titles_per_user.select(USER, BUCKET, F.explode("titles").alias(TITLE))
        matched_pairs = buckets.join(
            pairs, usage.catalog.copies_by(), TITLE, asking=pairs
        )
        return materialize(
            matched_pairs.select(USER, TITLE).sortWithinPartitions(USER, TITLE),
            "played",
        )
    finally:
        titles_per_user.unpersist()


def find_nearest_titles(
    played: DataFrame, limit: int = 10, min_shared: int = 2
) -> DataFrame:
    """Find each title's nearest neighbours by audience cosine similarity."""
    return find_nearest_items(played, USER, TITLE, limit, min_shared).select(
        F.col("item").alias(TITLE),
        F.col("rank").alias("neighbour_rank"),
        F.col("partner").alias("similar_content_id"),
        F.col("shared").alias("shared_users"),
        F.col("cosine").alias("similarity"),
    )


def find_overlapping_audiences(
    played: DataFrame, min_jaccard: float = 0.3, min_users: int = 5
) -> DataFrame:
    """Find title pairs whose audiences have a Jaccard similarity of at least ``min_jaccard``.

    Matching titles must have similar audience sizes, which prunes most pairs before the shuffle with no false negatives.
    """
    min_shared = math.ceil(
        round(2 * min_users * min_jaccard / (1 + min_jaccard), SCORE_DECIMALS)
    )
    pairs = find_overlapping_items(
        played,
        USER,
        TITLE,
        OverlapCriteria(min_shared, min_share=min_jaccard, min_size=min_users),
    )
    return pairs.select(
        F.col("item_a").alias("content_id_a"),
        F.col("item_b").alias("content_id_b"),
        F.col("shared").alias("shared_users"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "jaccard"
        ),
    ).where(F.col("jaccard") >= min_jaccard)


def cluster_titles(
    played: DataFrame, min_shared: int = 3, min_cosine: float = 0.25
) -> DataFrame:
    """Cluster played titles into the connected components of the audience similarity graph.

    One edge to a group of interchangeable neighbours is enough, because the rest are connected transitively.
    """
    criteria = OverlapCriteria(min_shared, min_share=min_cosine**2, connect_only=True)
    shared = F.col("shared").cast("double")
    size_a = F.col("size_a").cast("double")
    is_similar = shared * shared >= min_cosine**2 * size_a * F.col("size_b")
    members = connected_components(
        find_overlapping_items(played, USER, TITLE, criteria).where(is_similar),
        "item_a",
        "item_b",
    )
    members = members.select(
        F.col("node").alias(TITLE), F.col("component").alias("family_id")
    )
    member_counts = members.groupBy("family_id").agg(F.count("*").alias("others"))
    titles = played.select(TITLE).distinct().join(members, TITLE, "left")
    titles = titles.withColumn("family_id", F.coalesce("family_id", TITLE))
    return adaptive_skew_join(titles, member_counts, ["family_id"], "left").select(
        TITLE, "family_id", (1 + F.coalesce("others", F.lit(0))).alias("family_size")
    )


def infer_missing_genres(neighbours: DataFrame, catalog: Catalog) -> DataFrame:
    """Propagate genres to titles that have none from their nearest neighbour with known or inferred genres."""
    genres = materialize(catalog.genres(), "genres")
    edges = neighbours.select(
        F.col(TITLE).alias("node"),
        F.col("similar_content_id").alias("neighbour"),
        F.col("neighbour_rank").alias("rank"),
    )
    propagated = propagate_from_seeds(
        genres.select(F.col(TITLE).alias("node")).distinct(), edges
    )
    return adaptive_skew_join(
        propagated, genres.withColumnRenamed(TITLE, "origin"), ["origin"]
    ).select(
        F.col("node").alias(TITLE),
        GENRE,
        F.col("neighbour").alias("source_content_id"),
        F.col("step").alias("fill_round"),
    )


def compute_genre_lift(usage: Usage, min_shared: int = 5) -> DataFrame:
    """Compute lift (observed over expected shared users) for genre pairs sharing at least ``min_shared`` users."""
    user_genres = materialize(usage.identified().distinct(USER, GENRE), "tastes")
    total_users = user_genres.select(F.count_distinct(USER).cast("double")).scalar()
    return find_overlapping_items(
        user_genres, USER, GENRE, OverlapCriteria(min_shared)
    ).select(
        F.col("item_a").alias("genre_a"),
        F.col("item_b").alias("genre_b"),
        F.col("size_a").alias("users_a"),
        F.col("size_b").alias("users_b"),
        F.col("shared").alias("shared_users"),
        (
            F.col("shared")
            * total_users
            / (F.col("size_a").cast("double") * F.col("size_b"))
        ).alias("lift"),
    )
