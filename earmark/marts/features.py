"""Recommender features built by joining the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import adaptive_skew_join
from earmark.preparation.catalog import Catalog
from earmark.schema import GENRE, TITLE, USER


def build_user_title_features(
    marts: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Build one row per non-null user and played title, with progress, user and title metrics, and genre affinity.

    ``marts`` must contain the user-content, user-genre, user and content marts by name, ideally as materialized tables.
    """
    pairs = (
        marts["user_content_mart"]
        .where(F.col(USER).isNotNull())
        .select(USER, TITLE, "finished_percent")
    )
    users = marts["user_mart"].select(
        USER,
        F.col("total_hours").alias("user_hours"),
        F.col("completion_rate").alias("user_completion_rate"),
    )
    titles = marts["content_mart"].select(
        TITLE,
        F.col("popularity").alias("title_popularity"),
        F.col("avg_finished_percent").alias("title_finished_percent"),
    )
    # Collect genres into an array per title and a map per user, so the joins don't fan out by genre.
    genres = (
        catalog.genres()
        .groupBy(TITLE)
        .agg(F.sort_array(F.collect_list(GENRE)).alias("genres"))
    )
    genre_map = F.map_from_entries(
        F.collect_list(F.struct(GENRE, F.struct("total_hours", "genre_rank")))
    )
    affinities = marts["user_genre_mart"].groupBy(USER).agg(genre_map.alias("tastes"))
    features = adaptive_skew_join(
        pairs, titles.join(genres, TITLE, "left").hint("merge"), [TITLE]
    )
    features = adaptive_skew_join(
        features,
        users.join(affinities.hint("merge"), USER, "left").hint("merge"),
        [USER],
    )
    genre_matches = F.array_compact(
        F.transform("genres", lambda genre: F.try_element_at("tastes", genre))
    )
    genre_hours = F.aggregate("matches.total_hours", F.lit(0.0), lambda acc, x: acc + x)
    return features.withColumn("matches", genre_matches).select(
        *pairs.columns,
        *users.columns[1:],
        *titles.columns[1:],
        F.coalesce(genre_hours, F.lit(0.0)).alias("genre_hours"),
        F.array_min("matches.genre_rank").alias("best_genre_rank"),
    )
