"""Ranking, similarity and recommendation queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.defaults import CUTOFF
from earmark.discovery import (
    charts,
    cold_start,
    recommendations,
    similarity,
    transitions,
)
from earmark.discovery.holdout import Holdout
from earmark.marts.builder import MartBuilder
from earmark.marts.favourites import get_top_values
from earmark.preparation.usage import Usage
from earmark.schema import GENRE, TITLE, USER
from earmark.sources.scratch import materialize


def top_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles in each genre by unique users."""
    usage = Usage.read(spark, data_dir)
    return charts.get_top_titles_by_genre(
        MartBuilder(usage).title_reach(), usage.catalog
    )


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 titles by week-over-week user growth."""
    return charts.get_weekly_trending_titles(Usage.read(spark, data_dir))


def continue_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 5 in-progress titles per user."""
    return charts.get_unfinished_titles(
        MartBuilder(Usage.read(spark, data_dir)).user_content_mart()
    )


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of genre pairs that share users."""
    return similarity.compute_genre_lift(Usage.read(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each title's 10 nearest neighbours by audience cosine similarity."""
    return similarity.find_nearest_titles(
        similarity.played_titles(Usage.read(spark, data_dir))
    )


def cold_start_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 most similar played titles, by genre and author, for each title with no plays."""
    usage = Usage.read(spark, data_dir)
    reach = (
        usage.distinct(USER, TITLE)
        .groupBy(TITLE)
        .agg(F.count(USER).alias("unique_users"))
    )
    return cold_start.find_nearest_played_titles(reach, usage.catalog)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs with high audience overlap. The result is exact, though callers only need high recall."""
    return similarity.find_overlapping_audiences(
        similarity.played_titles(Usage.read(spark, data_dir))
    )


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles with strongly overlapping audiences, such as the books in a series."""
    return similarity.cluster_titles(
        similarity.played_titles(Usage.read(spark, data_dir))
    )


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing genres for played titles by propagating them from each title's 3 nearest neighbours."""
    usage = Usage.read(spark, data_dir)
    neighbours = similarity.find_nearest_titles(
        similarity.played_titles(usage), limit=3
    )
    return similarity.infer_missing_genres(neighbours, usage.catalog)


def next_title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title-to-title transition counts and probabilities."""
    return transitions.compute_title_transitions(Usage.read(spark, data_dir))


def title_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank over the title transition graph."""
    return transitions.compute_title_pagerank(next_title_transitions(spark, data_dir))


def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular unplayed titles in each user's favourite genre."""
    usage = Usage.read(spark, data_dir)
    favourites = get_top_values(usage.identified(), [GENRE]).select(
        USER, F.col("top_value").alias(GENRE)
    )
    played = usage.distinct(USER, TITLE)
    return recommendations.recommend_by_favourite_genre(
        materialize(favourites, "favourites"),
        materialize(played, "played"),
        usage.catalog,
    )


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 unplayed titles most similar to each user's play history."""
    played = similarity.played_titles(Usage.read(spark, data_dir))
    return recommendations.recommend_similar_titles(
        played, similarity.find_nearest_titles(played)
    )


def popularity_backtest(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Evaluate the popularity recommender on plays after ``cutoff``, as a baseline for other recommenders."""
    holdout = Holdout.at(Usage.read(spark, data_dir), cutoff)
    predictions = recommendations.recommend_most_popular(
        holdout.targets.select(USER).distinct(), holdout.history
    )
    return recommendations.evaluate_recommendations(predictions, holdout.targets)
