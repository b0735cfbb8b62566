"""Query entry points that run the models on a data directory. Models with a ``cutoff`` never train on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.defaults import CUTOFF
from earmark.discovery.holdout import Holdout
from earmark.discovery.recommendations import (
    evaluate_recommendations,
    recommend_most_popular,
)
from earmark.discovery.similarity import played_titles
from earmark.marts.builder import MartBuilder
from earmark.models.churn import churn_risk
from earmark.models.clusters import cluster_users
from earmark.models.completion import completion_chance
from earmark.models.forecast import forecast_hours
from earmark.models.recommender import recommend
from earmark.models.vectors import train_title_embeddings
from earmark.operators.frames import union_all
from earmark.preparation.usage import Usage
from earmark.schema import PLATFORM, USER
from earmark.sources.folders import join_path, write_folder
from earmark.sources.scratch import resolve_output_folder


def recommend_titles(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Recommend ten unplayed titles per user, based on play history up to ``cutoff``."""
    return recommend(Usage.read(spark, data_dir), cutoff)


def recommender_backtest(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Evaluate the recommender and a popularity baseline on the two-week holdout after ``cutoff``."""
    usage = Usage.read(spark, data_dir)
    holdout = Holdout.at(usage, cutoff)
    recommendations_by_model = {
        "learned": recommend(usage, cutoff),
        "popularity": recommend_most_popular(
            holdout.targets.select(USER).distinct(), holdout.history
        ),
    }
    return union_all(
        evaluate_recommendations(recommendations, holdout.targets).select(
            F.lit(name).alias("recommender"), "*"
        )
        for name, recommendations in recommendations_by_model.items()
    )


def title_vectors(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write an embedding per played title under ``output_root``, as features for a downstream recommender."""
    vectors = train_title_embeddings(played_titles(Usage.read(spark, data_dir)))
    return write_folder(
        vectors,
        join_path(
            resolve_output_folder(spark, output_root, "vectors"),
            "title_vectors.parquet",
        ),
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-null user to one of six behavioural segments."""
    return cluster_users(
        MartBuilder(Usage.read(spark, data_dir).identified()).user_mart()
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next two weeks."""
    return churn_risk(Usage.read(spark, data_dir), cutoff)


def predict_completion(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Predict the probability that each title in progress is completed within two weeks."""
    return completion_chance(Usage.read(spark, data_dir), cutoff)


def forecast_user_hours(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Forecast daily hours over the next week for each user active in the last four weeks."""
    return forecast_hours(
        Usage.read(spark, data_dir), USER, cutoff, horizon=7, active_within=28
    )


def forecast_platform_hours(
    spark: SparkSession, data_dir: str, cutoff: date | str = CUTOFF
) -> DataFrame:
    """Forecast daily hours over the next two weeks for each platform."""
    return forecast_hours(Usage.read(spark, data_dir), PLATFORM, cutoff, horizon=14)
