"""Query entry points that compute the marts and their component metrics from a data directory.

Queries that write their result do so under ``output_root`` (by default, a new subdirectory of the checkpoint
directory) and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.defaults import FAVOURITE_DIMENSIONS, PROFILE_DATES
from earmark.marts.authors import compute_author_reach
from earmark.marts.backfills import backfill_profiles, backfill_monthly_content
from earmark.marts.builder import MartBuilder
from earmark.marts.favourites import get_top_values
from earmark.marts.features import build_user_title_features
from earmark.marts.writer import write_marts
from earmark.operators.frames import unpivot_values
from earmark.preparation.usage import Usage
from earmark.schema import CONTENT_TYPE, GENRE, PLATFORM, TITLE, USER
from earmark.sources.folders import join_path, write_folder
from earmark.sources.mart_store import MartStore
from earmark.sources.scratch import resolve_output_folder


def user_content_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write progress metrics per user and title."""
    return _materialize_mart(spark, data_dir, output_root, "user_content_mart")


def user_genre_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each user's hours, completed titles and rank per genre."""
    return _materialize_mart(spark, data_dir, output_root, "user_genre_mart")


def user_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each user's profile, used for segmentation and as recommender features."""
    return _materialize_mart(spark, data_dir, output_root, "user_mart")


def content_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each played title's reach, completion and popularity, used for content ranking."""
    return _materialize_mart(spark, data_dir, output_root, "content_mart")


def daily_user_mart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each user's daily activity, used for retention and daily pattern analysis."""
    return _materialize_mart(spark, data_dir, output_root, "daily_user_mart")


def _materialize_mart(
    spark: SparkSession, data_dir: str, output_root: str | None, mart: str
) -> DataFrame:
    store = MartStore(spark, resolve_output_folder(spark, output_root, "marts"))
    return write_marts(Usage.read(spark, data_dir), store, [mart])[mart]


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hours, active days, last active date, and total, adult and kids title counts."""
    return MartBuilder(Usage.read(spark, data_dir)).user_activity()


def user_genre_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genres for each non-null user who played at least one."""
    user_genres = Usage.read(spark, data_dir).identified().distinct(USER, GENRE)
    return user_genres.groupBy(USER).agg(F.count("*").alias("unique_genres_count"))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean completion fraction per user and per title."""
    progress = MartBuilder(Usage.read(spark, data_dir)).user_content_mart()
    subjects = unpivot_values(
        {"user": F.col(USER), "title": F.col(TITLE)}, "subject", "subject_id"
    )
    return (
        progress.select(subjects, "finished_percent")
        .groupBy("subject", "subject_id")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("finished_percent").alias("completion_rate"),
        )
    )


def audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user count used as the popularity denominator. All null users count as one."""
    return MartBuilder(Usage.read(spark, data_dir)).audience_size()


def genre_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each non-null user's genres by hours, descending."""
    return (
        MartBuilder(Usage.read(spark, data_dir))
        .user_genre_mart()
        .select(USER, GENRE, "total_hours", "genre_rank")
    )


def favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the most hours for each non-null user who played at least one."""
    return _get_favourite(spark, data_dir, GENRE, "favorite_genre")


def favorite_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content type with the most hours for each non-null user."""
    return _get_favourite(spark, data_dir, CONTENT_TYPE, "favorite_content_type")


def favorite_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform with the most hours for each non-null user."""
    return _get_favourite(spark, data_dir, PLATFORM, "favourite_platform")


def _get_favourite(
    spark: SparkSession, data_dir: str, dimension: str, name: str
) -> DataFrame:
    favourites = get_top_values(Usage.read(spark, data_dir).identified(), [dimension])
    return favourites.select(USER, F.col("top_value").alias(name))


def top_value_by_hours(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = FAVOURITE_DIMENSIONS
) -> DataFrame:
    """Return each user's top value and its hours for each of ``dimensions``."""
    return get_top_values(Usage.read(spark, data_dir), dimensions)


def author_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's reach, loyal audience and top title."""
    return compute_author_reach(Usage.read(spark, data_dir))


def content_mart_by_month_geo(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    months: Sequence[date | str] | None = None,
) -> DataFrame:
    """Backfill the content mart per month and geography, partitioned by month, or overwrite only ``months``."""
    path = join_path(
        resolve_output_folder(spark, output_root, "backfill"),
        "content_mart_by_month_geo.parquet",
    )
    return backfill_monthly_content(Usage.read(spark, data_dir), path, months).read()


def user_mart_as_of(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    dates: Sequence[date | str] = PROFILE_DATES,
) -> DataFrame:
    """Backfill point-in-time user profiles as of each of ``dates``, partitioned by date."""
    path = join_path(
        resolve_output_folder(spark, output_root, "backfill"), "user_mart_as_of.parquet"
    )
    return backfill_profiles(Usage.read(spark, data_dir), path, dates).read()


def user_title_features(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write recommender features per non-null user and played title, along with the four upstream marts."""
    root = resolve_output_folder(spark, output_root, "features")
    usage = Usage.read(spark, data_dir)
    upstream_marts = [
        "user_content_mart",
        "user_genre_mart",
        "user_mart",
        "content_mart",
    ]
    features = build_user_title_features(
        write_marts(usage, MartStore(spark, root), upstream_marts), usage.catalog
    )
    return write_folder(features, join_path(root, "user_title_features.parquet"))
