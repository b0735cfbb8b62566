"""Top-N rankings: popular titles, trending titles and each user's unfinished titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.dates import week_start
from earmark.operators.ranking import top_per_group
from earmark.preparation.catalog import Catalog
from earmark.preparation.usage import Usage
from earmark.schema import GENRE, SESSION_DATE, TITLE, USER


def get_top_titles_by_genre(
    content_mart: DataFrame, catalog: Catalog, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` titles in each genre by unique users."""
    by_genre = content_mart.join(catalog.genres(), TITLE)
    ranked = top_per_group(
        by_genre, [GENRE], [F.desc("unique_users"), TITLE], limit, "title_rank"
    )
    return ranked.select(
        GENRE, "title_rank", TITLE, "unique_users", "avg_finished_percent"
    )


def get_weekly_trending_titles(usage: Usage, limit: int = 20) -> DataFrame:
    """Return each week's top ``limit`` titles by week-over-week growth in identified users."""
    weekly_users = (
        usage.identified()
        .dated()
        .with_column("week_start", week_start(SESSION_DATE))
        .distinct("week_start", TITLE, USER)
        .groupBy("week_start", TITLE)
        .agg(F.count("*").alias("users"))
    )
    previous_week = (
        Window.partitionBy(TITLE)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_users.withColumn(
            "previous_users", F.coalesce(F.sum("users").over(previous_week), F.lit(0))
        )
        .withColumn("growth", F.col("users") - F.col("previous_users"))
        .where(F.col("growth") > 0)
    )
    ranked = top_per_group(
        trending, ["week_start"], [F.desc("growth"), TITLE], limit, "trend_rank"
    )
    return ranked.select(
        "week_start", "trend_rank", TITLE, "users", "previous_users", "growth"
    )


def get_unfinished_titles(user_content_mart: DataFrame, limit: int = 5) -> DataFrame:
    """Return up to ``limit`` in-progress titles per identified user, ranked by most recent play."""
    in_progress = (
        F.col(USER).isNotNull()
        & (F.col("total_hours") > 0)
        & (F.col("is_completed") == 0)
    )
    order = [F.desc_nulls_last("last_listening_date"), TITLE]
    ranked = top_per_group(
        user_content_mart.where(in_progress), [USER], order, limit, "shelf_rank"
    )
    return ranked.select(
        USER, "shelf_rank", TITLE, "finished_percent", "last_listening_date"
    )
