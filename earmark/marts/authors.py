"""The author mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import round_hours
from earmark.operators.ranking import leader
from earmark.preparation.usage import Usage
from earmark.schema import AUTHOR, TITLE, USER


def compute_author_reach(usage: Usage) -> DataFrame:
    """Compute the title count, unique users, total hours, returning users and most played title per non-null author.

    Returning users are those who played two or more of the author's titles.
    """
    has_author = F.col(AUTHOR).isNotNull()
    title_stats = (
        usage.tallies(AUTHOR, TITLE)
        .where(has_author)
        .groupBy(AUTHOR, TITLE)
        .agg(F.sum("total_hours").alias("title_hours"))
        .groupBy(AUTHOR)
        .agg(
            F.count("*").alias("content_count"),
            F.sum("title_hours").alias("total_hours"),
            leader(F.col(TITLE), round_hours("title_hours")).alias("top_content_id"),
        )
    )
    user_stats = (
        usage.distinct(AUTHOR, USER, TITLE)
        .where(has_author)
        .groupBy(AUTHOR, USER)
        .agg(F.count("*").alias("titles"))
        .groupBy(AUTHOR)
        .agg(
            F.count(USER).alias("unique_users"),
            F.count(F.when(F.col("titles") >= 2, F.col(USER))).alias("returning_users"),
        )
    )
    return title_stats.join(user_stats, AUTHOR).select(
        AUTHOR,
        "content_count",
        "unique_users",
        "total_hours",
        "returning_users",
        "top_content_id",
    )
