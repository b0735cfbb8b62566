"""Approximate reports based on sketches, which shuffle a few kilobytes per group instead of every user ID.

Distinct user counts use theta sketches. A theta sketch retains the smallest user ID hashes, so it is exact at low
cardinality and unaffected by row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.quantiles import approx_weighted_quantiles
from earmark.preparation.catalog import COPIES
from earmark.preparation.usage import Usage
from earmark.schema import (
    CONTENT_TYPE,
    GENRE,
    HOURS,
    PLATFORM,
    SESSION_DATE,
    TITLE,
    USER,
)
from earmark.sources.scratch import materialize

# Each sketch retains 2 ** 13 hashes, giving a standard error of about 1.1% in at most 64 kB.
SKETCH_BITS = 13

LENGTH_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def session_length_quantiles(usage: Usage, rank_error: float = 0.001) -> DataFrame:
    """Return approximate p50, p90 and p99 session lengths and exact session counts per platform and content type."""
    sessions_df = usage.sessions_with(usage.catalog.copies_by(CONTENT_TYPE))
    quantiles_df = approx_weighted_quantiles(
        sessions_df,
        [PLATFORM, CONTENT_TYPE],
        HOURS,
        COPIES,
        LENGTH_QUANTILES,
        rank_error,
    )
    return quantiles_df.withColumnRenamed(COPIES, "sessions")


def title_reach(usage: Usage, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return the exact session count and the approximate user count and popularity of each played title.

    The total audience is estimated by merging the per-title sketches, so sessions are scanned only once.
    """
    sketches_df = usage.sessions.groupBy(TITLE).agg(
        F.count("*").alias("sessions"),
        F.theta_sketch_agg(_hash_user_id(), sketch_bits).alias("users"),
        F.max(F.col(USER).isNull().cast("int")).alias("null_users"),
    )
    matched_df = materialize(
        sketches_df.join(usage.catalog.copies_by(), TITLE), "title-sketches"
    )
    audience_df = matched_df.select(
        F.theta_sketch_estimate(F.theta_union_agg("users", sketch_bits))
        + F.max("null_users")
    )
    return matched_df.select(
        TITLE,
        (F.col("sessions") * F.col(COPIES)).alias("sessions"),
        F.theta_sketch_estimate("users").alias("approx_users"),
        audience_df.scalar().alias("approx_audience"),
    ).withColumn("approx_popularity", F.col("approx_users") / F.col("approx_audience"))


def rolling_genre_audience(
    usage: Usage, window_days: int = 28, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct users over the trailing ``window_days`` for each genre and each date it was played."""
    sessions_df = usage.identified().dated().sessions_with(usage.catalog.genres())
    daily_df = sessions_df.groupBy(GENRE, SESSION_DATE).agg(
        F.theta_sketch_agg(_hash_user_id(), sketch_bits).alias("users")
    )
    window = (
        Window.partitionBy(GENRE)
        .orderBy(F.unix_date(SESSION_DATE))
        .rangeBetween(1 - window_days, 0)
    )
    approx_users = F.theta_sketch_estimate(
        F.theta_union_agg("users", sketch_bits).over(window)
    )
    return daily_df.select(
        GENRE, SESSION_DATE, approx_users.alias(f"approx_users_{window_days}d")
    )


def _hash_user_id() -> Column:
    """Hash non-null user IDs. Sketches would otherwise skip the empty string, which is a valid user ID."""
    return F.when(F.col(USER).isNotNull(), F.xxhash64(USER))
