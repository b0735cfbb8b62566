"""Build user profiles in a single pass over the plays.

A profile covers five dimensions, or *facets*: titles, genres, content types, platforms and days. Rather than grouping
the plays five times and joining the results, each play is exploded into one row per facet value. The rows are
aggregated by user, facet and value, then by user to produce the profile. Both steps use map-side partial aggregation
before the shuffle, so even a user with a third of all sessions does not overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import round_hours, completion_fraction, total
from earmark.marts.plays import DAY_BLOCK
from earmark.operators.ranking import leader
from earmark.preparation.catalog import COPIES, GENRE_FACET, LABELS, TYPE_FACET
from earmark.schema import ADULT, DURATION, HOURS, KIDS, PLATFORM, TITLE, USER

# IDs of the facets derived from play columns. Numbering continues after the two facets in the title labels.
_PLAY_FACETS = {TITLE: 2, PLATFORM: 3, DAY_BLOCK: 4}


def build_user_profiles(plays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one profile per user and ``group_cols`` combination from plays joined with their title summaries.

    The null user represents many people, so it gets totals but no completion rate or favourites.
    """
    is_type, is_genre, is_title, is_platform, is_day_block = (
        F.col("facet") == facet
        for facet in (TYPE_FACET, GENRE_FACET, *_PLAY_FACETS.values())
    )
    completion = completion_fraction(F.col(HOURS), F.col(DURATION))

    def null_if_anonymous(value: Column) -> Column:
        return F.when(F.col(USER).isNotNull(), value)

    def get_favourite(facet_filter: Column) -> Column:
        return null_if_anonymous(
            leader(F.col("value"), round_hours(HOURS), among=facet_filter)
        )

    return (
        _aggregate_by_facet(plays, group_cols)
        .groupBy(USER, *group_cols)
        .agg(
            F.sum(F.when(is_title, F.col(HOURS))).alias("total_hours"),
            total(F.when(is_day_block, F.bit_count("day_bits"))).alias("active_days"),
            F.count_if(is_title).alias("unique_content_count"),
            null_if_anonymous(F.nullifzero(F.count_if(is_genre))).alias(
                "unique_genres_count"
            ),
            null_if_anonymous(F.avg(F.when(is_title, completion))).alias(
                "completion_rate"
            ),
            get_favourite(is_genre).alias("favorite_genre"),
            get_favourite(is_type).alias("favorite_content_type"),
            get_favourite(is_platform).alias("favourite_platform"),
            F.max("last_date").alias("last_date"),
            F.count_if(is_title & F.col(ADULT)).alias("adult_content_count"),
            F.count_if(is_title & F.col(KIDS)).alias("kids_content_count"),
        )
    )


def _aggregate_by_facet(plays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate plays by user, facet and value. Plays without labels produce no genre or content type rows."""
    facet_structs = (
        F.struct(
            F.lit(code).alias("facet"),
            F.col(name).cast("string").alias("value"),
            F.col(COPIES).alias("mentions"),
        )
        for name, code in _PLAY_FACETS.items()
    )
    label_cols = [LABELS] if LABELS in plays.columns else []
    return (
        plays.select(
            "*", F.inline_outer(F.concat(F.array(*facet_structs), *label_cols))
        )
        .groupBy(USER, *group_cols, "facet", "value")
        .agg(
            F.sum(F.col(HOURS) * F.col("mentions")).alias(HOURS),
            F.bit_or("day_bits").alias("day_bits"),
            F.max("last_date").alias("last_date"),
            F.max(DURATION).alias(DURATION),
            F.bool_or(ADULT).alias(ADULT),
            F.bool_or(KIDS).alias(KIDS),
        )
    )
