"""Item-based collaborative filtering recommender with recency weighting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.discovery.recommendations import (
    RECOMMENDATION_LIMIT,
    recommend_from_candidates,
    recommend_most_popular,
    count_users_per_title,
)
from earmark.discovery.similarity import find_nearest_titles
from earmark.functions.dates import date_literal
from earmark.functions.measures import round_score
from earmark.operators.ranking import top_per_group
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, TITLE, USER
from earmark.sources.scratch import materialize

# Half-life of a title's weight in a user's preferences, measured from when the user last played it.
PREFERENCE_HALF_LIFE_DAYS = 14

# Pseudo-count added to each title's user count. Shrinks overconfident co-occurrence rates from small audiences.
PRIOR_USERS = 10

# The score of a user's most popular unplayed title. Kept small so popularity is only a fallback that pads short lists.
POPULARITY_SCORE = 0.001


def recommend(
    usage: Usage, cutoff: date | str, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Recommend the top unplayed titles to each user with sessions up to ``cutoff``, from titles others played by then.

    For each title, the model holds the fraction of its users who also played each of its nearest neighbours. A
    candidate's score is the sum of these co-occurrence rates over the user's titles, with exponential time decay.
    """
    age = F.datediff(date_literal(cutoff), F.max(BUSINESS_DATE))
    recency_weight = F.pow(0.5, age / PREFERENCE_HALF_LIFE_DAYS).alias("freshness")
    preferences = materialize(
        usage.identified().until(cutoff).per_pair(recency_weight), "tastes"
    )
    played = preferences.select(USER, TITLE)

    co_play_rate = F.col("shared_users") / (F.col("unique_users") + PRIOR_USERS)
    neighbours = (
        find_nearest_titles(played)
        .join(count_users_per_title(played), TITLE)
        .withColumn("weight", co_play_rate)
    )
    fallback = recommend_most_popular(
        played.select(USER).distinct(), played, limit
    ).select(
        USER,
        TITLE,
        F.lit(1.0).alias("freshness"),
        (POPULARITY_SCORE / F.col("title_rank")).alias("weight"),
    )

    def rank_candidates(candidates: DataFrame, user_cols: Sequence[str]) -> DataFrame:
        scored = candidates.groupBy(*user_cols, TITLE).agg(
            round_score(F.sum(F.col("freshness") * F.col("weight"))).alias("score"),
            F.every(F.col("weight").isNotNull()).alias("unplayed"),
        )
        return top_per_group(
            scored.where("unplayed"),
            user_cols,
            [F.desc("score"), TITLE],
            limit,
            "title_rank",
        )

    return recommend_from_candidates(
        preferences, neighbours, rank_candidates, fallback
    ).select(USER, "title_rank", TITLE, "score")
