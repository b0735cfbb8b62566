"""Feature drift in user profiles, used to decide when segments and models need retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.marts.builder import MartBuilder
from earmark.operators.frames import unpivot_values
from earmark.operators.ranking import running_sums
from earmark.preparation.sessions import SessionFilter
from earmark.preparation.usage import Usage
from earmark.sources.scratch import materialize

NUMERIC_FEATURES = (
    "total_hours",
    "active_days",
    "unique_content_count",
    "unique_genres_count",
    "completion_rate",
    "adult_content_count",
    "kids_content_count",
)
TEXT_FEATURES = ("favorite_genre", "favorite_content_type", "favourite_platform")

_PERIODS = ("old", "new")


def compute_feature_drift(
    usage: Usage, baseline: SessionFilter, comparison: SessionFilter
) -> DataFrame:
    """Return each feature's drift ``distance`` and the count of identified users with a value in each period.

    Numeric features are rounded to 6 decimals and use the Kolmogorov-Smirnov distance; text features use the total
    variation distance. The distance is exact, lies between 0 and 1, and is null if either period has no values. The
    periods may overlap, and both are computed in a single pass over the sessions.
    """
    counts = materialize(
        _count_users_per_value(_profiles(usage, baseline, comparison)), "feature-values"
    )
    feature_names = usage.sessions.sparkSession.range(1).select(
        F.explode(F.lit([*NUMERIC_FEATURES, *TEXT_FEATURES])).alias("feature")
    )
    totals = feature_names.unionByName(counts, allowMissingColumns=True).groupBy(
        "feature"
    )
    totals = totals.agg(
        *(F.zeroifnull(F.sum(period)).alias(f"{period}_users") for period in _PERIODS)
    )

    is_text = F.col("feature").isin(*TEXT_FEATURES)
    frequencies = running_sums(
        counts.where(~is_text), "feature", ["number"], _PERIODS
    ).unionByName(counts.where(is_text))
    abs_diff = F.abs(
        F.try_divide("old", "old_users") - F.try_divide("new", "new_users")
    )
    distance = F.when(is_text, F.sum(abs_diff) / 2).otherwise(F.max(abs_diff))
    # Both totals and distances have one row per feature, so they are safe to broadcast.
    distances = (
        frequencies.join(F.broadcast(totals), "feature")
        .groupBy("feature")
        .agg(distance.alias("distance"))
    )
    return totals.join(F.broadcast(distances), "feature", "left")


def _profiles(
    usage: Usage, baseline: SessionFilter, comparison: SessionFilter
) -> DataFrame:
    periods = F.array_compact(
        F.array(F.when(baseline.condition, "old"), F.when(comparison.condition, "new"))
    )
    period_usage = (
        usage.identified()
        .where(baseline.condition | comparison.condition)
        .with_column("period", F.explode(periods))
    )
    return MartBuilder(period_usage, by=("period",)).user_mart()


def _count_users_per_value(profiles: DataFrame) -> DataFrame:
    """Count users in each period by feature and non-null value, stored in either ``number`` or ``text``."""
    values = {
        name: F.struct(F.round(name, 6), F.lit(None)) for name in NUMERIC_FEATURES
    }
    values |= {name: F.struct(F.lit(None), name) for name in TEXT_FEATURES}
    typed_values = {
        name: value.cast("struct<number: double, text: string>")
        for name, value in values.items()
    }
    return (
        profiles.select("period", unpivot_values(typed_values, "feature", "value"))
        .select("period", "feature", "value.*")
        .dropna(how="all", subset=["number", "text"])
        .groupBy("feature", "number", "text")
        .agg(
            *(
                F.count_if(F.col("period") == period).alias(period)
                for period in _PERIODS
            )
        )
    )
