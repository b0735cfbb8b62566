"""Behavioural segmentation by clustering user profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.schema import USER
from earmark.sources.scratch import materialize

_SEED = 17


def cluster_users(user_mart: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster non-null users with k-means on standardized activity, diversity, completion and share of kids titles."""
    profiles = materialize(
        user_mart.where(F.col(USER).isNotNull()).select(
            USER,
            *(
                F.log1p(name).alias(name)
                for name in ("total_hours", "active_days", "unique_content_count")
            ),
            "completion_rate",
            (F.col("kids_content_count") / F.col("unique_content_count")).alias(
                "kids_share"
            ),
        ),
        "profiles",
    )
    feature_cols = profiles.columns[1:]
    stats = profiles.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, stats)
        if stddev
    ]
    if not standardized:
        return profiles.select(USER, F.lit(0).alias("cluster_id"))

    feature_vectors = profiles.select(
        USER, array_to_vector(F.array(*standardized)).alias("features")
    )
    model = KMeans(
        k=num_clusters, seed=_SEED, maxIter=40, tol=0.01, predictionCol="cluster_id"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
