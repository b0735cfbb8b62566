"""Predict binary outcomes after a cutoff date by training on earlier cutoffs.

A *snapshot* is a point-in-time view of the data, a whole number of horizons before the cutoff. Snapshot 0 is the cutoff
itself and is the one scored. The labels of all earlier snapshots are known by the cutoff, so they are the training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import date_literal
from earmark.schema import BUSINESS_DATE
from earmark.sources.scratch import materialize

SNAPSHOT = "snapshot"

_PROBABILITY_DECIMALS = 6


def expand_to_snapshots(
    df: DataFrame, cutoff: date | str, horizon: int, training_snapshots: int
) -> DataFrame:
    """Explode dated rows across snapshots 0 to ``training_snapshots``, adding their ``age`` in days at each.

    A negative age marks a row in the horizon after the snapshot. To avoid leakage, use it for labels, never features.
    """
    age = F.datediff(date_literal(cutoff), BUSINESS_DATE) - F.col(SNAPSHOT) * horizon
    exploded = df.withColumn(
        SNAPSHOT, F.explode(F.sequence(F.lit(0), F.lit(training_snapshots)))
    )
    return exploded.withColumn("age", age).where(F.col("age") >= -horizon)


def predict(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    probability_col: str,
) -> DataFrame:
    """Return the snapshot 0 examples, adding ``probability_col``: the probability that the binary ``label_col`` is 1.

    Fits a logistic regression on ``features``. If the training set is empty or has only one class, every example gets
    the Laplace-smoothed base rate instead.
    """
    examples = materialize(examples, "examples")
    train_examples = examples.where(F.col(SNAPSHOT) > 0)
    num_examples, num_positives = train_examples.select(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if 0 < num_positives < num_examples:
        train_vectors = train_examples.select(
            array_to_vector(F.array(*features)).alias("features"), label_col
        )
        model = LogisticRegression(labelCol=label_col, regParam=1e-3, maxIter=50).fit(
            train_vectors
        )
        weighted_features = (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(weighted_features, model.intercept)))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return examples.where(F.col(SNAPSHOT) == 0).withColumn(
        probability_col, F.round(probability, _PROBABILITY_DECIMALS)
    )
