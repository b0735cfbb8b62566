"""A random forest trained with MLlib and evaluated with native SQL expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.expressions import bind, typed_literal

_TREES_SCHEMA = "array<array<struct<feature: int, threshold: double, otherwise: int, vote: double>>>"


@dataclass(frozen=True)
class Forest:
    """A random forest with each tree stored as a list of nodes in preorder.

    A split's left child is the next node and its right child is at index ``otherwise``. A leaf holds a ``vote``.
    """

    trees: list[list[dict]]
    depth: int

    def share_of_votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict class 1 for ``features``, an array of doubles."""

        def predict_tree(values: Column, tree: Column) -> Column:
            def descend(index: Column, _: Column) -> Column:
                goes_left = F.get(values, tree[index].feature) <= tree[index].threshold
                return F.when(goes_left, index + 1).otherwise(
                    F.coalesce(tree[index]["otherwise"], index)
                )

            return F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)),
                F.lit(0),
                descend,
                lambda index: tree[index].vote,
            )

        def count_votes(values: Column) -> Column:
            return F.aggregate(
                typed_literal(self.trees, _TREES_SCHEMA),
                F.lit(0.0),
                lambda acc, tree: acc + predict_tree(values, tree),
            )

        return bind(features, count_votes) / len(self.trees)


def train_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> Forest:
    """Train a random forest on ``features`` (an array of doubles) and a boolean ``label``. Needs at least one row."""
    label = (
        F.col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    training_data = examples.select(
        array_to_vector("features").alias("features"), label
    )
    # MLlib stops growing a branch when no sampled feature improves it, so sample half of all features at each split.
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    ).fit(training_data)
    return Forest(
        [_parse_tree(text) for text in model.toDebugString.split("Tree ")[1:]],
        max_depth,
    )


def _parse_tree(debug_string: str) -> list[dict]:
    """Parse a tree from MLlib's debug string, the only place where the Python API exposes its splits."""
    nodes, split_stack = [], []
    for feature, threshold, vote in re.findall(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|Else", debug_string
    ):
        if feature:
            nodes.append({"feature": int(feature), "threshold": float(threshold)})
            split_stack.append(nodes[-1])
        elif vote:
            nodes.append({"vote": float(vote)})
        else:
            split_stack.pop()["otherwise"] = len(nodes)
    return nodes
