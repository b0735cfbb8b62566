"""Brute-force reference implementations for the tests."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import pandas as pd


def smallest_in_component(edges: Sequence[tuple[Hashable, Hashable]]) -> dict:
    """Map each node of an undirected graph to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
