"""Toxicity scoring based on compression distance.

Each window of a text is compressed with a toxic and a non-toxic dictionary, and counts as a hit if the toxic one
saves enough bytes. A document is scored by its most toxic span of windows, so a toxic passage counts regardless of
its position. The hit threshold and the mapping from span score to probability are calibrated on texts held out from
dictionary training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.compression import Dictionaries, train_dictionaries, tokenize
from earmark.llm.corpus import DOC_ID, TEXT, limit_arrow_batch_size
from earmark.llm.expressions import bind
from earmark.llm.relational import sample_balanced, store
from earmark.operators.frames import repartition_for_fan_out
from earmark.operators.ranking import top_per_group

_NUM_FOLDS = 3
_CANDIDATE_GAINS = (1, 2, 3, 4, 5)
_MAX_WORD_LENGTH = 48

# Span score penalty per window without a hit, so that hits accumulate only within a few hundred words of each other.
_DECAY_RATE = 0.03
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries, the minimum gain in bytes for a window to be a hit, and the calibration weights."""

    dictionaries: Dictionaries
    min_gain: int
    weights: np.ndarray

    def scores(self, texts: pd.Series) -> pd.Series:
        """Return the probability that each text is toxic."""
        compute_gains = self.dictionaries.meter()
        features = np.array(
            [
                _extract_features(compute_gains(tokenize(text)), self.min_gain)
                for text in texts
            ]
        )
        return pd.Series(
            _sigmoid(features.reshape(len(texts), len(self.weights)) @ self.weights)
        )


def train_toxicity_model(
    examples: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 8_000,
    max_words: int = 100_000,
) -> ToxicityModel:
    """Train a model on a class-balanced sample of at most ``max_examples`` rows with ``text`` and a 0/1 ``label_col``.

    The dictionaries are built from the sample's ``max_words`` most frequent words. Only their counts and a few
    features per example are collected to the driver. Calibration reweights the sample to the true class priors. Rows
    with any other label are skipped, and duplicates and near-duplicates count once. Unless both classes are present,
    no text is scored as toxic.
    """
    limit_arrow_batch_size(examples.sparkSession)
    labelled = examples.select(TEXT, F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1)
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    sample = _deduplicate_sample(
        repartition_for_fan_out(sample_balanced(labelled, "label", max_examples), TEXT)
    )
    sample = store(
        repartition_for_fan_out(sample, TEXT).withColumn(
            "fold", F.pmod(F.hash(TEXT), F.lit(_NUM_FOLDS))
        ),
        "sample",
    )

    words, counts = _count_document_frequencies(sample, max_words)
    dictionaries = train_dictionaries(words, *counts.sum(axis=0))
    if len(class_counts) < 2:
        return ToxicityModel(dictionaries, 1, np.array([-10.0, 0, 0, 0]))
    out_of_fold_dicts = [
        train_dictionaries(words, *(counts.sum(axis=0) - counts[fold]))
        for fold in range(_NUM_FOLDS)
    ]
    features, labels = _extract_out_of_fold_features(sample, out_of_fold_dicts)
    class_priors = np.array([class_counts[0], class_counts[1]]) / sum(
        class_counts.values()
    )
    sample_weights = (
        class_priors * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels]
    fits = {
        gain: _fit_logistic_regression(features[:, index], labels, sample_weights)
        for index, gain in enumerate(_CANDIDATE_GAINS)
    }
    min_gain = min(fits, key=lambda gain: fits[gain][1])
    return ToxicityModel(dictionaries, min_gain, fits[min_gain][0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` of each input row and a toxicity ``score`` from 0 to 1 for its full text.

    Null or empty text gets the same score as any text with no hits. Rows are scored independently, so null ids and
    duplicates are preserved. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(DOC_ID, _score(model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return F.pandas_udf(lambda texts: model.scores(texts), "double")(TEXT)


def _extract_features(gains: np.ndarray, min_gain: int) -> list[float]:
    """Return an intercept, a hit indicator, and the logs of the maximum span score and the number of windows."""
    cumulative_scores = np.cumsum(
        np.concatenate(([0.0], np.where(gains >= min_gain, 1.0, -_DECAY_RATE)))
    )
    max_span_score = (
        cumulative_scores - np.minimum.accumulate(cumulative_scores)
    ).max()
    return (
        [1.0, 1.0, np.log(max_span_score), np.log(len(gains))]
        if max_span_score > 0
        else [1.0, 0.0, 0.0, 0.0]
    )


def _tokenize_column() -> Column:
    """Return the column expression equivalent of :func:`tokenize`."""
    return F.regexp_extract_all(F.lower(TEXT), F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates by keeping one example per label and MinHash value.

    Otherwise every word of a heavily duplicated toxic text would look toxic.
    """

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            words,
            lambda _, index: F.xxhash64(
                *(F.get(words, index + offset) for offset in range(5))
            ),
        )

    def compute_signature(hashes: Column) -> Column:
        rehashed = F.transform(hashes, lambda value: F.xxhash64(value))
        return F.array(F.array_min(hashes), F.array_max(hashes), F.array_min(rehashed))

    signature_cols = ("lowest", "highest", "lowest_rehashed")
    df = sample.withColumn(
        "extremes", bind(bind(_tokenize_column(), hash_shingles), compute_signature)
    )
    df = df.withColumns(
        {name: F.col("extremes")[index] for index, name in enumerate(signature_cols)}
    )
    for name in signature_cols:
        df = top_per_group(df, ["label", name], [TEXT], 1, "rank")
    return df.select(*sample.columns)


def _count_document_frequencies(
    sample: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent words and their document frequencies, indexed by fold, label and word."""
    fold_label_index = (2 * F.col("fold") + F.col("label")).alias("cell")
    vocabulary = (
        sample.select(
            fold_label_index,
            F.explode(F.array_distinct(_tokenize_column())).alias("word"),
        )
        .where(F.octet_length("word") <= _MAX_WORD_LENGTH)
        .groupBy(F.col("word").cast("binary").alias("word"))
        .agg(
            F.count("*").alias("all"),
            *(F.count_if(F.col("cell") == index) for index in range(2 * _NUM_FOLDS)),
        )
    )
    words, _, *count_cols = (
        vocabulary.orderBy(F.desc("all"), "word").limit(max_words).toArrow().columns
    )
    counts = np.array([column.to_numpy() for column in count_cols]).reshape(
        _NUM_FOLDS, 2, len(words)
    )
    return np.array(words.to_pylist(), bytes), counts


def _extract_out_of_fold_features(
    sample: DataFrame, out_of_fold_dicts: Sequence[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's features per candidate gain, from dictionaries trained without its fold, and its label."""

    def compute_features(texts: pd.Series, folds: pd.Series) -> pd.Series:
        gain_functions = [dictionaries.meter() for dictionaries in out_of_fold_dicts]
        all_gains = (
            gain_functions[fold](tokenize(text)) for text, fold in zip(texts, folds)
        )
        return pd.Series(
            [
                np.ravel([_extract_features(gains, gain) for gain in _CANDIDATE_GAINS])
                for gains in all_gains
            ]
        )

    rows = sorted(
        sample.select(
            "label", F.pandas_udf(compute_features, "array<double>")(TEXT, "fold")
        ).collect()
    )
    labels, features = zip(*rows)
    return np.array(features).reshape(len(rows), len(_CANDIDATE_GAINS), -1), np.array(
        labels
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with damped Newton steps, and return its weights and log loss."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (sample_weights * (probs - labels)) + ridge @ weights
        )
    return weights, float(
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    )
