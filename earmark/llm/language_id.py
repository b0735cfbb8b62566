"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2016).

Executors reduce each sampled training text to a fixed number of hashed character n-grams, so training memory usage
depends only on the training parameters. Prediction averages over all n-grams of the full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID, TEXT, limit_arrow_batch_size
from earmark.llm.relational import sample_balanced

UNDETERMINED = "und"

_BUCKET_BITS = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_CHARACTERS = 2**15

_SUBWORDS_PER_STEP = 48
_BATCH_SIZE = 32
_CALIBRATION_SHARE = 5
_SHORT_LENGTHS = (8, 32, 128)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``votes`` holds each bucket's embedding premultiplied by the softmax weights."""

    languages: tuple[str, ...]
    votes: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5

    def probabilities(
        self, logits: np.ndarray, num_subwords: np.ndarray | int
    ) -> np.ndarray:
        """Apply a temperature-scaled softmax, with a higher temperature for texts with fewer subwords."""
        return _softmax(
            logits * (self.sharpness * num_subwords / (num_subwords + self.half_length))
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of a text and its calibrated probability."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        logit_sum = np.zeros(len(self.languages))
        num_subwords = 0
        for buckets in hash_subwords(text):
            logit_sum += np.ones(len(buckets), np.float32) @ self.votes.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        probs = self.probabilities(logit_sum / num_subwords, num_subwords)
        return self.languages[probs.argmax()], float(probs.max())


def hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all lowercased character n-grams of length 2 to 4, in chunks of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _SLICE_CHARACTERS):
        chunk = padded[start : start + _SLICE_CHARACTERS + _MAX_SUBWORD_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = code_points * _HASH_MULTIPLIER
        for offset in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            yield hashes[:_SLICE_CHARACTERS] >> (32 - _BUCKET_BITS)


def train_language_model(
    examples: DataFrame,
    label: str = "lang",
    *,
    max_examples: int = 4_000,
    subwords_per_example: int = 512,
    dimensions: int = 16,
    epochs: int = 6,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a class-balanced sample of at most ``max_examples`` rows of ``text`` and ``label``.

    Each example is represented by ``subwords_per_example`` n-grams, evenly spaced over its full text.

    One fifth of each language's examples is held out to calibrate probabilities for long and short texts, and to
    choose the score threshold that achieves the target ``precision``. Rows with no label or no letters are skipped,
    and duplicate rows count once. If no examples remain, the returned model has no languages.
    """
    limit_arrow_batch_size(examples.sparkSession)
    valid_examples = examples.select(
        TEXT, F.col(label).cast("string").alias("language")
    ).where(F.col(TEXT).rlike(r"\p{L}"))
    subwords = F.pandas_udf(
        lambda texts: _sample_subwords(texts, subwords_per_example), "array<int>"
    )(TEXT)
    sample = sample_balanced(valid_examples, "language", max_examples)
    pdf = (
        sample.select(
            "language", F.xxhash64(TEXT).alias("order"), subwords.alias("subwords")
        )
        .toArrow()
        .to_pandas()
    )
    if pdf.empty:
        return LanguageModel((), np.zeros((0, 0), np.float32))
    pdf = pdf.sort_values(["order", "language"])
    languages, labels = np.unique(pdf["language"], return_inverse=True)
    buckets = np.stack(pdf["subwords"])
    is_holdout = (
        pdf.groupby("language").cumcount() % _CALIBRATION_SHARE
        == _CALIBRATION_SHARE - 1
    ).to_numpy()

    rng = np.random.default_rng(seed)
    bucket_logits = _fit_sgd(
        buckets[~is_holdout],
        np.eye(len(languages))[labels[~is_holdout]],
        dimensions,
        epochs,
        rng,
    )
    model = LanguageModel(tuple(languages), bucket_logits)
    return (
        _calibrate(model, buckets[is_holdout], labels[is_holdout], precision, rng)
        if is_holdout.any()
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its ``score`` from 0 to 1 and an ``accepted`` flag for each row.

    Text that is null or has no letters is labelled ``und`` with score 0 and is not accepted. Ties go to the first
    language in code point order. Rows are scored independently, so null ids and duplicates are preserved. Other
    columns are ignored.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [model.predict(text) for text in texts], columns=["language", "score"]
        )

    limit_arrow_batch_size(documents.sparkSession)
    predictions = documents.select(
        DOC_ID,
        F.pandas_udf(predict, "language string, score double")(TEXT).alias("best"),
    )
    return predictions.select(
        DOC_ID, "best.*", (F.col("best.score") >= model.min_score).alias("accepted")
    )


def _sample_subwords(texts: pd.Series, num_subwords: int) -> pd.Series:
    def sample_evenly(text: str) -> np.ndarray:
        buckets = np.concatenate(list(hash_subwords(text)))
        return buckets[np.arange(num_subwords) * len(buckets) // num_subwords].astype(
            np.int32
        )

    return pd.Series([sample_evenly(text) for text in texts], dtype=object)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    buckets: np.ndarray,
    targets: np.ndarray,
    dimensions: int,
    epochs: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize cross-entropy by stochastic gradient descent, with a learning rate that decays linearly to zero."""
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions))
    weights = rng.normal(0, dimensions**-0.5, (dimensions, targets.shape[1]))
    for learning_rate in np.linspace(
        1.0, 0.0, max(200, epochs * len(buckets) // _BATCH_SIZE), endpoint=False
    ):
        batch = rng.integers(len(buckets), size=_BATCH_SIZE)
        batch_buckets = buckets[
            batch[:, None],
            rng.integers(buckets.shape[1], size=(_BATCH_SIZE, _SUBWORDS_PER_STEP)),
        ]
        mean_embeddings = embeddings[batch_buckets].mean(axis=1)
        errors = _softmax(mean_embeddings @ weights) - targets[batch]
        np.subtract.at(
            embeddings,
            batch_buckets,
            (learning_rate / 4 * errors @ weights.T)[:, None, :],
        )
        weights -= learning_rate / 4 * mean_embeddings.T @ errors / _BATCH_SIZE
    return (embeddings @ weights).astype(np.float32)


def _calibrate(
    model: LanguageModel,
    buckets: np.ndarray,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the softmax temperature by maximum likelihood, then pick the lowest score threshold meeting ``precision``."""
    shuffled = rng.permuted(buckets, axis=1)
    eval_lengths = [
        *(length for length in _SHORT_LENGTHS if length < buckets.shape[1]),
        buckets.shape[1],
    ]
    logits = np.array(
        [
            model.votes[row[:length]].mean(axis=0)
            for length in eval_lengths
            for row in shuffled
        ]
    )
    lengths = np.repeat(eval_lengths, len(labels))[:, None]
    y_true = np.tile(labels, len(eval_lengths))

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, lengths)[np.arange(len(y_true)), y_true]
            + 1e-9
        ).mean()

    grid = product((0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 4.0), (0.0, 4.0, 16.0, 64.0))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(logits, lengths)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probs.argmax(axis=1) == y_true)[confidence_order]
    ) / np.arange(1, len(y_true) + 1)
    cutoff_indices = confidence_order[precision_at_k >= precision]
    return replace(
        model,
        min_score=(
            float(probs[cutoff_indices[-1]].max()) if len(cutoff_indices) else 1.0
        ),
    )
