import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from earmark.llm import near_dedup
from earmark.llm.minmax_hash import MinMaxHasher, shingle_hashes
from earmark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparison import rows_of
from tests.llm.samples import sort_rows, prose, table, with_clashing_columns, words

TRIGRAM_SIMILARITY = SimilarityConfig(3, Fraction(85, 100))


def brute_force(texts, config):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(config.shingle_words))))
        for text in texts
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((components[i], components[j]))
        if low != high and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= config.threshold * len(shingle_sets[i] | shingle_sets[j]):
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for new_word in words(seed, num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[], [new_word], [tokens[position], new_word]]
        )
    return " ".join(tokens)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    tokens = words(1, 3000)
    left = shingle_hashes(" ".join(tokens[:2402]), 3)
    right = shingle_hashes(" ".join(tokens[600:]), 3)
    hashers = [MinMaxHasher(0.8, 1e-5, seed) for seed in range(30)]
    match_rates = np.vstack(
        [hasher.signature(left) == hasher.signature(right) for hasher in hashers]
    ).mean(axis=0)
    assert match_rates == pytest.approx([0.6, 0.6], abs=0.03)


def test_large_cluster_near_threshold_is_exact_without_all_pairs_comparison(
    spark, no_broadcast, monkeypatch
):
    texts = [
        apply_random_edits(prose("hot", 120), seed % 9, seed) for seed in range(1, 400)
    ]
    texts += [
        f"{prose('passage', 80)} {prose(seed, 3 + seed % 25)}" for seed in range(150)
    ]
    texts += [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 120, 6)
    ]
    random.Random(1).shuffle(texts)
    candidate_batches = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda pairs, *args: candidate_batches.append(pairs)
        or original_confirm(pairs, *args),
    )
    result = find_near_duplicates(
        table(spark, enumerate(texts)), TRIGRAM_SIMILARITY
    ).drop("text_hash")
    assert rows_of(result) == brute_force(texts, TRIGRAM_SIMILARITY)
    assert sum(pairs.count() for pairs in candidate_batches) < 3 * len(texts)


def test_edge_cases_and_threshold_boundary(spark):
    at_threshold = words(1, 22)
    below_threshold = words(2, 21)
    long_text = prose(3, 50_000)
    rows = [
        (1, " ".join(at_threshold)),
        (2, " ".join(at_threshold[:19])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:18])),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Hi\x0bYOU"),
        (9, "hi you"),
        (9, "hi you"),
        (9, "É"),
        (10, "é"),
    ]
    rows += [(None, "hi you"), (11, long_text), (12, f"{long_text} more")]
    result = find_near_duplicates(
        with_clashing_columns(table(spark, rows)), TRIGRAM_SIMILARITY
    ).drop("text_hash")
    assert rows_of(result) == sort_rows(
        [(1, 20, 1, True), (2, 17, 1, False), (3, 19, 3, True), (4, 16, 4, True)]
        + [
            (5, 0, 5, True),
            (6, 0, 6, True),
            (7, 0, 7, True),
            (8, 1, 8, True),
            (9, 1, 8, False),
            (9, 1, 8, False),
        ]
        + [
            (9, 1, 9, True),
            (10, 1, 10, True),
            (None, 1, None, True),
            (11, 49_998, 11, True),
            (12, 49_999, 11, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
