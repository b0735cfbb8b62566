import math

import numpy as np
import pandas as pd
import pytest

from earmark.llm.neighbours import (
    CollisionIndex,
    CollisionConfig,
    find_nearest_neighbours,
)
from earmark.llm.queries import embedding_neighbours
from tests.comparison import rows_of
from tests.llm.samples import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_and_scores_against_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 48))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 50 = 0"),
        5,
        vectors_per_block=1500,
        queries_per_block=40,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query, neighbour)
        for query in range(0, 3000, 50)
        for neighbour in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    result = rows_of(result)
    assert [row[:2] for row in result] == [
        (query, rank) for query in range(0, 3000, 50) for rank in range(1, 6)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in result], abs=1e-12
    )
    assert len(expected & {(row[0], row[2]) for row in result}) >= 0.95 * len(expected)


def test_recall_on_sample_embeddings(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.stack(embeddings["embedding"]).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -math.inf)
    nearest_ids = ids[np.argsort(-similarities, kind="stable")[:, :5]]
    expected = {
        (query, neighbour)
        for query, neighbours in zip(ids, nearest_ids)
        if query % 50 == 0
        for neighbour in neighbours
    }
    result = rows_of(embedding_neighbours(spark, medium_dir), "query_id", "vec_id")
    assert len(result) == len(expected) and len(
        expected.intersection(result)
    ) >= 0.9 * len(expected)


def test_collision_counting_prunes_most_vectors_before_verification():
    vectors = np.random.default_rng(2).normal(size=(8000, 64))
    index = CollisionIndex(np.arange(8000), vectors, CollisionConfig())
    assert np.mean(
        [index.search(vectors[query], query, 5)[2] for query in range(20)]
    ) < 0.2 * len(vectors)


def test_edge_cases_and_ties(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (3, [1e300, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    rows += [(6, [1.0, 0.0, 0.0]), (7, None), (8, []), (9, [0.0, 0.0])]
    rows += [(10, [1.0, None]), (11, [math.nan, 1.0]), (12, [-math.inf, 1.0])]
    vectors = with_clashing_columns(
        table(spark, [*rows, (None, [1.0, 0.0])], VECTOR_SCHEMA)
    )
    queries = vectors.where("vec_id = 0 OR vec_id > 5")
    assert rows_of(find_nearest_neighbours(vectors, queries, 5)) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 5, -1.0),
    ]
    assert (
        find_nearest_neighbours(table(spark, [], VECTOR_SCHEMA), queries, 5).collect()
        == []
    )
