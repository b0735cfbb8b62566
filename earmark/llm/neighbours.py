"""Approximate cosine nearest neighbour search using query-aware collision counting (Huang et al., "QALSH", 2015).

The index holds one sorted array of unit vector projections per random direction. A query centres a window on its
own projection in each array and widens all windows step by step, which is equivalent to rehashing with wider
buckets. Vectors that fall into enough windows become candidates and are scored exactly. The search stops once the
search radius covers the distance to the farthest of the current top-k neighbours.

Spark partitions vectors and queries into blocks of bounded size; each task indexes one vector block and runs one
query block against it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from earmark.llm.relational import store
from earmark.operators.frames import repartition_for_fan_out
from earmark.operators.ranking import top_per_group

VEC_ID, EMBEDDING = "vec_id", "embedding"

# Unrelated unit vectors are rarely closer than this, so a smaller radius would not prune any more candidates.
_INITIAL_RADIUS = 0.5
_MAX_DISTANCE = 2.0
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CollisionConfig:
    """QALSH parameters that control window growth and the collision threshold."""

    projections: int = 128
    # Window half-width, as a multiple of the search radius.
    reach: float = 1.25
    growth: float = 1.3
    # Allowed fraction of vectors at exactly the search radius that fall below the collision threshold.
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        probability = 2 * NormalDist().cdf(self.reach) - 1
        collision_dist = NormalDist(
            self.projections * probability,
            math.sqrt(self.projections * probability * (1 - probability)),
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))

    def directions(self, dimensions: int) -> np.ndarray:
        """Return random directions as columns, orthogonal within each batch to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        batch_size = min(dimensions, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimensions, batch_size)))[0]
            for _ in range(0, self.projections, batch_size)
        ]
        return np.hstack(bases)[:, : self.projections] * math.sqrt(dimensions)


class CollisionIndex:
    """In-memory index of sorted projection arrays for one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionConfig
    ) -> None:
        self._ids = ids
        self._vectors = _rescale_vectors(vectors)
        self._rule = config
        self._threshold = config.threshold
        self._norms = np.sqrt((self._vectors**2).sum(axis=1))
        self._directions = config.directions(vectors.shape[1])
        projected = self._directions.T @ self._vectors.T / self._norms
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and concatenate them so that one call can search them all.
        self._shifts = (
            np.arange(config.projections)
            * 4
            * (math.sqrt(vectors.shape[1]) + config.reach)
        )
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._starts = np.arange(config.projections) * len(ids)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the projections that fall within ``half_width`` of the corresponding centre."""
        bounds = (
            self._values.searchsorted(
                centres + self._shifts + [[-half_width], [half_width]]
            )
            - self._starts
        )
        start, end = bounds.astype(self._places.dtype)[:, :, None]
        # Unsigned subtraction wraps positions before the window to large values, so one comparison checks both bounds.
        in_window = self._places - start < end - start
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(in_window))
        )

    def search(
        self, query: np.ndarray, query_id: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and cosines of the ``limit`` nearest vectors found, and the number of candidates verified."""
        query = _rescale_vectors(query[None, :])[0]
        norm = math.sqrt((query**2).sum())
        centres = query @ self._directions / norm
        unverified = self._ids != query_id
        ids = self._ids[:0]
        cosines = np.zeros(0)
        n_verified = 0
        radius = _INITIAL_RADIUS
        while True:
            collisions = self.collisions(centres, self._rule.reach * radius)
            # At the maximum distance every vector is in range, regardless of its collision count.
            candidates = np.flatnonzero(
                unverified
                & (collisions >= (self._threshold if radius < _MAX_DISTANCE else 0))
            )
            unverified[candidates], n_verified = False, n_verified + len(candidates)
            ids = np.concatenate([ids, self._ids[candidates]])
            cosines = np.concatenate(
                [
                    cosines,
                    (self._vectors[candidates] * query).sum(axis=1)
                    / (self._norms[candidates] * norm),
                ]
            )
            top_k = np.lexsort((ids, -cosines))[:limit]
            ids, cosines = ids[top_k], cosines[top_k]
            kth_distance = (
                math.sqrt(max(0.0, 2 - 2 * cosines[-1])) + _ROUNDING_TOLERANCE
                if len(ids) == limit
                else math.inf
            )
            required_radius = min(kth_distance, _MAX_DISTANCE)
            if required_radius <= radius:
                return ids, cosines, n_verified
            radius = min(radius * self._rule.growth, required_radius)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    limit: int,
    config: CollisionConfig = CollisionConfig(),
    *,
    vectors_per_block: int = 8_192,
    queries_per_block: int = 65_536,
) -> DataFrame:
    """Find the ``limit`` approximate nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Results exclude the query's own
    id and vectors of a different dimension. If fewer than ``limit`` vectors remain, all are returned. Scores are
    exact, in double precision, and ties are broken by the smaller id. Rows are skipped if the id is null or the
    vector is null, zero or has a null or non-finite component. Duplicate ids keep their lexicographically smallest
    vector. Empty input returns no rows.
    """
    vectors = store(_get_valid_vectors(vectors), "vectors")
    queries = store(_get_valid_vectors(queries), "queries")
    num_vector_blocks = max(1, math.ceil(vectors.count() / vectors_per_block))
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def search_block(
        vectors_pdf: pd.DataFrame, queries_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        results = []
        if len(vectors_pdf) and len(queries_pdf):
            index = CollisionIndex(
                vectors_pdf[VEC_ID].to_numpy(), np.stack(vectors_pdf[EMBEDDING]), config
            )
            for query_id, query in zip(queries_pdf[VEC_ID], queries_pdf[EMBEDDING]):
                ids, cosines, _ = index.search(query, query_id, limit)
                results.extend(
                    (query_id, *neighbour) for neighbour in zip(ids, cosines)
                )
        return pd.DataFrame(results, columns=["query_id", VEC_ID, "score"])

    grouped_vectors = _group_by_tile(
        vectors, _assign_block(num_vector_blocks), _explode_blocks(num_query_blocks)
    )
    grouped_queries = _group_by_tile(
        queries, _explode_blocks(num_vector_blocks), _assign_block(num_query_blocks)
    )
    block_results = grouped_vectors.cogroup(grouped_queries).applyInPandas(
        search_block, f"query_id long, {VEC_ID} long, score double"
    )
    ranked = top_per_group(
        block_results, ["query_id"], [F.desc("score"), VEC_ID], limit, "rank"
    )
    return ranked.select("query_id", "rank", VEC_ID, "score")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which preserves cosines and avoids overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(EMBEDDING, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.where(
        F.col(VEC_ID).isNotNull() & is_finite & F.exists(EMBEDDING, lambda x: x != 0)
    )
    return valid_df.groupBy(F.col(VEC_ID).cast("long").alias(VEC_ID)).agg(
        F.min(EMBEDDING).alias(EMBEDDING)
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(VEC_ID), num_blocks).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _group_by_tile(
    df: DataFrame, vector_block: Column, query_block: Column
) -> GroupedData:
    tiled = df.select(
        "*",
        F.size(EMBEDDING).alias("length"),
        vector_block.alias("vector_block"),
        query_block.alias("query_block"),
    )
    tile_keys = ("length", "vector_block", "query_block")
    return repartition_for_fan_out(tiled, *tile_keys).groupBy(*tile_keys)
