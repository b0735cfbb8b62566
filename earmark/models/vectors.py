"""Low-dimensional title embeddings learned from user-title interactions.

The embeddings are the top singular vectors of the user-title matrix, computed by randomized subspace iteration
(Halko, Martinsson and Tropp, 2011). Each iteration uses only joins and sums, so a popular title or a very large account
can be split across tasks without changing the result. Only a square Gram matrix with one row per dimension is
collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import DimensionJoin
from earmark.schema import TITLE, USER
from earmark.sources.scratch import materialize

DIMENSIONS = 16

# Added to each title's user count so that small isolated clusters of titles do not take up their own dimensions.
_PRIOR_USERS = 10


def train_title_embeddings(
    interactions: DataFrame, dimensions: int = DIMENSIONS, iterations: int = 4
) -> DataFrame:
    """Return each title with its ``unique_users`` and a unit-length embedding ``vector``.

    ``interactions`` holds distinct user-title pairs. Two vectors have a high dot product if similar users play
    both titles.
    """
    initial_vector = F.array(
        *(F.xxhash64(TITLE, F.lit(index)) / float(2**63) for index in range(dimensions))
    )
    user_count = F.count("*").alias("unique_users")
    titles = (
        interactions.groupBy(TITLE).agg(user_count).withColumn("vector", initial_vector)
    )
    join_titles = DimensionJoin(interactions, interactions, TITLE)
    join_users = DimensionJoin(interactions, interactions, USER)
    damping = 1 / F.sqrt(F.col("unique_users") + _PRIOR_USERS)
    vector_sum = F.array(
        *(F.sum(F.col("vector")[index]) for index in range(dimensions))
    ).alias("vector")

    basis = np.eye(dimensions)
    singular_values = np.ones(dimensions)
    for _ in range(iterations):
        projected = titles.select(
            TITLE, _scale_vector(_multiply_by_matrix(basis), damping)
        )
        users = (
            join_titles(interactions, projected, salt_by=[USER])
            .groupBy(USER)
            .agg(vector_sum, F.count("*").alias("titles"))
        )
        users = materialize(
            users.select(USER, _scale_vector(F.col("vector"), 1 / F.col("titles"))),
            "tastes",
        )
        title_sums = (
            join_users(interactions, users, salt_by=[TITLE])
            .groupBy(TITLE)
            .agg(vector_sum, user_count)
        )
        titles = materialize(
            title_sums.select(
                TITLE, "unique_users", _scale_vector(F.col("vector"), damping)
            ),
            "title-vectors",
        )
        basis, singular_values = _compute_principal_axes(titles, dimensions)

    weighted = titles.withColumn(
        "vector", _multiply_by_matrix(basis * np.sqrt(singular_values))
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    inverse_norm = F.coalesce(F.try_divide(F.lit(1.0), F.col("length")), F.lit(0.0))
    return weighted.withColumn("length", norm).select(
        TITLE, "unique_users", _scale_vector(F.col("vector"), inverse_norm)
    )


def _scale_vector(vector: Column, factor: Column) -> Column:
    return F.transform(vector, lambda value: value * factor).alias("vector")


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply the ``vector`` column by a small matrix."""
    columns = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in column)})"
        for column in matrix.T.tolist()
    )

    def dot(column: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", column, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.transform(F.expr(f"array({columns})"), dot)


def _compute_principal_axes(
    titles: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that orthonormalizes the vectors' dimensions, and their singular values, largest first."""
    products = (
        F.sum(F.col("value") * F.col("vector")[index]) for index in range(dimensions)
    )
    gram = np.zeros((dimensions, dimensions))
    entries = titles.select("vector", F.posexplode("vector").alias("index", "value"))
    for index, *sums in entries.groupBy("index").agg(*products).collect():
        gram[index] = sums
    axes, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    # With fewer users or titles than dimensions, the remaining axes contain only floating-point noise.
    inverse = np.divide(
        1,
        np.sqrt(eigenvalues),
        out=np.zeros(dimensions),
        where=eigenvalues > 1e-12 * eigenvalues[0],
    )
    return axes * inverse, np.sqrt(eigenvalues)
