"""Iterative graph algorithms.

Each iteration is materialized, so query plans stay short and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from earmark.operators.frames import repartition_for_fan_out, union_all
from earmark.operators.joins import adaptive_skew_join
from earmark.sources.scratch import materialize

# A node's outgoing edges are split into chunks of about this size so that a high-degree node does not skew a partition.
EDGES_PER_CHUNK = 100_000


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after the given ``iterations``, starting from uniform scores.

    ``edges`` has a ``source``, a ``target`` and a ``weight`` that sums to 1 per source. The mass of dangling nodes is
    redistributed uniformly, as is the teleport mass. Together they equal the mass that did not flow along an edge,
    so one sum per iteration accounts for both.

    The edges are partitioned once; only the scores are shuffled in each iteration.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.ceil(F.sum("is_source") / edges_per_chunk).alias("chunks")
        ),
        "nodes",
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    chunked_edges = adaptive_skew_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("chunks")).alias("chunk"),
        "target",
        "weight",
    )
    chunked_edges = (
        repartition_for_fan_out(chunked_edges, "source", "chunk")
        .sortWithinPartitions("source", "chunk")
        .persist()
    )
    has_out_edges = F.col("chunks") > 0
    chunk_cols = F.col("node").alias("source"), F.explode(
        F.sequence(F.lit(0), F.col("chunks") - 1)
    ).alias("chunk")
    contrib_cols = F.col("target").alias("node"), (
        damping * F.col("score") * F.col("weight")
    ).alias("inflow")
    node_aggs = F.max("chunks").alias("chunks"), F.coalesce(
        F.sum("inflow"), F.lit(0.0)
    ).alias("inflow")
    scores = nodes.withColumn("score", F.lit(1 / node_count))
    try:
        for _ in range(iterations):
            contribs = chunked_edges.join(
                scores.where(has_out_edges).select(*chunk_cols, "score"),
                ["source", "chunk"],
            )
            inflows = (
                union_all([contribs.select(*contrib_cols), nodes], fill_missing=True)
                .groupBy("node")
                .agg(*node_aggs)
            )
            observation = Observation()
            inflows = materialize(
                inflows.observe(observation, F.sum("inflow").alias("total")), "scores"
            )
            scores = inflows.withColumn(
                "score", F.col("inflow") + (1 - observation.get["total"]) / node_count
            )
    finally:
        chunked_edges.unpersist()
    return scores.select("node", "score")


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. The smallest nodes themselves are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The steps never increase the edge count and roughly halve a chain's length in each iteration.
    """
    endpoints = F.greatest(source_col, target_col).alias("high"), F.least(
        source_col, target_col
    ).alias("low")
    links = materialize(
        edges.select(*endpoints, F.lit(True).alias("moved")).where(
            F.col("high") != F.col("low")
        ),
        "links",
    )
    while not links.where("moved").isEmpty():
        links = materialize(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = adaptive_skew_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of those neighbours."""
    needs_relink = F.col("low") != F.col("lowest")
    relinked = adaptive_skew_join(edges, _get_min_neighbours(edges), ["high"]).select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (needs_relink | F.col("moved")).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def propagate_from_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all other nodes with a path to the ``seeds`` along ``edges``, using breadth-first search.

    ``seeds`` has a ``node`` column. ``edges`` gives each ``node`` a few ``neighbour`` candidates, ordered by ``rank``.
    Each node is returned with the ``step`` at which it was reached, its best-ranked ``neighbour`` among those reached
    earlier, and the seed (``origin``) that this neighbour leads to.
    """
    frontier = seeds.select(
        F.col("node").alias("neighbour"), F.col("node").alias("origin")
    )
    unvisited = edges.join(seeds, "node", "left_anti")
    best_rank = F.min(F.when(F.col("origin").isNotNull(), F.col("rank"))).over(
        Window.partitionBy("node")
    )
    levels = []
    while not levels or not frontier.isEmpty():
        joined = materialize(
            adaptive_skew_join(unvisited, frontier, ["neighbour"], "left").withColumn(
                "best", best_rank
            ),
            "wave",
        )
        reached = joined.where(F.col("rank") == F.col("best"))
        levels.append(
            reached.select(
                "node", "neighbour", "origin", F.lit(len(levels) + 1).alias("step")
            )
        )
        frontier = reached.select(F.col("node").alias("neighbour"), "origin")
        unvisited = joined.where(F.col("best").isNull()).select(
            "node", "neighbour", "rank"
        )
    return union_all(levels)
