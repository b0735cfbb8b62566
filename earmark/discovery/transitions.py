"""Title-to-title transitions and PageRank over the transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.graphs import pagerank
from earmark.operators.joins import adaptive_skew_join
from earmark.operators.ranking import successive_values
from earmark.preparation.usage import Usage
from earmark.schema import SESSION_DATE, SESSION_ID, TITLE, USER
from earmark.sources.scratch import materialize


def compute_title_transitions(usage: Usage) -> DataFrame:
    """Compute each title-to-title transition's user count and share of the source title's outgoing transitions.

    Each user's titles are ordered by first session date, then by lowest session id, then by title id.
    """
    first_plays = (
        usage.identified()
        .dated()
        .per_pair(F.min(SESSION_DATE).alias("day"), F.min(SESSION_ID).alias("id"))
    )
    transitions = successive_values(
        first_plays, USER, ["day", F.asc_nulls_last("id"), TITLE], TITLE
    )
    edge_cols = F.col("current").alias("from_content_id"), F.col("following").alias(
        "to_content_id"
    )
    counts = materialize(
        transitions.groupBy(*edge_cols).agg(F.count("*").alias("users")), "transitions"
    )
    outgoing_totals = counts.groupBy("from_content_id").agg(
        F.sum("users").alias("leaving")
    )
    return adaptive_skew_join(counts, outgoing_totals, ["from_content_id"]).select(
        *counts.columns, (F.col("users") / F.col("leaving")).alias("share")
    )


def compute_title_pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every title in ``transitions``, using transition probabilities as edge weights."""
    edges = transitions.select("from_content_id", "to_content_id", "share").toDF(
        "source", "target", "weight"
    )
    return pagerank(edges, iterations, damping).withColumnRenamed("node", TITLE)
