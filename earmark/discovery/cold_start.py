"""Content-based neighbours for cold-start titles, which have no plays for collaborative filtering to use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.frames import union_all
from earmark.operators.nearest_sets import TAGS, find_nearest_sets
from earmark.preparation.catalog import Catalog
from earmark.schema import AUTHOR, GENRE, TITLE
from earmark.sources.scratch import materialize


def title_tags(catalog: Catalog) -> DataFrame:
    """Collect each title's distinct genres and authors, across all its catalog rows, into a tag array.

    Nulls and empty strings are ignored, and titles with no tags are omitted.
    """
    tags = union_all(
        catalog.spread_by(kind)
        .where(F.col(kind) != "")
        .select(TITLE, F.concat(F.lit(f"{kind}:"), kind).alias("tag"))
        for kind in (GENRE, AUTHOR)
    )
    return tags.groupBy(TITLE).agg(F.sort_array(F.collect_set("tag")).alias(TAGS))


def find_nearest_played_titles(
    reach: DataFrame, catalog: Catalog, limit: int = 10
) -> DataFrame:
    """For each title missing from ``reach``, return the ``limit`` titles in ``reach`` with the most similar tags.

    ``similarity`` is the Jaccard similarity of the tag sets. Ties are broken by higher ``unique_users``, then by
    lower id. Titles without a shared tag are never neighbours.
    """
    titles = materialize(
        title_tags(catalog).join(reach.select(TITLE, "unique_users"), TITLE, "left"),
        "title-tags",
    )
    is_cold_start = F.col("unique_users").isNull()
    cold_titles = titles.where(is_cold_start).select(TITLE, TAGS)
    played_titles = titles.where(~is_cold_start).withColumnRenamed(
        TITLE, "similar_content_id"
    )
    return find_nearest_sets(
        cold_titles,
        played_titles,
        [F.desc("unique_users"), "similar_content_id"],
        limit,
    ).select(
        TITLE,
        F.col("rank").alias("neighbour_rank"),
        "similar_content_id",
        "shared_tags",
        "similarity",
    )
