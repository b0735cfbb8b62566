"""Near-duplicate detection using LSH on min-max signatures, with every match verified on the full shingle sets.

A single bucket may hold a third of the corpus, so buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in a shared bucket is compared with a single pivot, the most central node across its buckets.
3. A bucket is resolved if all its members match the same pivot. Only nodes in unresolved buckets go through an exact
   prefix-filtered similarity join, which finds edges between nodes that are not yet in the same cluster.
4. The connected components over all edges are the duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from earmark.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_HASH,
    semi_join_documents,
    select_keyed_texts,
    limit_arrow_batch_size,
    anti_join_documents,
)
from earmark.llm.minmax_hash import MinMaxHasher, shingle_hashes, shingle_set
from earmark.llm.relational import broadcast_if_small, salted_join, store
from earmark.operators.frames import repartition_for_fan_out, get_shuffle_partitions
from earmark.operators.graphs import connected_components
from earmark.operators.joins import adaptive_skew_join

_BITMAP_WORDS = 8
_NODES_PER_SALT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each input row. The component
    id is the smallest document id in the component, and that document is kept. There are no false positive matches,
    and a pair exactly at the threshold is missed with probability ``miss_rate``. Null or blank text has no shingles
    and forms its own component. A row with a null id matches nothing and is kept with a null component id. Rows that
    share an id are evaluated on their own text. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_keyed_texts(documents)
    signature = _compute_signature(
        similarity.shingle_words, MinMaxHasher(float(similarity.threshold), miss_rate)
    )
    signatures = store(
        texts.select(DOC_ID, TEXT_HASH, signature.alias("set")).select(
            DOC_ID, TEXT_HASH, "set.*"
        ),
        "signatures",
    )
    is_eligible = F.col(DOC_ID).isNotNull() & (F.col("n_shingles") > 0)
    doc_key = F.struct(DOC_ID, TEXT_HASH)
    distinct_sets = (
        signatures.where(is_eligible)
        .groupBy("digest")
        .agg(
            F.min(doc_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = store(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    components = connected_components(
        _find_duplicate_edges(nodes, texts, similarity), "one", "other"
    )
    roots = nodes.join(components.withColumnRenamed("node", "first"), "first", "left")
    roots = store(
        roots.select(
            "digest", "copies", F.coalesce("component", "first").alias("root")
        ),
        "roots",
    )
    grouped = salted_join(
        signatures.where(is_eligible), roots, ["digest"], "copies", [DOC_ID]
    ).drop("copies")
    return grouped.unionByName(
        signatures.where(~is_eligible).withColumn("root", doc_key)
    ).select(
        DOC_ID,
        "n_shingles",
        F.col("root")[DOC_ID].alias("component_id"),
        (F.col("root") == doc_key).alias("kept"),
        TEXT_HASH,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per group from :func:`find_near_duplicates`. Repeated rows are deduplicated too."""
    doc_counts = (
        find_near_duplicates(documents, similarity)
        .groupBy(DOC_ID, TEXT_HASH, "kept")
        .count()
    )
    duplicate_keys = store(
        doc_counts.where(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    unique_docs = anti_join_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.where("kept")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(
            semi_join_documents(documents, repeated_keys).dropDuplicates([DOC_ID, TEXT])
        )
    )


def _compute_signature(width: int, hasher: MinMaxHasher) -> Column:
    def hash_batch(texts: pd.Series) -> pd.DataFrame:
        hash_sets = (shingle_hashes(text, width) for text in texts)
        rows = [
            (len(hashes), xxh3_128_digest(hashes.tobytes()), hasher.buckets(hashes))
            for hashes in hash_sets
        ]
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "buckets"])

    return F.pandas_udf(
        hash_batch, "n_shingles long, digest binary, buckets array<long>"
    )(TEXT)


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified document edges (``one``, ``other``) to connect all similar nodes in each bucket."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket").count().where(F.col("count") > 1), "buckets"
    )
    members = salted_join(entries, shared_buckets, ["bucket"], "count", ["node"])
    members = store(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        ),
        "members",
    )
    pivots = store(_select_pivots(members), "pivots")
    candidates = store(_get_candidate_texts(pivots, nodes, texts), "candidates")
    pivot_pairs = pivots.where(F.col("node") != F.col("pivot")).select(
        "node", F.col("pivot").alias("partner")
    )
    pivot_edges = store(_confirm(pivot_pairs, candidates, similarity), "pivot-links")

    cluster = F.coalesce("partner", "node").alias("cluster")
    clusters = store(
        pivots.join(pivot_edges, "node", "left").select("node", "pivot", cluster),
        "clusters",
    )
    unresolved = candidates.join(_find_unresolved_nodes(members, clusters), "node")
    prefixes = store(
        _get_prefix_tokens(
            store(_build_token_sets(unresolved, similarity.shingle_words), "tokens"),
            similarity,
        ),
        "prefixes",
    )
    return pivot_edges.unionByName(
        _confirm(_find_candidate_pairs(prefixes, similarity), candidates, similarity)
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each node's ``pivot`` by centrality, since the node with the largest buckets is likely the original."""
    sort_key = F.struct("centrality", "node")
    leaders = store(
        members.groupBy("bucket", "count").agg(F.max(sort_key).alias("leader")),
        "leaders",
    )
    with_leaders = salted_join(
        members.select("bucket", "node"), leaders, ["bucket"], "count", ["node"]
    )
    return with_leaders.groupBy("node").agg(F.max("leader")["node"].alias("pivot"))


def _get_candidate_texts(
    pivots: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up the text of every node in a shared bucket, with its comparison count in ``serves``."""
    endpoints = pivots.select(F.explode(F.array("node", "pivot")).alias("node"))
    candidate_keys = (
        endpoints.groupBy("node")
        .agg(F.count("*").alias("serves"))
        .join(nodes.select("node", "first.*"), "node")
    )
    candidates = texts.join(
        broadcast_if_small(store(candidate_keys, "wanted")), [DOC_ID, TEXT_HASH]
    )
    return candidates.select(
        "node", "serves", F.struct(DOC_ID, TEXT_HASH).alias("document"), TEXT
    ).dropDuplicates(["node"])


def _confirm(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``node``, ``partner``) pairs whose Jaccard similarity on the unhashed shingles meets the threshold."""

    def are_similar(left_texts: pd.Series, right_texts: pd.Series) -> pd.Series:
        get_shingles = lru_cache(4)(
            partial(shingle_set, width=similarity.shingle_words)
        )
        results = []
        for left, right in zip(
            map(get_shingles, left_texts), map(get_shingles, right_texts)
        ):
            overlap = len(left & right)
            results.append(
                overlap >= similarity.threshold * (len(left) + len(right) - overlap)
            )
        return pd.Series(results, dtype=bool)

    node_texts = pairs.join(
        candidates.select("node", F.col("document").alias("one"), TEXT), "node"
    )
    partner_texts = candidates.withColumnsRenamed(
        {"node": "partner", "document": "other", TEXT: "other_text"}
    )
    text_pairs = salted_join(node_texts, partner_texts, ["partner"], "serves", ["node"])
    return text_pairs.where(
        F.pandas_udf(are_similar, "boolean")(TEXT, "other_text")
    ).select("node", "partner", "one", "other")


def _find_unresolved_nodes(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple clusters, skipping two-node buckets that were already compared."""
    clustered = members.join(clusters, "node")
    already_compared = (
        (F.count("*") == 2)
        & (F.min("pivot") == F.max("pivot"))
        & F.bool_or(F.col("node") == F.col("pivot"))
    )
    buckets = clustered.groupBy("bucket").agg(
        ((F.min("cluster") != F.max("cluster")) & ~already_compared).alias("open")
    )
    unresolved = adaptive_skew_join(
        clustered, buckets.where("open"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "cluster", "centrality").distinct()


def _build_token_sets(nodes: DataFrame, width: int) -> DataFrame:
    """Compute each node's shingle hashes and a parity ``bitmap`` in which each hash toggles one bit."""

    def tokenize_batch(texts: pd.Series) -> pd.DataFrame:
        token_sets = [shingle_hashes(text, width).view(np.int64) for text in texts]
        bit_counts = (
            np.bincount(tokens % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS)
            for tokens in token_sets
        )
        return pd.DataFrame(
            {
                "tokens": token_sets,
                "bitmap": [
                    np.packbits(counts & 1).view(np.int64) for counts in bit_counts
                ],
            }
        )

    token_set = F.pandas_udf(tokenize_batch, "tokens array<long>, bitmap array<long>")(
        TEXT
    )
    return (
        repartition_for_fan_out(nodes, "node")
        .withColumn("set", token_set)
        .select("node", "cluster", "centrality", "set.*")
    )


def _get_prefix_tokens(
    token_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: the tokens that could be the rarest it shares with a match in another cluster.

    Tokens are ordered rarest first. ``rest`` counts the node's tokens from the current one onward, which is an upper
    bound on the overlap. Tokens found in only one cluster are excluded, so documents that merely share a passage have
    an empty prefix.
    """
    tokens = token_sets.select(
        "*", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("count"),
        F.max_by("cluster", "centrality").alias("main_cluster"),
        (F.min("cluster") != F.max("cluster")).alias("crosses"),
    )
    cross_cluster_tokens = store(token_stats.where("crosses").drop("crosses"), "census")
    with_counts = salted_join(
        tokens.select("node", "size", "token"),
        cross_cluster_tokens,
        ["token"],
        "count",
        ["node"],
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "token")
    )
    prefixes = with_counts.withColumn("rest", n_remaining).where(
        _meets_ratio(F.col("rest"), similarity.threshold, F.col("size"))
    )
    return prefixes.join(token_sets.select("node", "cluster", "bitmap"), "node")


def _find_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node pairs from different clusters that share a prefix token and whose overlap bounds allow a match.

    Members of a token's main cluster are excluded from the probe side, which avoids self-joining a very large cluster.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / _NODES_PER_SALT),
        F.lit(get_shuffle_partitions(prefixes.sparkSession)),
    )
    index = prefixes.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
    probes = prefixes.where(F.col("cluster") != F.col("main_cluster"))
    probes = probes.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))

    total_size = F.col("a.size") + F.col("b.size")
    bitmap_diffs = (
        F.col("a.bitmap")[word].bitwiseXOR(F.col("b.bitmap")[word])
        for word in range(_BITMAP_WORDS)
    )
    min_overlap_ratio = similarity.threshold / (1 + similarity.threshold)
    is_candidate = (
        (F.col("a.cluster") != F.col("b.cluster"))
        & (
            (F.col("b.cluster") == F.col("b.main_cluster"))
            | (F.col("a.node") < F.col("b.node"))
        )
        & _meets_ratio(F.least("a.rest", "b.rest"), min_overlap_ratio, total_size)
        & _meets_ratio(
            total_size - sum(map(F.bit_count, bitmap_diffs)),
            2 * min_overlap_ratio,
            total_size,
        )
    )
    pairs = (
        probes.alias("a").join(index.alias("b"), ["token", "salt"]).where(is_candidate)
    )
    return pairs.select("a.node", F.col("b.node").alias("partner")).distinct()


def _meets_ratio(count: Column, share: Fraction, total: Column) -> Column:
    return (
        count.cast("long") * share.denominator >= total.cast("long") * share.numerator
    )
