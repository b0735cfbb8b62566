"""Exact top-k set similarity join by Jaccard similarity, robust to tags that occur in most sets.

A join on all shared tags would be quadratic, so it is used only for *rare* tags, which few candidates have. All other
neighbours share only *common* tags. For those, sets with the same size and common tags form an equivalence *class*:
one search covers a whole class of query sets, and only the first k candidates of a class can be selected.

Among all candidates that contain a given subset of a query's tags, the smallest are the most similar. So each subset
of a candidate is indexed with a shortlist of the smallest candidates containing it, and a query looks up its own
subsets: every true neighbour is on the shortlist of the tags the two share. This is linear in the number of classes.

A *wide* class has too many subsets to enumerate. It is compared with the classes that share a tag with it, using size
and prefix filtering to prune pairs that cannot beat the neighbours already found.

A pair may be generated several times, sometimes with only a partial count of its shared tags. True neighbours are
always generated with the full count too, so deduplication keeps the maximum.

In intermediate column names, ``seeker`` refers to a query set and ``offer`` to a candidate set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import SCORE_DECIMALS, round_score
from earmark.operators.frames import (
    repartition_for_fan_out,
    get_shuffle_partitions,
    union_all,
)
from earmark.operators.joins import adaptive_skew_join
from earmark.operators.ranking import top_per_group
from earmark.sources.scratch import materialize

TAGS = "tags"

# A class with more common tags than this is wide. The threshold affects the search strategy, never the result.
MAX_SUBSET_TAGS = 10

# A tag that occurs in more candidates than this is common. This threshold does not affect the result either.
RARE_TAG_MAX_FREQUENCY = 64

# A tag code stores a unique ID in this many low bits and the tag's frequency bucket in the high bits.
_SERIAL_BITS = 56

_CLASS_KEYS = ["codes", "size"]
_MATCH_COLUMNS = ["offer", "offer_size", "shared_tags"]


def find_nearest_sets(
    queries: DataFrame,
    candidates: DataFrame,
    tie_breakers: Sequence[Column | str],
    limit: int,
    max_subset_tags: int = MAX_SUBSET_TAGS,
    rare_tag_max_frequency: int = RARE_TAG_MAX_FREQUENCY,
) -> DataFrame:
    """Return the top ``limit`` ``candidates`` that share a tag with each distinct row of ``queries``.

    ``tags`` must be a sorted array of distinct non-null values, and the only column common to both sides. The result
    has the query's columns, the candidate's other columns, ``shared_tags``, ``similarity`` and a 1-based ``rank``.
    Similarities are compared at 9 decimals, and ``tie_breakers`` must define a total order on the candidates.
    """
    columns = [*queries.columns, *(name for name in candidates.columns if name != TAGS)]
    # Assign surrogate IDs to both sides. Candidate IDs increase in tie-breaker order.
    sorted_candidates = candidates.repartitionByRange(
        *tie_breakers
    ).sortWithinPartitions(*tie_breakers)
    queries, candidates = (
        materialize(df.withColumn("_set", F.monotonically_increasing_id()), "sets")
        for df in (queries.distinct(), sorted_candidates)
    )
    query_sets, candidate_sets = _encode_tags(
        queries, candidates, rare_tag_max_frequency
    )

    rare_tag_pairs = adaptive_skew_join(
        _explode_rare_tags(query_sets, "codes"),
        _explode_rare_tags(candidate_sets, "offered"),
        ["code"],
    )
    query_sets = _keep_common_tags(query_sets, "codes")
    candidate_sets = _keep_common_tags(candidate_sets, "offered")
    class_matches = _find_nearest_per_class(
        query_sets, candidate_sets, limit, max_subset_tags
    )
    class_matches = class_matches.groupBy(*_CLASS_KEYS).agg(
        F.collect_list(F.struct(*_MATCH_COLUMNS)).alias("matches")
    )
    common_tag_pairs = adaptive_skew_join(
        query_sets, class_matches, _CLASS_KEYS
    ).select("seeker", "size", F.inline("matches"))
    nearest = _select_top_matches(
        [_count_shared_tags(rare_tag_pairs), common_tag_pairs],
        ["seeker", "size"],
        limit,
    )

    nearest = nearest.drop("size", "offer_size").withColumnsRenamed(
        {"offer": "_offer", "seeker": "_set"}
    )
    nearest = adaptive_skew_join(
        nearest, candidates.drop(TAGS).withColumnRenamed("_set", "_offer"), ["_offer"]
    )
    return nearest.join(queries, "_set").select(
        *columns, "shared_tags", "similarity", "rank"
    )


def _encode_tags(
    queries: DataFrame, candidates: DataFrame, rare_tag_max_frequency: int
) -> tuple[DataFrame, DataFrame]:
    """Encode the tags present on both sides as sorted codes: negative if rare, otherwise increasing with frequency."""
    exploded = union_all(
        df.select(
            "_set",
            F.lit(is_candidate).alias("is_offer"),
            F.size(TAGS).alias("size"),
            F.explode(TAGS).alias("tag"),
        )
        for df, is_candidate in ((queries, False), (candidates, True))
    )
    tag_counts = exploded.groupBy("tag").agg(
        F.count_if("is_offer").alias("holders"), F.count("*").alias("sets")
    )
    frequency = F.col("holders")
    frequency_bucket = F.when(
        frequency > rare_tag_max_frequency, F.floor(F.log2(frequency))
    ).otherwise(-1)
    code = F.shiftleft(frequency_bucket, _SERIAL_BITS) + F.monotonically_increasing_id()
    codes = materialize(
        tag_counts.where(frequency.between(1, F.col("sets") - 1)).select(
            "tag", code.alias("code")
        ),
        "tag-codes",
    )
    sets = adaptive_skew_join(exploded, codes, ["tag"]).groupBy(
        "is_offer", "_set", "size"
    )
    sets = materialize(
        sets.agg(F.sort_array(F.collect_list("code")).alias("codes")), "coded-sets"
    )
    return (
        sets.where(~F.col("is_offer")).drop("is_offer").toDF("seeker", "size", "codes"),
        sets.where(F.col("is_offer"))
        .drop("is_offer")
        .toDF("offer", "offer_size", "offered"),
    )


def _explode_rare_tags(sets: DataFrame, codes_col: str) -> DataFrame:
    return sets.withColumn("code", F.explode(codes_col)).where(F.col("code") < 0)


def _keep_common_tags(sets: DataFrame, codes_col: str) -> DataFrame:
    return sets.where(F.array_max(codes_col) >= 0).withColumn(
        codes_col, F.filter(codes_col, lambda code: code >= 0)
    )


def _count_shared_tags(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "shared_tags", F.size(F.array_intersect("codes", "offered"))
    )


def _select_top_matches(
    match_dfs: Sequence[DataFrame], query_keys: Sequence[str], limit: int
) -> DataFrame:
    """Deduplicate pairs, keeping the highest shared tag count, and return the top ``limit`` candidates per query."""
    deduplicated = (
        repartition_for_fan_out(
            union_all(
                pairs.select(*query_keys, *_MATCH_COLUMNS) for pairs in match_dfs
            ),
            *query_keys,
        )
        .groupBy(*query_keys, "offer", "offer_size")
        .agg(F.max("shared_tags").cast("long").alias("shared_tags"))
    )
    return _rank_by_similarity(deduplicated, query_keys, limit)


def _rank_by_similarity(
    pairs: DataFrame, query_keys: Sequence[str], limit: int
) -> DataFrame:
    overlap = F.col("shared_tags")
    scored = pairs.withColumn(
        "similarity", overlap / (F.col("size") + F.col("offer_size") - overlap)
    )
    return top_per_group(
        scored, query_keys, [round_score("similarity").desc(), "offer"], limit, "rank"
    )


def _find_nearest_per_class(
    queries: DataFrame, candidates: DataFrame, limit: int, max_subset_tags: int
) -> DataFrame:
    """Return the top candidates for each query class, using only common tags."""
    queries = materialize(queries.select(*_CLASS_KEYS).distinct(), "seeker-classes")
    candidates = materialize(
        top_per_group(
            candidates, ["offered", "offer_size"], ["offer"], limit, "rank"
        ).drop("rank"),
        "offers",
    )
    is_wide_query, is_wide_candidate = (
        F.size(name) > max_subset_tags for name in ("codes", "offered")
    )
    same_width_matches = [
        _match_by_subsets(
            queries.where(~is_wide_query), candidates.where(~is_wide_candidate), limit
        ),
        _match_by_shared_tags(
            queries.where(is_wide_query).withColumn("floor", F.lit(0.0)),
            candidates.where(is_wide_candidate),
            limit,
        ),
    ]
    initial_matches = materialize(
        _select_top_matches(same_width_matches, _CLASS_KEYS, limit), "nearest"
    )

    threshold = (F.col("similarity") - 2 / 10**SCORE_DECIMALS).alias("floor")
    thresholds = initial_matches.where(F.col("rank") == limit).select(
        *_CLASS_KEYS, threshold
    )
    queries = queries.join(thresholds, _CLASS_KEYS, "left").fillna({"floor": 0.0})
    mixed_width_matches = [
        _match_by_shared_tags(
            queries.where(~is_wide_query), candidates.where(is_wide_candidate), limit
        ),
        _match_by_shared_tags(
            queries.where(is_wide_query),
            candidates.where(~is_wide_candidate),
            limit,
            few_seekers=True,
        ),
    ]
    return _select_top_matches(
        [initial_matches, *mixed_width_matches], _CLASS_KEYS, limit
    )


def _match_by_subsets(
    queries: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Join each query to the candidate shortlist of each of its subsets, using the subset size as ``shared_tags``."""
    top_candidates = top_per_group(
        _explode_subsets(candidates, "offered"),
        ["subset"],
        ["offer_size", "offer"],
        limit,
        "rank",
    )
    shortlists = top_candidates.groupBy("subset").agg(
        F.collect_list(F.struct("offer", "offer_size")).alias("shortlist")
    )
    matches = adaptive_skew_join(
        _explode_subsets(queries, "codes"), shortlists.hint("merge"), ["subset"]
    )
    return matches.select(
        *_CLASS_KEYS, F.inline("shortlist"), F.size("subset").alias("shared_tags")
    )


def _explode_subsets(df: DataFrame, tags_col: str) -> DataFrame:
    masks = F.sequence(F.lit(1), F.pow(2, F.size(tags_col)).cast("int") - 1)
    subset = F.filter(tags_col, lambda _, index: F.getbit("mask", index) == 1)
    return (
        repartition_for_fan_out(df, tags_col)
        .withColumn("mask", F.explode(masks))
        .select(*df.columns, subset.alias("subset"))
    )


def _match_by_shared_tags(
    queries: DataFrame, candidates: DataFrame, limit: int, few_seekers: bool = False
) -> DataFrame:
    """Return each query's top candidates among those that could reach its similarity threshold, ``floor``.

    Uses prefix filtering: a candidate of a given size needs a minimum overlap to reach the threshold, so it must
    contain one of the query's rarest tags. The larger side is salted to spread it across all tasks.
    """
    threshold = F.col("floor")
    candidate_sizes = candidates.select(F.collect_set("offer_size")).scalar()
    min_overlap = F.greatest(
        F.ceil(threshold * (F.col("size") + F.col("offer_size")) / (1 + threshold)),
        F.lit(1),
    ).cast("int")
    probes = (
        queries.withColumn("sizes", candidate_sizes)
        .withColumn("offer_size", F.explode("sizes"))
        .where(min_overlap <= F.least(F.size("codes"), "offer_size"))
        .select(
            *_CLASS_KEYS,
            "offer_size",
            F.explode(F.slice("codes", 1, F.size("codes") - min_overlap + 1)).alias(
                "code"
            ),
        )
    )
    inverted_index = candidates.withColumn("code", F.explode("offered"))
    large_df, small_df = (
        (inverted_index, probes) if few_seekers else (probes, inverted_index)
    )
    num_salts = get_shuffle_partitions(large_df.sparkSession)
    join_keys = ["code", "offer_size", "salt"]
    salted = large_df.withColumn(
        "salt", F.pmod(F.hash(*large_df.columns), F.lit(num_salts))
    )
    replicated = adaptive_skew_join(
        small_df, salted.select(*join_keys).distinct(), ["code", "offer_size"]
    )
    pairs = repartition_for_fan_out(salted, *join_keys).join(
        repartition_for_fan_out(replicated, *join_keys).hint("merge"), join_keys
    )
    unique_pairs = pairs.where(
        F.col("code") == F.array_min(F.array_intersect("codes", "offered"))
    )
    return _rank_by_similarity(_count_shared_tags(unique_pairs), _CLASS_KEYS, limit)
