"""Exact co-occurrence counts: the number of members two items share, such as the users of two titles or genres.

Generating all item pairs for a member is quadratic, and one shared account can play the whole catalog. Members are
therefore split into two groups. No member is dropped, and results do not depend on the threshold between the groups.

* An *ordinary* member has at most ``basket_limit`` items. These are paired directly, which bounds the work per row.
* A *heavy* member's items are never paired exhaustively. Heavy members are looked up for existing candidate pairs,
  and pairs that share only heavy members are found by prefix filtering (Chaudhuri, Ganti and Kaushik,
  "A Primitive Operator for Similarity Joins in Data Cleaning", 2006); see :func:`_build_heavy_postings`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.measures import SCORE_DECIMALS, round_score
from earmark.operators.buckets import BUCKET, BucketLayout
from earmark.operators.frames import repartition_for_fan_out, union_all
from earmark.operators.joins import adaptive_skew_join
from earmark.operators.ranking import number_rows, top_per_group
from earmark.operators.sieve import bloom_filter_rows
from earmark.sources.scratch import materialize

MAX_BASKET_SIZE = 500

# With at most this many items, each task can pre-aggregate all pair counts before the shuffle.
_SMALL_ITEM_COUNT = 1_000

# With baskets of a few dozen items, a task can count the pairs for this many memberships in memory.
_MEMBERSHIPS_PER_TASK = 60_000

_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]
_CLASS_KEYS = ["member", "fingerprint"]
_MASK_COLUMNS = ["mask_0", "mask_1", "mask_2", "mask_3"]


@dataclass(frozen=True)
class OverlapCriteria:
    """Thresholds that an item pair must meet. An item's *size* is its number of members.

    Attributes:
        min_shared: minimum number of members that the two items share.
        min_share: minimum fraction of each item's members that are shared.
        min_size: minimum size of each item.
        connect_only: allow omitting a pair if its items are connected by other pairs with at least its cosine.
    """

    min_shared: int
    min_share: float = 0.0
    min_size: int = 1
    connect_only: bool = False

    def is_enough(self, shared: Column, size: Column) -> Column:
        """Check whether ``shared`` members meet the overlap thresholds for an item of the given ``size``."""
        return (shared >= self.min_shared) & (shared / size >= self.min_share)


def find_overlapping_items(
    memberships: DataFrame,
    member_col: str,
    item_col: str,
    criteria: OverlapCriteria,
    basket_limit: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Return the item pairs that meet ``criteria``.

    Each pair has ``item_a`` < ``item_b``, along with ``size_a``, ``size_b`` and the exact ``shared`` count.
    ``memberships`` holds distinct non-null pairs of ``member_col`` and ``item_col``. It is read several times.
    """
    items, ordinary, heavy = _split_heavy_members(
        memberships, member_col, item_col, criteria, basket_limit
    )
    candidates = _count_basket_pairs(items, ordinary, criteria)
    if heavy is not None:
        postings = _build_heavy_postings(heavy, criteria)
        if criteria.connect_only:
            matches = _join_postings(
                postings, _get_smallest_items(postings, _CLASS_KEYS, 1), basket_limit
            )
        else:
            matches = _join_postings(postings, postings, basket_limit).where(
                F.col("seeker.item") < F.col("partner.item")
            )
        can_qualify = criteria.is_enough(
            _overlap_upper_bound(), F.greatest("seeker.size", "partner.size")
        )
        candidates = candidates.unionByName(
            _uncounted_pairs(matches.where(can_qualify))
        )
    return _verify_pairs(candidates, heavy, criteria)


def find_nearest_items(
    memberships: DataFrame,
    member_col: str,
    item_col: str,
    limit: int,
    min_shared: int,
    basket_limit: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Return the ``limit`` nearest neighbours of each ``item`` as ``partner``, ``shared``, ``cosine`` and ``rank``.

    Partners are ranked by rounded cosine similarity, then by id. If there are heavy members, a provisional top-k list
    is built first from the ordinary pairs and a few likely partners. After that, only pairs that could still enter
    a list are counted.
    """
    criteria = OverlapCriteria(min_shared)
    items, ordinary, heavy = _split_heavy_members(
        memberships, member_col, item_col, criteria, basket_limit
    )
    basket_pairs = _count_basket_pairs(items, ordinary, criteria)
    if heavy is None:
        return _rank_pairs(basket_pairs, limit)

    postings = materialize(_build_heavy_postings(heavy, criteria), "listings")
    smallest = _alias_join_side(
        _get_smallest_items(postings, ["signature"], limit), "partner", "signature"
    )
    signature_matches = adaptive_skew_join(
        _alias_join_side(postings, "seeker", "signature"), smallest, ["signature"]
    )
    complete, verified = _resolve_pair_counts(
        basket_pairs.unionByName(_uncounted_pairs(signature_matches)), heavy, criteria
    )
    verified = materialize(verified, "known-pairs")
    provisional = materialize(
        _rank_pairs(complete.unionByName(verified), limit), "provisional-lists"
    )

    kth_partners = provisional.where(F.col("rank") == limit)
    thresholds = kth_partners.select("item", round_score("cosine").alias("floor"))
    probes = postings.join(thresholds, "item", "left").fillna({"floor": 0.0})
    eligible_probes = probes.where(
        round_score(_cosine(F.col("depth"), "size", "depth")) >= F.col("floor")
    )
    max_cosine = round_score(
        _cosine(_overlap_upper_bound(), "seeker.size", "partner.size")
    )
    matches = _join_postings(
        eligible_probes,
        _prune_dominated_postings(postings, limit, min_shared),
        basket_limit,
    )
    candidates = _uncounted_pairs(
        matches.where(
            (_overlap_upper_bound() >= min_shared)
            & (max_cosine >= F.col("seeker.floor"))
        )
    )
    candidates = materialize(candidates, "promising-pairs")
    unverified = candidates.join(
        bloom_filter_rows(verified, candidates.select(*_PAIR_COLUMNS)),
        _PAIR_COLUMNS,
        "left_anti",
    )
    new_pairs = _verify_pairs(unverified, heavy, criteria)
    return _get_top_partners(
        provisional.drop("rank").unionByName(_symmetrize_pairs(new_pairs)), limit
    )


def _split_heavy_members(
    memberships: DataFrame,
    member_col: str,
    item_col: str,
    criteria: OverlapCriteria,
    basket_limit: int,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the items large enough to qualify, the ordinary memberships and those items' heavy memberships.

    The last is ``None`` if there are no heavy members. Each item has its ``size`` and a compact integer ``code``.
    Codes increase with size and are odd for items that have a heavy member.
    """
    rows = memberships.select(
        F.col(member_col).alias("member"), F.col(item_col).alias("item")
    )
    heavy_members = (
        rows.groupBy("member")
        .agg(F.count("*").alias("load"))
        .where(F.col("load") > basket_limit)
    )
    heavy_members = materialize(heavy_members, "heavy-members")
    rows = adaptive_skew_join(rows, heavy_members, ["member"], "left")
    is_heavy = F.col("load").isNotNull()
    sizes = rows.groupBy("item").agg(
        F.count("*").alias("size"), F.bool_or(is_heavy).cast("int").alias("has_heavy")
    )
    sizes = sizes.where(F.col("size") >= max(criteria.min_size, criteria.min_shared))
    numbered = number_rows(
        sizes.withColumn("all", F.lit(0)), "all", ["size", "item"], "place"
    )
    items = materialize(
        numbered.select(
            "item", "size", (2 * F.col("place") + F.col("has_heavy")).alias("code")
        ),
        "items",
    )
    if items.count() < 2**30:
        items = items.withColumn("code", F.col("code").cast("int"))
    ordinary = rows.where(~is_heavy).select("member", "item")
    if heavy_members.isEmpty():
        return items, ordinary, None
    heavy = adaptive_skew_join(rows.where(is_heavy), items.drop("code"), ["item"])
    return items, ordinary, materialize(heavy, "heavy-memberships")


def _cosine(shared: Column, left_size_col: str, right_size_col: str) -> Column:
    return shared / F.sqrt(F.col(left_size_col).cast("double") * F.col(right_size_col))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "item", "partner"
    )
    return pairs.select(
        both_directions,
        "shared",
        _cosine(F.col("shared"), "size_a", "size_b").alias("cosine"),
    )


def _get_top_partners(partners: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        partners, ["item"], [round_score("cosine").desc(), "partner"], limit, "rank"
    )


def _rank_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return _get_top_partners(_symmetrize_pairs(pairs), limit)


def _pair_columns(
    left: Column, right: Column, shared: Column, is_open: Column
) -> list[Column]:
    """Build a pair's columns, ordered by item. ``is_open`` marks pairs where heavy members may add to ``shared``."""
    first = F.least(left, right)
    second = F.greatest(left, right)
    values = (
        first["item"],
        second["item"],
        first["size"],
        second["size"],
        shared,
        is_open,
    )
    return [
        value.alias(name)
        for name, value in zip([*_PAIR_COLUMNS, "shared", "is_open"], values)
    ]


def _count_basket_pairs(
    items: DataFrame, ordinary: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    """Count shared ordinary members per pair, keeping pairs that qualify or could once heavy members are added.

    Instead of one row per pair, this shuffles each code with an array of the greater codes in its basket. The largest
    items then have the fewest pairs to count, and codes are mapped back to items only for the retained pairs.
    """
    later_codes = F.slice("basket", F.col("index") + 2, F.size("basket"))
    item_count, membership_count = items.select(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    layout = BucketLayout.for_count(
        items.sparkSession, "member", membership_count, _MEMBERSHIPS_PER_TASK
    )
    suffixes = (
        layout.join(
            layout.gather(ordinary),
            items.select("item", "code"),
            "item",
            asking=layout.label(ordinary),
        )
        .groupBy("member", BUCKET)
        .agg(F.sort_array(F.collect_list("code")).alias("basket"))
        .select("basket", F.posexplode("basket").alias("index", "first"))
        .where(F.col("index") + 1 < F.size("basket"))
        .select("first", later_codes.alias("later"))
    )
    if item_count > _SMALL_ITEM_COUNT:
        suffixes = suffixes.repartition(layout.width, "first")
    shared = F.col("shared")
    is_open = F.col("first").bitwiseAND(F.col("second")) % 2 == 1
    pairs = (
        suffixes.select("first", F.explode("later").alias("second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("shared"))
        .where(is_open | (shared >= criteria.min_shared))
    )
    item_lookup = items.select("code", F.struct("item", "size"))
    pairs = pairs.join(item_lookup.toDF("first", "smaller"), "first")
    pairs = adaptive_skew_join(pairs, item_lookup.toDF("second", "larger"), ["second"])
    eligible = pairs.where(
        criteria.is_enough(
            F.when(is_open, F.col("smaller.size")).otherwise(shared),
            F.col("larger.size"),
        )
    )
    return eligible.select(
        *_pair_columns(F.col("smaller"), F.col("larger"), shared, is_open)
    )


def _build_heavy_postings(heavy: DataFrame, criteria: OverlapCriteria) -> DataFrame:
    """Build the prefix-filter postings needed to find qualifying pairs that share no ordinary member.

    Each item's heavy members are sorted by descending item count. A pair only needs to be found through its lightest
    shared member, whose ``depth`` in both lists is at least the shared count. The first entries of each list therefore
    generate no pairs, and the heaviest members overall never do.

    Each posting summarizes the list up to its position with a bitmask (one bit per member) and a ``fingerprint``.
    Items with the same member and fingerprint form an *equivalence class*: they differ only in size. The ``signature``
    covers only the last ``min_shared`` members, so items with the same signature are guaranteed to form a pair.
    """
    window = Window.partitionBy("item").orderBy(F.desc("load"), "member")
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")).over(window) for seed in (0, 1))
    )
    word = F.pmod(F.xxhash64("member"), len(_MASK_COLUMNS))
    bit = F.expr("shiftleft(1L, hash(member))")
    mask = {
        name: F.bit_or(F.when(word == index, bit).otherwise(0)).over(window)
        for index, name in enumerate(_MASK_COLUMNS)
    }
    signature = F.xxhash64(
        *(
            F.lag("member", offset).over(window)
            for offset in range(max(1, criteria.min_shared))
        )
    )
    depth = F.row_number().over(window)
    postings = heavy.withColumns(
        {"depth": depth, "fingerprint": fingerprint, "signature": signature, **mask}
    )
    return postings.where(criteria.is_enough(F.col("depth"), F.col("size")))


def _get_smallest_items(
    postings: DataFrame, group_cols: list[str], count: int
) -> DataFrame:
    """Return the ``count + 1`` smallest items per group. The extra item allows for a self-match."""
    return top_per_group(postings, group_cols, ["size", "item"], count + 1, "place")


def _prune_dominated_postings(
    postings: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Drop postings that ``limit`` others in their equivalence class outrank for every probe item.

    Ties in size are broken by id. A larger item is dropped only if its cosine is guaranteed to be lower even after
    rounding. The worst case is the largest probe item with the fewest shared members.
    """
    smallest = _get_smallest_items(postings, _CLASS_KEYS, limit)
    cutoffs = smallest.where(F.col("place") > limit).select(
        *_CLASS_KEYS, F.col("size").alias("last_size")
    )
    max_size = postings.select(F.max("size")).scalar()
    min_gap = (
        min_shared * (1 / F.sqrt("last_size") - 1 / F.sqrt("size")) / F.sqrt(max_size)
    )
    eligible = adaptive_skew_join(postings, cutoffs, _CLASS_KEYS, "left").where(
        F.nvl(min_gap, F.lit(0)) < 2 / 10**SCORE_DECIMALS
    )
    return _get_smallest_items(eligible, [*_CLASS_KEYS, "size"], limit)


def _alias_join_side(postings: DataFrame, alias: str, *keys: Column | str) -> DataFrame:
    fields = (
        name
        for name in ("item", "size", "depth", "floor", *_MASK_COLUMNS)
        if name in postings.columns
    )
    return postings.select(*keys, *fields).alias(alias)


def _join_postings(probes: DataFrame, partners: DataFrame, tile_size: int) -> DataFrame:
    """Join postings on member in tiles, aliased as ``seeker`` and ``partner``. Later filters are pushed into the join."""
    tile_count = F.ceil(F.col("load") / tile_size)
    item_tile = F.pmod(F.xxhash64("item"), tile_count)
    all_tiles = F.explode(F.sequence(F.lit(0), tile_count - 1))
    probes = repartition_for_fan_out(
        _alias_join_side(probes, "seeker", "member", item_tile.alias("tile")),
        "member",
        "tile",
    )
    return probes.join(
        _alias_join_side(partners, "partner", "member", all_tiles.alias("tile")),
        ["member", "tile"],
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two list prefixes. A bit set in only one mask implies an unshared member."""

    def get_side_bound(side: str, other_side: str) -> Column:
        exclusive_bits = (
            F.col(f"{side}.{word}").bitwiseAND(F.bitwise_not(f"{other_side}.{word}"))
            for word in _MASK_COLUMNS
        )
        return F.col(f"{side}.depth") - sum(map(F.bit_count, exclusive_bits))

    return F.least(
        get_side_bound("seeker", "partner"), get_side_bound("partner", "seeker")
    )


def _uncounted_pairs(meetings: DataFrame) -> DataFrame:
    item_structs = [
        F.struct(f"{side}.item", f"{side}.size") for side in ("seeker", "partner")
    ]
    non_self_matches = meetings.where(F.col("seeker.item") != F.col("partner.item"))
    return non_self_matches.select(
        *_pair_columns(*item_structs, shared=F.lit(0).cast("long"), is_open=F.lit(True))
    )


def _verify_pairs(
    candidates: DataFrame, heavy: DataFrame | None, criteria: OverlapCriteria
) -> DataFrame:
    """Return the ``candidates`` that meet ``criteria``. Only open pairs close enough in size to qualify are shuffled."""
    if heavy is None:
        return candidates.drop("is_open")
    return union_all(_resolve_pair_counts(candidates, heavy, criteria))


def _resolve_pair_counts(
    candidates: DataFrame, heavy: DataFrame, criteria: OverlapCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return the qualifying pairs with exact counts, as two DataFrames.

    The first holds pairs that no heavy member can add to, the second pairs in which both items have heavy members.
    """
    larger_size = F.greatest("size_a", "size_b")
    eligible = materialize(
        candidates.where(criteria.is_enough(F.least("size_a", "size_b"), larger_size)),
        "pairs",
    )
    open_pairs = (
        eligible.where("is_open")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    counted = _add_heavy_member_counts(materialize(open_pairs, "open-pairs"), heavy)
    complete = eligible.where(~F.col("is_open")).drop("is_open")
    return complete, counted.where(criteria.is_enough(F.col("shared"), larger_size))


def _add_heavy_member_counts(pairs: DataFrame, heavy: DataFrame) -> DataFrame:
    """Add shared heavy members to each pair's count by looking up the smaller item's members in the larger item."""
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    item_a, item_b = F.col("item_a"), F.col("item_b")
    oriented = pairs.select(
        *_PAIR_COLUMNS,
        F.when(a_is_smaller, item_a).otherwise(item_b).alias("smaller"),
        F.when(a_is_smaller, item_b).otherwise(item_a).alias("larger"),
    )
    probes = adaptive_skew_join(
        oriented, heavy.select(F.col("item").alias("smaller"), "member"), ["smaller"]
    )
    shared_members = adaptive_skew_join(
        probes,
        heavy.select(F.col("item").alias("larger"), "member"),
        ["larger", "member"],
    )
    partial_counts = pairs.unionByName(
        shared_members.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    )
    return partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
