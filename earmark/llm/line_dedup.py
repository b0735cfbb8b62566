"""Exact and fuzzy line deduplication with a partition-based edit distance join (Li et al., "Pass-Join", 2011).

Each line is split into ``max_edits + 1`` segments, so any similar line contains at least one of them unchanged at a
nearby offset. Segments are indexed by line length and segment number, and each line probes the indexes for its own
and slightly shorter lengths with a few substrings. The join shuffles hashes; text is fetched only for candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID, TEXT, TEXT_HASH, select_keyed_texts
from earmark.llm.edit_distance import (
    bigram_sketch,
    common_affix_length,
    sketches_may_match,
    within_edit_distance,
)
from earmark.llm.relational import broadcast_if_small, salted_join, store
from earmark.operators.frames import union_all

# Larger buckets are re-segmented if that helps, or else joined in tiles of about this many lines per side.
LINES_PER_TILE = 4_096

# Minimum bucket size at which computing sketches is cheaper than verifying every pair of lines.
_SKETCH_THRESHOLD = 6

_BLANK_LINE_PATTERN = r"\A\s*\z"


def remove_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    lines_per_tile: int = LINES_PER_TILE,
) -> DataFrame:
    """Remove every line that matches an earlier line in the corpus, either exactly or within ``max_edits`` edits.

    Lines are split on line feeds and ordered by document id (nulls last), then line number. A removed line still
    counts as an earlier match. Blank lines are always kept, and lines under ``min_length`` characters only match exactly.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines``, and the removal counts ``n_repeated``
    and ``n_similar``. Null text stays null and has no lines; empty text has one blank line. Rows with the same id and
    text are treated as one document, and different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input returns no rows.
    """
    if min_length <= max_edits:
        raise ValueError("a line needs a character for each of its segments")
    texts = select_keyed_texts(documents)
    occurrences = texts.select(
        DOC_ID, TEXT_HASH, F.posexplode(F.split(TEXT, "\n")).alias("number", "line")
    )
    position = F.struct(
        F.col(DOC_ID).isNull().alias("unnamed"), DOC_ID, TEXT_HASH, "number"
    )
    distinct_lines = (
        occurrences.where(~F.col("line").rlike(_BLANK_LINE_PATTERN))
        .groupBy("line")
        .agg(F.min(position).alias("first"))
    )
    lines = store(
        distinct_lines.withColumns(
            {"id": F.monotonically_increasing_id(), "length": F.length("line")}
        ),
        "lines",
    )

    members = _build_buckets(
        lines.where(F.col("length") >= min_length), max_edits, lines_per_tile
    )
    similar_lines = store(
        _with_earlier_match(members, lines, max_edits, lines_per_tile), "similar-lines"
    )
    return _reassemble_documents(texts, lines, similar_lines)


def _build_buckets(lines: DataFrame, max_edits: int, max_bucket_size: int) -> DataFrame:
    """Return the rows of :func:`_get_bucket_members` with their bucket's ``size``, splitting oversized buckets.

    Templated lines skew the buckets of the template's fixed parts. A prefix or suffix common to a whole bucket does
    not affect edit distance, so when these make up most of the text, they are stripped and the rest is re-segmented.
    """
    pending_lines = lines.select("id", F.lit(0).alias("parent"), "line", "length")
    finalized = []
    while True:
        members = store(_get_bucket_members(pending_lines, max_edits), "members")
        sizes = store(
            members.groupBy("key").agg(F.count("*").alias("size")), "bucket-sizes"
        )
        members = store(
            salted_join(members, sizes, ["key"], "size", ["id"]), "sized-members"
        )
        oversized = members.where(F.col("size") > max_bucket_size)
        if oversized.isEmpty():
            return union_all([*finalized, members])
        probe_keys = F.array(*(key for key, _ in _segment_keys(max_edits)))
        bucket_lines = (
            pending_lines.join(oversized, "id")
            .where(F.array_contains(probe_keys, F.col("key")))
            .select("key", "id", "line")
        )
        templates = store(_find_common_affixes(bucket_lines, max_edits), "templates")
        finalized.append(
            members.join(broadcast_if_small(templates), "key", "left_anti")
        )
        stripped_line = F.substring(
            "line", F.col("head") + 1, F.length("line") - F.col("common")
        )
        templated_lines = salted_join(bucket_lines, templates, ["key"], "size", ["id"])
        pending_lines = store(
            templated_lines.select(
                "id", F.col("key").alias("parent"), stripped_line.alias("line")
            ),
            "middles",
        )
        pending_lines = pending_lines.withColumn("length", F.length("line"))


def _find_common_affixes(bucket_lines: DataFrame, max_edits: int) -> DataFrame:
    """Find buckets whose common prefix and suffix cover at least half of their shortest line.

    ``common`` is the total number of characters to strip, of which ``head`` are in the prefix.
    """
    bucket_stats = bucket_lines.groupBy("key").agg(
        F.count("*").alias("size"),
        F.min(F.length("line")).alias("shortest"),
        F.array(F.min("line"), F.max("line")).alias("forwards"),
        F.array(F.min(F.reverse("line")), F.max(F.reverse("line"))).alias("backwards"),
    )
    prefix_len, suffix_len = (
        common_affix_length(F.col(name)[0], F.col(name)[1], F.left)
        for name in ("forwards", "backwards")
    )
    affixes = bucket_stats.withColumn(
        "common", F.least(prefix_len + suffix_len, F.col("shortest") - max_edits - 1)
    )
    return affixes.where(2 * F.col("common") >= F.col("shortest")).select(
        "key", "size", "common", F.least(prefix_len, F.col("common")).alias("head")
    )


def _segment_keys(max_edits: int) -> list[tuple[Column, bool]]:
    """Return a line's probe keys, each with a flag for whether it is one of the line's own segments.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    """
    keys, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        length = F.col("length") - length_diff
        for segment in range(num_segments):
            start, end = (
                F.floor(length.cast("long") * boundary / num_segments).cast("int")
                for boundary in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                substring = F.substring("line", start + shift + 1, end - start)
                keys.append(
                    (
                        F.xxhash64("parent", length, F.lit(segment), substring),
                        length_diff == shift == 0,
                    )
                )
    return keys


def _get_bucket_members(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each line ``id`` with every ``key`` on which it matches another line; ``own`` flags its own segments."""
    keys = _segment_keys(max_edits)
    segments = lines.select(
        "id", F.explode(F.array(*(key for key, is_own in keys if is_own))).alias("key")
    )
    index = store(
        segments.groupBy("key").agg(
            F.count("*").alias("owners"), F.min("id").alias("owner")
        ),
        "segments",
    )
    probes = lines.select(
        "id",
        F.stack(
            F.lit(len(keys)),
            *(col for key, is_own in keys for col in (key, F.lit(is_own))),
        ),
    )
    matches = salted_join(
        probes.toDF("id", "key", "own"), index, ["key"], "owners", ["id"]
    )
    pair = F.array(
        F.struct("id", "own"),
        F.struct(F.col("owner").alias("id"), F.lit(True).alias("own")),
    )
    members = matches.where(F.col("id") != F.col("owner")).select("key", F.inline(pair))
    return members.groupBy("key", "id").agg(F.bool_or("own").alias("own"))


def _with_earlier_match(
    members: DataFrame, lines: DataFrame, max_edits: int, lines_per_tile: int
) -> DataFrame:
    """Return the ``first`` position of each line that is within ``max_edits`` of an earlier line.

    The semi join stops at the first match, so matching pairs are never materialized.
    """
    line_buckets = members.groupBy("id").agg(
        F.collect_list(
            F.struct(
                "key", "own", F.ceil(F.col("size") / lines_per_tile).alias("tiles")
            )
        ).alias("buckets"),
        (F.max("size") >= _SKETCH_THRESHOLD).alias("crowded"),
    )
    candidates = lines.join(
        broadcast_if_small(members.select("id")), "id", "left_semi"
    ).join(line_buckets, "id")
    sketched = store(
        candidates.withColumn(
            "sketch", F.when(F.col("crowded"), bigram_sketch(F.col("line")))
        ),
        "sketched",
    )
    entries = sketched.select("id", "first", "line", "sketch", F.inline("buckets"))

    assigned_tile = F.pmod(F.xxhash64("id"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    later = (
        entries.withColumn("row", assigned_tile)
        .withColumn("column", all_tiles)
        .alias("later")
    )
    earlier = (
        entries.withColumn("row", all_tiles)
        .withColumn("column", assigned_tile)
        .alias("earlier")
    )
    same_tile = [
        F.col(f"later.{name}") == F.col(f"earlier.{name}")
        for name in ("key", "row", "column")
    ]
    is_candidate = (
        (F.col("later.own") | F.col("earlier.own"))
        & sketches_may_match(F.col("later.sketch"), F.col("earlier.sketch"), max_edits)
        & (F.col("earlier.first") < F.col("later.first"))
    )
    is_match = F.when(
        is_candidate,
        within_edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits),
    )
    return (
        later.join(earlier, [*same_tile, is_match], "left_semi")
        .select("first")
        .distinct()
    )


def _reassemble_documents(
    texts: DataFrame, lines: DataFrame, similar_lines: DataFrame
) -> DataFrame:
    """Rebuild each document from its blank lines and first occurrences.

    An entry with null text is a tombstone that deletes the line with the same number.
    """
    split_lines = F.split(TEXT, "\n")
    numbered_lines = F.transform(
        split_lines,
        lambda line, number: F.struct(number.alias("number"), line.alias("line")),
    )
    blank_lines = F.filter(
        numbered_lines, lambda entry: entry.line.rlike(_BLANK_LINE_PATTERN)
    )
    base_rows = texts.select(
        DOC_ID,
        TEXT_HASH,
        F.array_size(split_lines).alias("n_lines"),
        blank_lines.alias("entries"),
    )
    entry = F.array(F.struct("first.number", "line")).alias("entries")
    line_entries = union_all([lines, similar_lines], fill_missing=True).select(
        f"first.{DOC_ID}", f"first.{TEXT_HASH}", entry
    )
    grouped = (
        union_all([base_rows.distinct(), line_entries], fill_missing=True)
        .repartition(DOC_ID, TEXT_HASH)
        .groupBy(DOC_ID, TEXT_HASH)
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"),
        )
    )

    def should_keep(item: Column, index: Column) -> Column:
        return item.line.isNotNull() & ~F.get("entries", index - 1).number.eqNullSafe(
            item.number
        )

    n_lines = F.coalesce("n_lines", F.lit(0)).cast("long")
    n_similar = F.size(F.filter("entries", lambda item: item.line.isNull())).cast(
        "long"
    )
    return grouped.select(
        DOC_ID,
        F.when(
            n_lines > 0, F.array_join(F.filter("entries", should_keep).line, "\n")
        ).alias(TEXT),
        n_lines.alias("n_lines"),
        (n_lines - F.size("entries") + n_similar).alias("n_repeated"),
        n_similar.alias("n_similar"),
    )
