"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao et al., "PPJoin", 2008).

Each benchmark item is split into windows, represented as sets of positional word shingles. If a document must contain
all but ``k`` of a window's shingles, it contains at least one of any ``k + 1``. Only that prefix of each window, rarest
shingles first, is therefore joined to the corpus. The shingle's offset determines the single candidate span in the
document; if that span is within the document's bounds, containment is verified against the actual words.

Shingle frequencies are computed over the whole benchmark. The corpus is scanned once, and only its hits are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_HASH,
    select_keyed_texts,
    anti_join_documents,
)
from earmark.llm.expressions import is_ascii, lower_ascii
from earmark.llm.relational import store
from earmark.operators.frames import union_all
from earmark.operators.joins import adaptive_skew_join

# A larger index is broadcast in blocks of about this size, each requiring a separate scan of the corpus.
BLOCK_BYTES = 128 * 2**20

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    containment: float = 1.0,
    shingle_words: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and the matched ``spans`` and ``item_ids`` per document.

    A window is ``window_words`` consecutive words of an item (``item_id``, ``text``), or the whole item if shorter.
    It matches a span of equal length that has at least the fraction ``containment`` of its shingles at the same
    offsets, and every word in that span counts as a hit. Matching is case-insensitive for A to Z. ``spans`` are
    merged, zero-based, end-exclusive word ranges; ``item_ids`` are sorted strings.

    Null or empty text has no words, in either input. A null item id becomes the empty string. Rows with the same id
    (null-safe) and text count as one document. Other columns are ignored, and an empty benchmark produces no hits.
    """
    if not 0 < containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "containment must lie in (0, 1] and a shingle must fit into a window"
        )
    index = store(
        _build_prefix_index(benchmark, window_words, containment, shingle_words),
        "windows",
    )
    row_strings = F.concat("window", "item_ids")
    row_bytes = (
        64 + 16 * F.size(row_strings) + F.octet_length(F.array_join(row_strings, ""))
    )
    index_bytes, widths = index.agg(F.sum(row_bytes), F.collect_set("width")).first()
    num_blocks = math.ceil((index_bytes or 1) / block_bytes)

    shingles = _explode_shingles(
        select_keyed_texts(documents), sorted(widths) or [shingle_words]
    )
    join_condition = _window_matches(window_words - shingle_words + 1)
    # Always keep the first shingle, so that documents without hits are counted in the same pass.
    hit_or_first = F.col("window").isNotNull() | (F.col("at") == 0)
    span = F.when(
        F.col("window").isNotNull(),
        F.struct(_window_start().alias("start"), F.size("window").alias("size")),
    )
    hits = union_all(
        shingles.join(
            F.broadcast(index.where(F.pmod(F.xxhash64("window"), num_blocks) == block)),
            join_condition,
            "left",
        )
        .where(hit_or_first)
        .select(
            DOC_ID,
            TEXT_HASH,
            F.size("words").cast("long").alias("n_words"),
            span.alias("span"),
            "item_ids",
        )
        for block in range(num_blocks)
    )
    return _aggregate_hits(hits)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the ``documents`` in which :func:`find_benchmark_overlap` finds a hit, keeping all columns."""
    return anti_join_documents(
        documents,
        find_benchmark_overlap(documents, benchmark, window_words).where(
            F.col("n_hit") > 0
        ),
    )


def _tokenize() -> Column:
    text = F.coalesce(TEXT, F.lit(""))
    unicode_tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), lower_ascii
    )
    return F.when(
        is_ascii(text), F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0)
    ).otherwise(unicode_tokens)


def _build_prefix_index(
    benchmark: DataFrame, window_words: int, containment: float, shingle_words: int
) -> DataFrame:
    """Return one row per distinct ``window`` and prefix shingle, with its ``token``, ``offset`` and ``width``."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("id"), _tokenize().alias("words"))
    windows = (
        items.select("*", F.posexplode("words").alias("at", "word"))
        .where((F.col("at") == 0) | (F.col("at") + window_words <= F.size("words")))
        .select("id", F.slice("words", F.col("at") + 1, window_words).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("id")).alias("item_ids"))
        .withColumn("width", F.least(F.size("window"), F.lit(shingle_words)))
    )
    shingle_count = F.size("window") - F.col("width") + 1
    shingle = F.slice("window", F.col("offset") + 1, F.col("width"))
    tokens = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), shingle_count - 1))
    ).withColumns(
        {
            "token": F.xxhash64(shingle),
            "needed": F.ceil(F.round(shingle_count * containment, 9)),
        }
    )
    tokens_with_counts = adaptive_skew_join(
        tokens, tokens.groupBy("token").count(), ["token"]
    )
    # Break benchmark frequency ties by length, as a longer shingle is likely to be rarer in the corpus.
    rarest_first = Window.partitionBy("window").orderBy(
        "count", F.length(F.array_join(shingle, "")).desc(), "offset"
    )
    ranked = tokens_with_counts.withColumn("rank", F.row_number().over(rarest_first))
    return ranked.where(F.col("rank") <= shingle_count - F.col("needed") + 1).drop(
        "rank", "count"
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a ``probe`` hash per word and shingle width. Codegen shares ``words`` across these rows without copying."""
    tokenized = texts.select(DOC_ID, TEXT_HASH, _tokenize().alias("words"))
    positions = (
        tokenized.select("*", F.posexplode_outer("words").alias("at", "word"))
        .drop("word")
        .fillna({"at": 0})
    )
    probes = (
        F.xxhash64(*(F.get("words", F.col("at") + offset) for offset in range(width)))
        for width in widths
    )
    return positions.withColumn("probe", F.explode(F.array(*probes)))


def _window_start() -> Column:
    return F.col("at") - F.col("offset")


def _window_matches(max_shingles: int) -> Column:
    in_bounds = (_window_start() >= 0) & (
        _window_start() + F.size("window") <= F.size("words")
    )
    shingle_matches = (
        (offset + F.col("width") <= F.size("window"))
        & (
            F.slice("words", _window_start() + offset + 1, F.col("width"))
            == F.slice("window", offset + 1, F.col("width"))
        )
        for offset in range(max_shingles)
    )
    meets_containment = sum(
        is_match.cast("int") for is_match in shingle_matches
    ) >= F.col("needed")
    return (F.col("probe") == F.col("token")) & F.when(
        in_bounds, meets_containment
    ).otherwise(False)


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    hit_positions = F.transform(
        F.collect_set("span"),
        lambda span: F.sequence(span.start, span.start + span["size"] - 1),
    )
    aggregated = hits.groupBy(DOC_ID, TEXT_HASH, "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except("hit", next_positions).alias("start"),
        F.array_except(next_positions, "hit").alias("end"),
    )
    return aggregated.select(
        DOC_ID,
        TEXT_HASH,
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
