"""Bloom filters for pre-filtering a large table before a selective join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import fits_broadcast_by_estimate, null_safe_semi_join

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size. The false positive rate is about
# 1% for up to five million keys. More keys raise the rate, which affects performance but not correctness.
_WORDS = 2**20
_BITS_PER_KEY = 3

# The join side that supplies the keys may be this many times as wide as the key columns alone.
_FILTER_GROWTH_FACTOR = 4


def bloom_filter_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` (null-safe), plus a few false positives, without shuffling ``rows``.

    The columns of ``keys`` must have the same names and types in ``rows``.
    """
    return _split_by_bloom_filter(
        rows, keys.select(F.xxhash64(*keys.columns)), F.xxhash64(*keys.columns)
    )[0]


def split_join_candidates(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` and those that definitely do not.

    Any number of keys may be absent from ``rows``: a key-only semi join removes them first. If the keys are small
    enough for Spark to broadcast, the join needs no shuffle anyway, so all rows are returned as candidates.
    """
    if fits_broadcast_by_estimate(keys, _FILTER_GROWTH_FACTOR):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    if len(keys.columns) == 1:
        matched_hashes = null_safe_semi_join(rows.select(*keys.columns), keys).select(
            key_hash
        )
    else:
        matched_hashes = null_safe_semi_join(
            rows.select(key_hash.alias("digest")), keys.select(key_hash.alias("digest"))
        )
    return _split_by_bloom_filter(rows, matched_hashes, key_hash)


def _split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Build a Bloom filter from the single-column ``hashes``; return rows whose ``key_hash`` passes, and the rest."""
    word_index, mask = _get_word_index_and_mask(F.col("digest"))
    bloom_filter = (
        hashes.toDF("digest")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _get_word_index_and_mask(key_hash)
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")


def _get_word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the hash's low bits and that word's bit mask from its high bits."""
    positions = (
        F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
