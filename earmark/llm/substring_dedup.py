"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of a text (Xia et al., "FastCDC", 2016), and the text is split at
each word boundary whose hash is lower than at the neighbouring word boundaries. A chunk boundary thus depends only on
nearby bytes, so an insertion affects only the adjacent chunks. Splitting at local minima gives more uniform chunk
sizes than a bit mask does, so a fifty-word passage almost certainly contains several complete chunks.

Chunks are matched across the corpus by 128-bit digests. The texts are shuffled once, to join the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from earmark.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_HASH,
    select_keyed_texts,
    document_join_condition,
)
from earmark.llm.expressions import bind
from earmark.llm.relational import salted_join, store

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)

# Chunks longer than this, such as encoded data without spaces, are also split wherever the hash's top byte is zero.
_LONG_CHUNK_BYTES = 1024

_TEXTS_PER_BATCH = 512
_DIGEST_COLUMNS = ("high", "low")
_CHUNK_SCHEMA = f"{DOC_ID} long, {TEXT_HASH} long, high long, low long, start int, size int, again boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit ``hash = (hash << 1) + gear[byte]`` at each byte, in five vectorized doubling steps."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(content: bytes, neighbours: int) -> np.ndarray:
    """Return the chunk offsets of non-empty UTF-8 ``content``, including 0 and its length. No character is split."""
    data = np.frombuffer(content, np.uint8)
    hashes = gear_hashes(data)
    # Treat three- and four-byte characters as words, since most scripts that use them have no spaces.
    word_ends = np.flatnonzero((data[:-1] <= 0x20) | (data[1:] >= 0xE0))
    word_end_hashes = hashes[word_ends]
    is_local_min = np.ones(len(word_ends), bool)
    for distance in range(1, neighbours + 1):
        is_local_min[distance:] &= (
            word_end_hashes[distance:] < word_end_hashes[:-distance]
        )
        is_local_min[:-distance] &= (
            word_end_hashes[:-distance] < word_end_hashes[distance:]
        )
    bounds = np.concatenate(([0], word_ends[is_local_min] + 1, [len(data)]))
    sizes = bounds[1:] - bounds[:-1]
    if sizes.max() > _LONG_CHUNK_BYTES:
        split_mask = (
            np.repeat(sizes > _LONG_CHUNK_BYTES, sizes)[:-1]
            & (hashes[:-1] < 2**24)
            & (data[1:] & 0xC0 != 0x80)
        )
        bounds = np.union1d(bounds, np.flatnonzero(split_mask) + 1)
    return bounds


def remove_duplicate_passages(
    documents: DataFrame, min_bytes: int = 100, neighbours: int = 3
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` whose chunks all occur earlier in the corpus.

    Earlier means in a document with a smaller id (nulls last), or at a lower offset in the same text. The hash at a
    chunk boundary must be lower than at the ``neighbours`` word boundaries on either side, so a chunk averages
    ``2 * neighbours + 1`` words.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_spans`` as half-open byte ranges,
    ``removed_bytes``, and ``repeated_bytes``, which also counts the first occurrence of each duplicated span. Null
    and empty texts are unchanged. Rows that share an id are not deduplicated against each other. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents)
    encoded = texts.where(F.col(TEXT) != "").withColumn(
        TEXT, F.col(TEXT).cast("binary")
    )
    chunks = store(
        encoded.mapInArrow(partial(_chunk_batches, neighbours), _CHUNK_SCHEMA), "chunks"
    )
    digest_stats = chunks.groupBy(*_DIGEST_COLUMNS).agg(
        F.count("*").alias("count"), F.min(DOC_ID).alias("owner")
    )
    duplicate_digests = store(digest_stats.where(F.col("count") > 1), "repeated-chunks")
    duplicate_chunks = salted_join(
        chunks,
        duplicate_digests,
        _DIGEST_COLUMNS,
        "count",
        [DOC_ID, TEXT_HASH, "start"],
    )

    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    is_later_occurrence = F.col("again") | ~F.col(DOC_ID).eqNullSafe(F.col("owner"))
    spans = duplicate_chunks.groupBy(DOC_ID, TEXT_HASH).agg(
        _merge_adjacent_spans(
            F.collect_set(F.when(is_later_occurrence, span)), min_bytes
        ).alias("removed"),
        _total_span_length(_merge_adjacent_spans(F.collect_set(span), min_bytes)).alias(
            "repeated_bytes"
        ),
    )
    spans = store(spans.where(F.col("repeated_bytes") > 0), "spans")

    removed_spans = F.coalesce("removed", F.array())
    return (
        texts.alias("texts")
        .join(spans.alias("spans"), document_join_condition("texts", "spans"), "left")
        .select(
            f"texts.{DOC_ID}",
            _remove_spans(F.col(TEXT), removed_spans).alias(TEXT),
            removed_spans.alias("removed_spans"),
            _total_span_length(removed_spans).alias("removed_bytes"),
            F.coalesce("repeated_bytes", F.lit(0)).alias("repeated_bytes"),
        )
    )


def _chunk_batches(
    neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _TEXTS_PER_BATCH):
            yield _chunk_texts(batch.slice(offset, _TEXTS_PER_BATCH), neighbours)


def _chunk_texts(batch: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
    """Return one row per chunk, with ``again`` set if the chunk occurs earlier in the same text."""
    all_bounds, digests, repeat_flags = [], [], []
    for content in batch[TEXT].to_pylist():
        all_bounds.append(find_chunk_boundaries(content, neighbours))
        offsets = all_bounds[-1].tolist()
        doc_digests = [
            xxh3_128_digest(content[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        first_seen: dict[bytes, int] = {}
        repeat_flags += [
            first_seen.setdefault(digest, index) != index
            for index, digest in enumerate(doc_digests)
        ]
        digests += doc_digests
    row_indices = np.repeat(
        np.arange(batch.num_rows), [len(bounds) - 1 for bounds in all_bounds]
    )
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    starts = np.concatenate([bounds[:-1] for bounds in all_bounds]).astype(np.int32)
    ends = np.concatenate([bounds[1:] for bounds in all_bounds]).astype(np.int32)
    columns = {
        "high": digest_halves[::2],
        "low": digest_halves[1::2],
        "start": starts,
        "size": ends - starts,
        "again": repeat_flags,
    }
    return pa.record_batch(
        {
            DOC_ID: batch[DOC_ID].take(row_indices),
            TEXT_HASH: batch[TEXT_HASH].take(row_indices),
            **columns,
        }
    )


def _merge_adjacent_spans(spans: Column, min_bytes: int) -> Column:
    """Merge adjacent spans and keep those of at least ``min_bytes``.

    A merged span starts where no input span ends, and ends where none starts.
    """
    starts = F.sort_array(F.array_except(spans["start"], spans["end"])).alias("start")
    ends = F.sort_array(F.array_except(spans["end"], spans["start"])).alias("end")
    return F.filter(
        F.arrays_zip(starts, ends), lambda span: span.end - span.start >= min_bytes
    )


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def extract_segments(content: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.when(
        F.size(spans) > 0, F.array_join(bind(text.cast("binary"), extract_segments), "")
    ).otherwise(text)
