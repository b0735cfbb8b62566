import base64
import random

import numpy as np

from earmark.llm.substring_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_duplicate_passages,
)
from tests.llm.samples import prose, table, with_clashing_columns


def split_into_chunks(text):
    content = text.encode()
    boundaries = find_chunk_boundaries(content, 3)
    return [
        content[start:end].decode() for start, end in zip(boundaries, boundaries[1:])
    ]


def test_vectorised_gear_hash_matches_rolling_hash():
    data = np.frombuffer(prose(1, 40).encode(), np.uint8)
    rolling_hashes = [0]
    for offset in range(len(data)):
        rolling_hashes.append(
            ((rolling_hashes[-1] << 1) + int(gear_hashes(data[offset : offset + 1])[0]))
            % 2**32
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunking_is_lossless_and_respects_character_boundaries():
    base64_text = base64.b64encode(random.Random(1).randbytes(9000)).decode()
    unspaced_text = prose(2, 500, "日本語の文章😀é").replace(" ", "")
    for text in ("a", " ", "a " * 3000, prose(1, 900), base64_text, unspaced_text):
        assert "".join(split_into_chunks(text)) == text
    assert (
        len(split_into_chunks(base64_text)) > 20
        and len(split_into_chunks(unspaced_text)) > 20
    )


def test_insertion_changes_only_adjacent_chunks():
    text = prose(3, 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:5000]}inserted words {text[5000:]}"))
        )
        <= 4
    )


def test_removes_duplicate_fifty_word_passages_and_preserves_other_text(spark):
    passages = [prose(("passage", n), 51) for n in range(200)]
    texts = [
        f"{prose(('head', n), n % 90)} {passages[n % 200]} {prose(('tail', n), n % 70)}"
        for n in range(400)
    ]
    texts += [
        f"{prose(('clean', n), 200)} all rights reserved by the author"
        for n in range(100)
    ]
    result = sorted(remove_duplicate_passages(table(spark, enumerate(texts))).collect())
    assert all(row.repeated_bytes and not row.removed_bytes for row in result[:200])
    assert all(row.removed_bytes for row in result[200:400])
    assert not any(row.repeated_bytes for row in result[400:])
    for row, text in zip(result, texts):
        for start, end in reversed(row.removed_spans):
            assert text[start:end] in texts[row.doc_id - 200]
            text = text[:start] + text[end:]
        assert row.text == text


def test_frequent_passage_is_retained_only_in_first_document(spark, no_broadcast):
    passage = prose("hot", 80, "äöüßab")
    result = sorted(
        remove_duplicate_passages(
            table(spark, [(doc_id, passage) for doc_id in range(600)])
        ).collect()
    )
    assert [row.text for row in result] == [passage] + [""] * 599


def test_edge_cases(spark):
    text_a = prose(1, 100)
    text_b = prose(2, 100)
    long_text = prose(3, 60_000)
    rows = [
        (None, text_a),
        (5, text_a),
        (6, text_b),
        (6, text_b),
        (7, None),
        (8, ""),
        (9, f"{long_text} {long_text}"),
    ]
    result = (
        remove_duplicate_passages(with_clashing_columns(table(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result[:6]] == ["", text_a, text_b, text_b, None, ""]
    assert (
        result[6].text.startswith(long_text)
        and len(result[6].text) < len(long_text) + 300
    )
    assert remove_duplicate_passages(table(spark, [])).collect() == []
