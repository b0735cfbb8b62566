import math
import random

import pytest

from earmark.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.comparison import initial_plan, rows_of
from tests.llm.samples import sort_rows, prose, table, with_clashing_columns

ITEM_SCHEMA = "item_id long, text string"


def brute_force(texts, items, window_size, containment):
    rows = []
    for doc_id, tokens in enumerate(map(str.split, texts)):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(map(str.split, items)):
            for window in (
                item[start : start + window_size]
                for start in range(max(1, len(item) - window_size + 1))
            ):
                ngram_size = min(3, len(window))
                offsets = range(len(window) - ngram_size + 1)
                for pos in range(len(tokens) - len(window) + 1):
                    num_matches = sum(
                        tokens[pos + n : pos + n + ngram_size]
                        == window[n : n + ngram_size]
                        for n in offsets
                    )
                    if num_matches >= math.ceil(containment * len(offsets)):
                        matched_positions.update(range(pos, pos + len(window)))
                        matched_item_ids.add(str(item_id))
        rows.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return rows


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [(1.0, 10**9), (1.0, 5_000), (0.5, 10**9)]
)
def test_overlap_matches_brute_force(spark, containment, block_bytes):
    rng = random.Random(1)
    items = [
        " ".join(rng.choices("abcd", k=size))
        for size in (2, 4, 5, 6, 7, 9, 12, 12, 15, 15, 20, 20)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(80)]
    overlap = find_benchmark_overlap(
        table(spark, enumerate(texts)),
        table(spark, enumerate(items), ITEM_SCHEMA),
        6,
        containment=containment,
        block_bytes=block_bytes,
    )
    assert "Python" not in initial_plan(overlap)
    assert rows_of(overlap, "doc_id", "n_words", "n_hit", "item_ids") == brute_force(
        texts, items, 6, containment
    )


def test_handles_edge_cases(spark):
    item = prose(1, 12)
    items = table(
        spark,
        [(10, item), (9, item), (9, item), (None, "Émile"), (3, None), (4, "?!")],
        ITEM_SCHEMA,
    )
    rows = [
        (1, f"x_y {item.upper().replace(' ', ', ')}"),
        (2, "émile"),
        (3, "ÉMILE!"),
        (3, "ÉMILE!"),
    ]
    rows += [
        (4, None),
        (5, ""),
        (None, f"{prose(2, 50_000)} {item}"),
        (6, " ".join(item.split()[:9])),
    ]
    documents = with_clashing_columns(table(spark, rows))
    assert rows_of(
        find_benchmark_overlap(documents, with_clashing_columns(items)).drop(
            "text_hash"
        )
    ) == sort_rows(
        [
            (1, 14, 12, [(2, 14)], ["10", "9"]),
            (2, 1, 0, [], []),
            (3, 1, 1, [(0, 1)], [""]),
            (4, 0, 0, [], []),
        ]
        + [
            (5, 0, 0, [], []),
            (6, 9, 0, [], []),
            (None, 50_012, 12, [(50_000, 50_012)], ["10", "9"]),
        ]
    )
    assert rows_of(drop_contaminated(documents, items), "doc_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_handles_empty_tables(spark):
    without_items = find_benchmark_overlap(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert rows_of(without_items, "n_words", "n_hit") == [(2, 0)]
    assert (
        find_benchmark_overlap(
            table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
