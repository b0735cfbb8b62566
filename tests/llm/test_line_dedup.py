import random

import pytest
from pyspark.sql import functions as F

from earmark.llm import line_dedup
from earmark.llm.edit_distance import (
    bigram_sketch,
    sketches_may_match,
    within_edit_distance,
)
from earmark.llm.line_dedup import remove_duplicate_lines
from tests.comparison import rows_of
from tests.llm.samples import sort_rows, prose, table, with_clashing_columns

LETTERS = "ab é😀"


def mutate_text(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and max_edits):
        return len(left) + len(right) <= max_edits
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    )


def brute_force(texts, max_edits, min_length):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        exact_duplicates = 0
        near_duplicates = 0
        for line in text.split("\n"):
            if line in seen:
                exact_duplicates += 1
            elif any(
                min(len(line), len(seen_line)) >= min_length
                and is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                near_duplicates += 1
            else:
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                exact_duplicates,
                near_duplicates,
            )
        )
    return rows


def test_banded_bit_parallel_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 9, 30, 150])))
        for _ in range(1500)
    ]
    rows = [(text, mutate_text(text, rng.randint(0, 8), rng)) for text in texts]
    pairs = table(spark, rows, "a string, b string")
    left, right = F.col("a"), F.col("b")
    for max_edits in (0, 1, 2, 5):
        expected = F.levenshtein(left, right) <= max_edits
        is_candidate = sketches_may_match(
            bigram_sketch(left), bigram_sketch(right), max_edits
        )
        assert (
            pairs.where(
                (within_edit_distance(left, right, max_edits) != expected)
                | (expected & ~is_candidate)
            ).collect()
            == []
        )


@pytest.mark.parametrize(("edits", "lines_per_tile"), [(2, 5), (3, 1000)])
def test_line_dedup_matches_brute_force(spark, no_broadcast, edits, lines_per_tile):
    rng = random.Random(edits)
    originals = [
        "",
        *("x" + "".join(rng.choices(LETTERS, k=rng.randint(5, 45))) for _ in range(25)),
    ]
    lines = [
        mutate_text(rng.choice(originals), rng.randint(0, 5), rng) for _ in range(300)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, 300, 5)]
    result = remove_duplicate_lines(
        table(spark, enumerate(texts)), edits, 10, lines_per_tile
    )
    assert rows_of(result) == brute_force(texts, edits, 10)


def test_templated_lines_are_resegmented_to_limit_pairwise_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(150)]
    names += [mutate_text(name, rng.randint(1, 3), rng) for name in names]
    texts = [
        f"This page was last edited and approved by {name}, who is one of our volunteers."
        for name in names
    ]
    search_inputs = []
    original_search = line_dedup._with_earlier_match
    monkeypatch.setattr(
        line_dedup,
        "_with_earlier_match",
        lambda *args: search_inputs.append(args[0]) or original_search(*args),
    )
    result = remove_duplicate_lines(table(spark, enumerate(texts)), lines_per_tile=10)
    assert rows_of(result) == brute_force(texts, 2, 20)
    assert search_inputs[0].where("size > 10").isEmpty()


def test_edge_cases(spark):
    line = "this line is long enough to match"
    long_text = prose(1, 20_000)
    rows = [
        (None, f"{line}\nown"),
        (1, f"{line}\n\n \n\n{line}!\nok\nok\nOk"),
        (2, None),
        (3, ""),
        (4, "twice"),
    ]
    rows += [(4, "twice"), (4, "other"), (5, long_text), (6, f"?{long_text}?")]
    assert rows_of(
        remove_duplicate_lines(with_clashing_columns(table(spark, rows)))
    ) == sort_rows(
        [
            (None, "own", 2, 1, 0),
            (1, f"{line}\n\n \n\nok\nOk", 8, 1, 1),
            (2, None, 0, 0, 0),
            (3, "", 1, 0, 0),
        ]
        + [
            (4, "twice", 1, 0, 0),
            (4, "other", 1, 0, 0),
            (5, long_text, 1, 0, 0),
            (6, "", 1, 0, 1),
        ]
    )
    assert remove_duplicate_lines(table(spark, [])).collect() == []
