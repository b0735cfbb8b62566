from collections import Counter
from dataclasses import replace

import pytest

from earmark.llm.sharding import (
    ShardLocation,
    compute_shard_address,
    assign_shards,
    regular_layout,
    write_shards,
)
from tests.comparison import initial_plan, rows_of
from tests.llm.samples import sort_rows, table, with_clashing_columns

KEY_COUNT = 20_000


def assign_shards_per_layout(spark, *layouts):
    return list(
        zip(
            *spark.range(KEY_COUNT)
            .select(
                *(compute_shard_address("id", layout)["shard"] for layout in layouts)
            )
            .collect()
        )
    )


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    assignments = assign_shards_per_layout(spark, *map(regular_layout, range(1, 11)))
    for num_shards, (before, after) in enumerate(
        zip(assignments, assignments[1:]), start=1
    ):
        assert {new for old, new in zip(before, after) if old != new} == {num_shards}
        assert list(Counter(after).values()) == pytest.approx(
            [KEY_COUNT / (num_shards + 1)] * (num_shards + 1), rel=0.1
        )


def test_shard_sizes_follow_weights_and_keys_move_only_towards_upweighted_shard(spark):
    layout = [
        replace(location, weight=1 + location.shard % 3)
        for location in regular_layout(12)
    ]
    before, after = assign_shards_per_layout(
        spark, layout, [replace(layout[0], weight=5), *layout[1:]]
    )
    assert [before.count(loc.shard) for loc in layout] == pytest.approx(
        [KEY_COUNT * loc.weight / 24 for loc in layout], rel=0.12
    )
    for old, new in {move for move in zip(before, after) if move[0] != move[1]}:
        assert new < 4 if old >= 4 else new < 2 if old >= 2 else new == 0


def test_slots_are_contiguous_and_edge_case_rows_are_preserved(spark, no_broadcast):
    rows = [(doc_id, "text") for doc_id in range(500)] + [
        (None, None),
        (None, ""),
        (7, "text"),
        (8, "long " * 10**5),
    ]
    assigned = assign_shards(
        with_clashing_columns(table(spark, rows)), regular_layout(8)
    )
    assert "Python" not in initial_plan(assigned) and len(set(assigned.columns)) == len(
        assigned.columns
    )
    result = assigned.collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(rows)
    assert {row.position for row in result} == {"extra"}
    assert len({(row.doc_id, row.shard) for row in result}) == 501
    shard_sizes = Counter(row.shard for row in result)
    assert sorted((row.shard, row.slot) for row in result) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert assign_shards(table(spark, []), regular_layout(8)).collect() == []


def test_written_shards_round_trip_and_colocate_duplicates(spark, tmp_path):
    documents = table(spark, [(doc_id, f"text {doc_id % 20}") for doc_id in range(100)])
    assigned = assign_shards(documents, regular_layout(3), key="text")
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written, *assigned.columns) == rows_of(assigned)
    assert len(set(rows_of(written, "text", "shard"))) == 20


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [ShardLocation("a", "b", 0, weight=0)],
        [ShardLocation("a", "b", 0), ShardLocation("a", "c", 0)],
    ],
)
def test_invalid_layouts_are_rejected(spark, layout):
    with pytest.raises(ValueError):
        compute_shard_address("id", layout)
