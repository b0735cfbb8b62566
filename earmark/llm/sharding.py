"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each key is routed from the root to a leaf. At each level, every child draws an exponential arrival time from a hash
of the key and the child's name, with its weight as the rate, and the earliest is selected (Weil et al., "CRUSH",
2006). A child's draw is independent of its siblings, so rows move only into or out of subtrees whose weight changed.

A layout may reserve *vacant* locations. They count towards their parents' weights but receive no rows: a subtree is
delayed by the gap between its earliest active shard and its earliest location of any kind. Active shards still
receive rows in proportion to their weights, and activating a vacant location moves rows only into that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID
from earmark.llm.expressions import bind, typed_literal, unit_hash
from earmark.llm.relational import add_running_total

LEVELS = ("region", "rack", "shard")

_NODE_FIELDS = "path: string, weight: double, full: boolean"
_SHARDS_SCHEMA = f"array<struct<{_NODE_FIELDS}, address: struct<region: string, rack: string, shard: int>>>"
_REGIONS_SCHEMA = f"array<struct<{_NODE_FIELDS}, children: array<struct<{_NODE_FIELDS}, children: {_SHARDS_SCHEMA}>>>>"


@dataclass(frozen=True)
class ShardLocation:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its leaves' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    vacant: bool = False


def regular_layout(
    shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[ShardLocation]:
    """Build a layout of equally weighted shards numbered from 0, padding the last region with vacant locations.

    Adding one more shard therefore moves rows only into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        ShardLocation(
            f"region-{index // shards_per_region}",
            f"rack-{index // shards_per_rack}",
            index,
            vacant=index >= shards,
        )
        for index in range(math.ceil(shards / shards_per_region) * shards_per_region)
    ]


def compute_shard_address(key: Column | str, layout: Sequence[ShardLocation]) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` of a key as a struct. A null key is hashed like any other."""
    if all(loc.vacant for loc in layout):
        raise ValueError("a layout needs an open shard")
    if len({loc.shard for loc in layout}) < len(layout) or not all(
        0 < loc.weight < math.inf for loc in layout
    ):
        raise ValueError("shards need distinct numbers and positive weights")

    def traverse_tree(key_hash: Column) -> Column:
        nodes = typed_literal(_build_subtrees(layout, 0), _REGIONS_SCHEMA)
        for height, field_name in ((2, "children"), (1, "children"), (0, "address")):
            nodes = bind(nodes, partial(_select_node, key_hash, height))[field_name]
        return nodes

    return bind(F.xxhash64(key), traverse_tree)


def assign_shards(
    df: DataFrame,
    layout: Sequence[ShardLocation],
    key: str = DOC_ID,
    shuffle_by: Sequence[str] = (DOC_ID,),
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``key``, including null, go to the same shard; use the text as the key to co-locate duplicates.
    Slots are ordered by a hash of the ``shuffle_by`` columns, so a shard is read in a deterministic pseudorandom
    order, and rows with equal values in those columns get adjacent slots. No rows are dropped or merged, empty input
    returns no rows, and existing columns with any of the four output names are replaced.
    """
    output_cols = (*LEVELS, "slot")
    sharded_df = df.select(
        F.struct(
            *(
                df[index]
                for index, name in enumerate(df.columns)
                if name.lower() not in output_cols
            )
        ).alias("row"),
        compute_shard_address(key, layout).alias("address"),
        unit_hash(*shuffle_by).alias("position"),
    ).select("row", "address.*", "position")
    numbered_df = add_running_total(sharded_df, "shard", "position", F.lit(1), "count")
    return numbered_df.select("row.*", *LEVELS, (F.col("count") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir``, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange(*LEVELS, "slot").sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(output_dir)


def _build_subtrees(locations: Sequence[ShardLocation], depth: int) -> list[dict]:
    get_path = attrgetter(*LEVELS[: depth + 1])
    nodes = []
    for path, group in groupby(sorted(locations, key=get_path), get_path):
        leaves = list(group)
        weight = math.fsum(leaf.weight for leaf in leaves)
        is_full = not any(leaf.vacant for leaf in leaves)
        node = {"path": str(path), "weight": weight, "full": is_full}
        if depth + 1 < len(LEVELS):
            node["children"] = _build_subtrees(leaves, depth + 1)
        else:
            node["address"] = dict(zip(LEVELS, path))
        nodes.append(node)
    return nodes


def _select_node(key_hash: Column, height: int, nodes: Column) -> Column:
    arrivals = F.transform(
        nodes,
        lambda node, index: F.struct(
            _arrival_time(key_hash, height, node), index.alias("index")
        ),
    )
    return F.get(nodes, F.array_min(arrivals)["index"])


def _weighted_draw(key_hash: Column, node: Column) -> Column:
    return -F.log(unit_hash(key_hash, node["path"])) / node["weight"]


def _arrival_time(key_hash: Column, height: int, node: Column) -> Column:
    """Return a node's weighted draw plus its delay. Only subtrees with vacant locations are traversed."""
    delay = F.lit(math.inf)
    if height:
        first_active = F.array_min(
            F.transform(
                node["children"],
                lambda child: _arrival_time(key_hash, height - 1, child),
            )
        )
        delay = first_active - F.array_min(
            F.transform(node["children"], lambda child: _weighted_draw(key_hash, child))
        )
    return _weighted_draw(key_hash, node) + F.when(node["full"], 0.0).otherwise(delay)
