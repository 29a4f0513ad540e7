"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child gets an exponential variate derived from a hash of the document id and the
child's path, divided by the child's weight, and the smallest is selected (the CRUSH straw2 algorithm:
Weil et al., 2006). Each draw is independent of the other nodes, so adding, removing or reweighting a
node only moves documents between that node and its siblings' subtrees. All other documents stay in place.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tasks import unique_column_name, with_struct_fields
from ledgerwatch.operators.frames import with_columns_evaluated_once
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.session import get_shuffle_partitions

LEVELS = ("region", "rack", "shard")

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Node:
    """A region, rack or shard, weighted relative to its siblings. Shard numbers are unique across the tree."""

    number: int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def build_balanced_tree(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 2
) -> list[Node]:
    """Build equally weighted regions and racks, assigning shards 0 to ``num_shards - 1`` round-robin.

    Adding a shard changes no weights, so documents only move to the new shard. Shards are evenly loaded
    when every rack has the same number of shards.
    """
    tree: dict[int, dict[int, list[Node]]] = {}
    for shard in range(num_shards):
        rack = shard % (num_regions * racks_per_region)
        tree.setdefault(rack % num_regions, {}).setdefault(rack, []).append(Node(shard))
    return [
        Node(
            region,
            children=[Node(rack, children=shards) for rack, shards in racks.items()],
        )
        for region, racks in tree.items()
    ]


def shard_placement(key: Column, regions: Sequence[Node]) -> Column:
    """Return a struct of ``region``, ``rack`` and ``shard`` for an integer ``key``. Null is a valid key."""
    _shard_numbers(regions)
    tree_schema = "array<int>"
    for _ in LEVELS:
        tree_schema = (
            f"array<struct<number: int, weight: double, children: {tree_schema}>>"
        )
    tree = F.from_json(
        F.lit(json.dumps([asdict(region) for region in regions])), tree_schema
    )

    def descend(nodes: Column, path: list[Column]) -> Column:
        if len(path) == len(LEVELS):
            return F.struct(
                *[number.alias(level) for number, level in zip(path, LEVELS)]
            )

        def draw_variate(node: Column, index: Column) -> Column:
            hash_bits = F.shiftrightunsigned(
                F.xxhash64(key.cast("long"), *path, node["number"]), 12
            )
            variate = -F.log((hash_bits + 0.5) / 2.0**52) / node["weight"]
            return F.struct(variate.alias("wait"), index.alias("index"))

        selected = nodes[F.array_min(F.transform(nodes, draw_variate))["index"]]
        # Bind the selected node to a lambda argument so it is evaluated once, not once per reference.
        return F.transform(
            F.array(selected),
            lambda node: descend(node["children"], [*path, node["number"]]),
        )[0]

    return descend(tree, [])


def assign_shards(docs: DataFrame, regions: Sequence[Node]) -> DataFrame:
    """Add each row's `shard_placement` by ``doc_id``, and ``slot``, its zero-based position in the shard.

    Slots are ordered by a hash of the id, which randomises document order for training. Rows with the
    same id, including null, get consecutive slots. Placement ignores the text, so no source or group of
    duplicates can skew a shard. Each shard is split into hash ranges that are numbered in parallel.
    """
    placement_col, partition_col, offset_col = (
        unique_column_name(docs, name) for name in ("place", "part", "first")
    )
    ranges_per_shard = (
        _RANGES_PER_PARTITION
        * get_shuffle_partitions(docs.sparkSession)
        // len(_shard_numbers(regions))
    )
    sort_key = F.xxhash64(F.lit("slot"), F.col("doc_id").cast("long"))
    hash_range = F.shiftright(sort_key, 63 - ranges_per_shard.bit_length())
    sharded_df = with_columns_evaluated_once(
        docs, **{placement_col: shard_placement(F.col("doc_id"), regions)}
    )
    sharded_df = sharded_df.withColumn(
        partition_col, F.struct(f"{placement_col}.shard", hash_range.alias("range"))
    )

    running_count = F.sum("count").over(
        Window.partitionBy(f"{partition_col}.shard").orderBy(f"{partition_col}.range")
    )
    offsets_df = (
        sharded_df.groupBy(partition_col)
        .count()
        .select(partition_col, (running_count - F.col("count")).alias(offset_col))
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(partition_col).orderBy(sort_key, "doc_id")
        )
        - 1
    )
    numbered_df = (
        LookupTable(offsets_df, partition_col)
        .attach(sharded_df)
        .withColumn(offset_col, slot)
    )
    return with_struct_fields(
        numbered_df, F.col(placement_col).withField("slot", F.col(offset_col))
    ).drop(placement_col, partition_col, offset_col)


def write_shards(docs: DataFrame, regions: Sequence[Node], path: str) -> None:
    """Write the documents to a new Parquet table at ``path``, with one partition directory per shard.

    Each file contains a contiguous, sorted range of its shard's slots.
    """
    sorted_df = assign_shards(docs, regions).orderBy(*LEVELS, "slot")
    sorted_df.write.partitionBy(*LEVELS).parquet(path)


def _shard_numbers(nodes: Sequence[Node], level: int = 0) -> list[int]:
    """Return all shard numbers under ``nodes``. Raise ValueError if the tree is malformed."""
    numbers = [node.number for node in nodes]
    if not nodes or not all(node.weight > 0 for node in nodes):
        raise ValueError(
            f"every branch needs a {LEVELS[level]}, and every weight must be positive"
        )
    if level + 1 < len(LEVELS) and len(set(numbers)) == len(numbers):
        numbers = [
            number
            for node in nodes
            for number in _shard_numbers(node.children, level + 1)
        ]
    if len(set(numbers)) < len(numbers):
        raise ValueError("siblings, and all shards, must have different numbers")
    return numbers
