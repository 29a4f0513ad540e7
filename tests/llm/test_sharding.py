"""Tests for weighted shard assignment, contiguous slots and minimal key movement on rebalancing."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    shard_placement,
    write_shards,
)
from tests.llm import corpus

NUM_KEYS = 20_000


def collect_placements(spark, *trees) -> list:
    return (
        spark.range(NUM_KEYS)
        .select(*[shard_placement(F.col("id"), tree) for tree in trees])
        .collect()
    )


def test_each_level_distributes_keys_by_weight(spark):
    tree = [
        Node(0, 3, [Node(0, 1, [Node(0, 1), Node(1, 4)]), Node(1, 2, [Node(2)])]),
        Node(1, 1, [Node(0, 1, [Node(3)])]),
    ]
    fractions = {
        placement: count / NUM_KEYS
        for placement, count in Counter(
            tuple(p) for p, in collect_placements(spark, tree)
        ).items()
    }
    assert fractions == pytest.approx(
        {(0, 0, 0): 0.05, (0, 0, 1): 0.2, (0, 1, 2): 0.5, (1, 0, 3): 0.25}, abs=0.01
    )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_adding_shard_moves_keys_only_to_new_shard(spark, shards):
    pairs = collect_placements(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {before.shard for before, _ in pairs} == set(range(shards))
    assert {after.shard for before, after in pairs if before != after} == {shards}


def test_increasing_rack_weight_moves_keys_only_within_its_region(spark):
    first_region, second_region = build_balanced_tree(40)
    reweighted_region = replace(
        first_region,
        children=[
            replace(first_region.children[0], weight=2),
            first_region.children[1],
        ],
    )
    moves = [
        pair
        for pair in collect_placements(
            spark, [first_region, second_region], [reweighted_region, second_region]
        )
        if pair[0] != pair[1]
    ]
    assert {(before.region, after.rack) for before, after in moves} == {(0, 0)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs_df = corpus.create_documents_df(
        spark, [(n, "same text") for n in range(500)] + corpus.make_edge_case_rows(1000)
    )
    docs_df = corpus.with_conflicting_columns(docs_df)
    rows, repartitioned_rows = (
        assign_shards(df, build_balanced_tree(4)).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert len(rows) == docs_df.count() and Counter(rows) == Counter(repartitioned_rows)
    corpus.assert_other_columns_preserved(rows, "shard", "slot")
    assert assign_shards(docs_df.limit(0), build_balanced_tree(4)).collect() == []


def test_each_file_contains_sorted_contiguous_slots(spark, tmp_path):
    write_shards(
        corpus.create_documents_df(spark, [(n, f"text {n}") for n in range(300)]),
        build_balanced_tree(4),
        f"{tmp_path}/out",
    )
    tables = [
        pq.read_table(path, partitioning=None)
        for path in tmp_path.glob("out/*/*/shard=*/*.parquet")
    ]
    assert sorted(n for table in tables for n in table["doc_id"].to_pylist()) == list(
        range(300)
    )
    for slots in (table["slot"].to_pylist() for table in tables):
        assert slots == list(range(slots[0], slots[-1] + 1))


@pytest.mark.parametrize("shards", [[], [Node(1, weight=0)], [Node(1), Node(1)]])
def test_rejects_malformed_tree(spark, shards):
    with pytest.raises(ValueError):
        shard_placement(F.lit(1), [Node(0, children=[Node(0, children=shards)])])
