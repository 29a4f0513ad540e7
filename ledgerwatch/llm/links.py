"""Comparison of sets that share a bucket, in bounded-size tasks and without materialising candidate pairs.

A set's grouping key (``home``) is the first member of its largest bucket, so near-duplicates map to
only a few keys. Sets with the same key form a group (``team``), which is partitioned into blocks of
bounded size. Each task compares one pair of blocks, and receives only the sets that share a bucket
with the other block's group. It returns one row per set rather than one per link.

In a large group, the sets very close to the most central one are split into a separate core group.
Jaccard distance satisfies the triangle inequality, so they can all be linked without pairwise
comparison. A large cluster of near-duplicates therefore costs one comparison per set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.arrays import Ragged, group_runs
from ledgerwatch.llm.words import are_similar, meets_jaccard_threshold
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.networks import connected_components

# Approximate number of features per block. Each set adds a fixed overhead, which also bounds the set count.
BLOCK_LOAD = 1 << 18
_SET_LOAD = 256
_FEATURES_AT_ONCE = 4096


def verified_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges from each linked ``doc_id`` to a ``root``, with partial ``n_links`` counts to be summed.

    ``sets`` has one row per ``doc_id``, with its ``shingles``, ``buckets``, ``home`` and ``centrality``.
    A link to a set is weighted by that set's ``copies``.
    """
    sets = checkpointed(sets.withColumn("load", F.size("shingles") + _SET_LOAD))
    members = checkpointed(_assign_groups(sets, threshold))
    core_links = members.where("team.is_core").select(
        "doc_id",
        F.col("centre_id").alias("root"),
        (F.col("team_copies") - F.col("copies")).alias("n_links"),
    )
    block_pairs = _assign_block_pairs(members).join(
        sets.select("doc_id", "copies", "shingles"), "doc_id"
    )
    block_links = block_pairs.groupBy("meeting").applyInArrow(
        lambda table: _compare_block_pair(table, threshold),
        "doc_id long, root long, n_links long",
    )
    return block_links.unionByName(core_links)


def components(links: DataFrame) -> DataFrame:
    """Aggregate `verified_links` into each ``doc_id``, its ``n_links`` and the smallest id in its component."""
    docs = links.groupBy("doc_id").agg(
        F.collect_set("root").alias("roots"), F.sum("n_links").alias("n_links")
    )
    docs = checkpointed(docs.withColumn("node", F.array_min("roots")))
    # Most components are resolved within one task. Only roots that share a document still need merging.
    merged_roots = connected_components(
        docs.where(F.size("roots") > 1).select("node", F.explode("roots"))
    )
    docs = (
        LookupTable(merged_roots, "node")
        .attach(docs, "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = docs.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        LookupTable(component_ids, "component")
        .attach(docs)
        .select("doc_id", "n_links", "component_id")
    )


def _assign_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to a group: a ``team`` struct of grouping key, core flag and block count."""
    most_central = F.max_by(
        F.struct("doc_id", "shingles"), F.struct("centrality", "doc_id")
    )
    key_stats = sets.groupBy("home").agg(
        F.sum("load").alias("load"), most_central.alias("centre")
    )
    centres = LookupTable(
        key_stats.where(F.col("load") > BLOCK_LOAD).drop("load"), "home"
    )
    is_core = F.col("centre").isNotNull() & are_similar(
        "shingles", "centre.shingles", (1 + threshold) / 2
    )
    assigned = centres.attach(sets, "left").withColumns(
        {"is_core": is_core, "centre_id": F.col("centre.doc_id")}
    )
    assigned = checkpointed(assigned.drop("centre", "shingles"))
    group_sizes = (
        assigned.where(F.col("centre_id").isNotNull())
        .groupBy("home", "is_core")
        .agg(
            F.ceil(F.sum("load") / BLOCK_LOAD).alias("blocks"),
            F.sum("copies").alias("team_copies"),
        )
    )
    group = F.struct("home", "is_core", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    with_group_sizes = LookupTable(group_sizes, "home", "is_core").attach(
        assigned, "left"
    )
    return with_group_sizes.select(
        "doc_id", "buckets", group.alias("team"), "centre_id", "copies", "team_copies"
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each ``doc_id`` to every block pair (``meeting``) in which it must be compared."""
    bucket_members = members.select(
        "doc_id", "team", F.explode("buckets").alias("bucket")
    )
    bucket_groups = bucket_members.groupBy("bucket").agg(
        F.collect_set("team").alias("teams"), F.count("*").alias("sets")
    )
    candidate_blocks = (
        LookupTable(bucket_groups.where("sets > 1").drop("sets"), "bucket")
        .attach(bucket_members)
        .groupBy("doc_id", "team")
        .agg(F.array_distinct(F.flatten(F.collect_set("teams"))).alias("others"))
        .select("doc_id", "team", F.explode("others").alias("other"))
        .where("other != team OR NOT team.is_core")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)))
    )
    own_block = F.struct(
        "team", F.pmod(F.xxhash64("doc_id"), "team.blocks").alias("block")
    )
    other_block = F.struct(F.col("other").alias("team"), "block")
    return candidate_blocks.select(
        "doc_id",
        F.array(F.least(own_block, other_block), F.greatest(own_block, other_block))
        .cast("string")
        .alias("meeting"),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
    )


def _compare_block_pair(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the left sets with the right sets. If a block is paired with itself, each set is on both sides."""
    doc_ids = block_pair["doc_id"].to_numpy()
    copy_counts = block_pair["copies"].to_numpy()
    is_left = block_pair["is_left"].to_numpy()
    is_right = block_pair["is_right"].to_numpy()
    sets = Ragged.from_arrow(block_pair["shingles"].combine_chunks())
    size_sums = sets.sizes[is_left, None] + sets.sizes[is_right]
    left, right = np.nonzero(
        meets_jaccard_threshold(
            _intersection_sizes(sets, is_left, is_right), size_sums, threshold
        )
    )
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(is_right)[right]
    is_canonical_pair = (left < right) | ~is_right[left]
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]
    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, left, copy_counts[right])
    np.add.at(n_links, right, copy_counts[left])
    roots = doc_ids[_component_roots(len(sets), left, right)]
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(
    sets: Ragged, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the features shared by each left and right set by multiplying binary incidence matrices."""
    order = np.argsort(sets.values)
    inverted_index = group_runs(sets.values[order]).holding(sets.owners()[order])
    shared_features = np.flatnonzero(inverted_index.sizes > 1)
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start in range(0, len(shared_features), _FEATURES_AT_ONCE):
        batch = inverted_index.take(shared_features[start : start + _FEATURES_AT_ONCE])
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[batch.values, batch.owners()] = 1
        overlaps += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return overlaps


def _component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its component, given edges ``(left, right)``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
