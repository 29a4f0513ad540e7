"""Approximate nearest neighbour search by maximum inner product, with calibrated recall.

Every vector is assigned to a leaf of a k-means tree, and each query probes its most promising leaves.
A brute-force search on a sample of the queries determines how many probes reach the target recall.
Adjacent leaves are packed into cells of bounded size, and an oversized leaf is split across several.
Each task scores one cell against one block of the queries that probe it.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.arrays import Ragged, group_runs
from ledgerwatch.llm.kmeans_tree import KMeansTree
from ledgerwatch.llm.tasks import apply_arrow_udf, with_struct_fields

CELL_ROWS = 16_384
QUERY_BLOCK_ROWS = 1024

# Maximum matrix elements per cell or sample. High-dimensional vectors get fewer rows to stay within it.
_MAX_NUMBERS = 1 << 22
_QUERIES_AT_ONCE = 128
_PAIRS_AT_ONCE = 4096
_MATCHES = "query_id long, vec_id long, score double, leaf int"


class VectorIndex(NamedTuple):
    """A k-means tree, all valid ``rows`` with their ``leaf``, and the row count of each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to probe, and the recall this achieves on the query sample."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 32,
    leaf_size: int = 64,
) -> VectorIndex:
    """Index all rows of ``vec_id`` and ``embedding`` with a tree fitted on at most ``sample_rows`` rows.

    ``leaf_size`` is measured in sample rows. Rows with a null id are ignored, as are vectors that are
    null, all zeros, or contain a null or non-finite value. Rows are deduplicated, and vectors of
    different lengths are zero-padded.
    """
    valid_vectors = checkpointed(_filter_valid_vectors(vectors))
    dimensions = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = _to_matrix(
        _sample(valid_vectors, _cap_row_count(sample_rows, dimensions))["embedding"],
        dimensions,
    )
    tree = KMeansTree(sample, branching, leaf_size)
    leaf = apply_arrow_udf(
        F.col("embedding"),
        lambda batch: [tree.leaves_of(_to_matrix(batch, dimensions))],
        "leaf int",
    )
    rows = checkpointed(with_struct_fields(valid_vectors, leaf))
    counts = rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.leaf_count, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, rows, leaf_sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = 512,
) -> Calibration:
    """Increase the number of probed leaves until ``recall`` is reached on up to ``sample_rows`` queries.

    The ground-truth ``k`` nearest neighbours are computed in one full scan of the index.
    """
    tree = index.tree
    query_sample = _sample(
        _filter_valid_vectors(queries), _cap_row_count(sample_rows, tree.dimensions)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                query_sample, pa.table(batch), k, tree.dimensions
            ).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(scan_partition, _MATCHES), k
    ).toArrow()
    leaf_ranks = np.zeros((len(query_sample), tree.leaf_count), np.int32)
    for ranks, query in zip(
        leaf_ranks, _to_matrix(query_sample["embedding"], tree.dimensions)
    ):
        probe_order = [
            leaf for leaf in tree.best_leaves_first(query) if index.leaf_sizes[leaf]
        ]
        ranks[probe_order] = np.arange(len(probe_order))
    query_idx = np.searchsorted(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_visits = leaf_ranks[query_idx, ground_truth["leaf"].to_numpy()] + 1
    visits = 1
    while np.count_nonzero(required_visits <= visits) < min(recall, 1) * len(
        required_visits
    ):
        visits = math.ceil(1.1 * visits)
    return Calibration(
        visits,
        float(np.mean(required_visits <= visits)) if len(required_visits) else 1.0,
    )


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the input vectors and never match their own ``vec_id``. Each probes
    its top ``visits`` leaves, or more if needed to find ``k`` neighbours. Scores are double-precision
    inner products, ranks start at 1, and ties go to the smaller ``vec_id``. Distinct vectors with the
    same id are all candidates, and as queries they share one ranking. Inner products must not overflow.
    """
    tree, sizes = index.tree, index.leaf_sizes
    cell_rows = _cap_row_count(CELL_ROWS, tree.dimensions)
    leaf_to_group = _pack_leaves(sizes, cell_rows)

    def plan_probes(vectors: pa.Array):
        return [
            [
                _stops(tree, query, sizes, leaf_to_group, visits, k)
                for query in _to_matrix(vectors, tree.dimensions)
            ]
        ]

    probe_plan = apply_arrow_udf(
        F.col("embedding"),
        plan_probes,
        "stops array<struct<group: long, leaves: array<int>>>",
    )
    routed_queries = checkpointed(
        _filter_valid_vectors(queries).select(
            "vec_id", "embedding", F.inline(probe_plan["stops"])
        )
    )
    query_counts = routed_queries.groupBy("group").count().toArrow()
    block_counts = np.bincount(
        query_counts["group"].to_numpy(),
        query_counts["count"].to_numpy(),
        leaf_to_group[-1] + 1,
    )
    block_counts = np.ceil(block_counts / QUERY_BLOCK_ROWS).astype(np.int64)
    cell_counts = np.ceil(np.bincount(leaf_to_group, sizes) / cell_rows).astype(
        np.int64
    )

    def salt_and_group(
        rows: DataFrame,
        join_key: str,
        groups: np.ndarray,
        salt_col: str,
        replicate_col: str,
    ):
        """Hash each row to one ``salt_col`` value, replicate it for every ``replicate_col`` value, and group."""
        layout = {
            join_key: np.arange(len(groups)),
            "group": groups,
            "cell": cell_counts[groups],
            "block": block_counts[groups],
        }
        partition_counts = rows.sparkSession.createDataFrame(pa.table(layout)).where(
            "cell > 0 AND block > 0"
        )
        salted = rows.join(F.broadcast(partition_counts), join_key).withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        return salted.withColumn(replicate_col, replica_id).groupBy(
            "group", "cell", "block"
        )

    query_blocks = salt_and_group(
        routed_queries,
        "group",
        np.arange(len(cell_counts)),
        salt_col="block",
        replicate_col="cell",
    )
    index_cells = salt_and_group(
        index.rows, "leaf", leaf_to_group, salt_col="cell", replicate_col="block"
    )
    matches = query_blocks.cogroup(index_cells).applyInArrow(
        lambda block, cell: _top_k_matches(block, cell, k, tree.dimensions), _MATCHES
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Build an index of ``vectors``, `calibrate` it to ``recall``, and `search` it for all ``queries``."""
    index = build_index(vectors)
    return search(index, queries, k, calibrate(index, queries, k, recall).visits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    # The alias disambiguates the query and index columns when both come from the same table.
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("embedding")
    )
    return rows.where(F.col("vec_id").isNotNull() & is_valid).distinct()


def _cap_row_count(rows: int, dimensions: int) -> int:
    return max(1, min(rows, _MAX_NUMBERS // dimensions))


def _sample(rows: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows by a hash of ``vec_id`` and return them sorted by id."""
    sample_key = F.xxhash64(F.lit("sample"), "vec_id") / 2.0**64 + 0.5
    oversampled = rows.where(sample_key <= 2 * size / max(rows.count(), 1))
    return oversampled.orderBy(sample_key).limit(size).toArrow().sort_by("vec_id")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, truncating extra components as they would only multiply zeros."""
    components = Ragged.from_arrow(vectors)
    matrix = np.zeros(
        (len(components), max(dimensions, components.sizes.max(initial=0)))
    )
    matrix[np.arange(matrix.shape[1]) < components.sizes[:, None]] = components.values
    return matrix[:, :dimensions]


def _pack_leaves(leaf_sizes: np.ndarray, cell_rows: int) -> np.ndarray:
    """Return each leaf's group id. A group holds adjacent leaves that fit in one cell, or one leaf of any size."""
    groups, group_id, group_size = [], 0, 0
    for size in leaf_sizes.tolist():
        if group_size and group_size + size > cell_rows:
            group_id, group_size = group_id + 1, 0
        group_size += size
        groups.append(group_id)
    return np.array(groups)


def _stops(
    tree: KMeansTree,
    query: np.ndarray,
    sizes: np.ndarray,
    leaf_to_group: np.ndarray,
    visits: int,
    k: int,
) -> list[tuple[int, list[int]]]:
    """Return the leaves to probe for ``query`` as ``(group, leaves)`` pairs."""
    leaves_by_group: dict[int, list[int]] = {}
    num_candidates = 0
    for num_probed, leaf in enumerate(
        (leaf for leaf in tree.best_leaves_first(query) if sizes[leaf]), 1
    ):
        leaves_by_group.setdefault(int(leaf_to_group[leaf]), []).append(leaf)
        num_candidates += sizes[leaf]
        if num_probed >= visits and num_candidates > k:
            break
    return list(leaves_by_group.items())


def _top_k_matches(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's ``k`` nearest ``rows``, restricted to its ``leaves`` if that column is present."""
    rows = _drop_excess_duplicates(
        rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")]), k, dimensions
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"], dimensions)
    index_matrix = _to_matrix(rows["embedding"], dimensions)
    # This rounding error bound avoids squares, which would overflow or underflow long before the products do.
    tolerance = np.abs(query_matrix) @ (
        1e-12 * np.abs(index_matrix).max(axis=0, initial=0)
    )
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(
        0, len(query_matrix) if len(index_matrix) else 0, _QUERIES_AT_ONCE
    ):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        if "leaves" in queries.column_names:
            scores = _visited_scores(
                query_matrix[batch],
                Ragged.from_arrow(queries["leaves"][batch]),
                index_matrix,
                leaves,
            )
        else:
            scores = query_matrix[batch] @ index_matrix.T
        scores[query_ids[batch, None] == vec_ids] = -np.inf
        cutoff = (
            np.partition(scores, -min(k, len(index_matrix)), axis=1)[
                :, -min(k, len(index_matrix))
            ]
            - tolerance[batch]
        )
        query_idx, row_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        # Rescore each pair: rounding in a matrix product varies by position, which would break ties arbitrarily.
        pair_scores = _inner_products(
            query_matrix[batch], query_idx, index_matrix, row_idx
        )
        order = np.lexsort((vec_ids[row_idx], -pair_scores, query_idx))
        top_k = order[Ragged.ranges(0, group_runs(query_idx).sizes).values < k]
        matches.append((query_idx[top_k] + start, row_idx[top_k], pair_scores[top_k]))
    query_idx, row_idx, score = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": score,
            "leaf": leaves[row_idx],
        }
    )


def _drop_excess_duplicates(rows: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Keep the first ``k + 1`` copies of each vector: only ``k`` can be returned, and one may be the query."""
    _, unique_idx = np.unique(
        _to_matrix(rows["embedding"], dimensions).view(f"V{8 * dimensions}"),
        return_inverse=True,
    )
    order = np.argsort(unique_idx.ravel(), kind="stable")
    return rows.take(
        np.sort(order[Ragged.ranges(0, np.bincount(unique_idx.ravel())).values <= k])
    )


def _visited_scores(
    query_matrix: np.ndarray,
    probed_leaves: Ragged,
    index_matrix: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute inner products with the rows in each query's ``probed_leaves``. Other rows score ``-inf``."""
    scores = np.full((len(query_matrix), len(index_matrix)), -np.inf)
    order = np.argsort(probed_leaves.values)
    leaf_runs = group_runs(probed_leaves.values[order])
    sorted_query_idx = probed_leaves.owners()[order]
    for leaf, query_idx in zip(
        np.unique(probed_leaves.values),
        np.split(sorted_query_idx, leaf_runs.offsets[1:-1]),
    ):
        leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        scores[query_idx, leaf_slice] = (
            query_matrix[query_idx] @ index_matrix[leaf_slice].T
        )
    return scores


def _inner_products(
    query_matrix: np.ndarray,
    query_idx: np.ndarray,
    index_matrix: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        products[batch] = (
            query_matrix[query_idx[batch]] * index_matrix[row_idx[batch]]
        ).sum(axis=1)
    return products


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
