"""Nearest-neighbour search meets its recall target and is exact when it probes every leaf."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import neighbours
from ledgerwatch.llm.neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
)
from tests.llm import corpus


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbours(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        nearest_ids = [
            n
            for n in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if n != query_id
        ][:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(nearest_ids, 1)
        ]
    return expected


def test_calibrated_recall_generalizes_when_probing_subset_of_leaves(spark):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + rng.normal(
        size=(6000, 24)
    )
    matrix = (directions * rng.lognormal(0, 0.3, (6000, 1))).astype(np.float32)
    vectors_df = create_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df, sample_rows=3000)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    num_probes, recall = calibrate(index, queries_df, k=20, sample_rows=100)
    actual = {
        (row.query_id, row.vec_id)
        for row in search(index, queries_df, 20, num_probes).collect()
    }
    expected = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbours(matrix, range(0, 6000, 10), 20)
    }
    assert (
        recall >= 0.95
        and num_probes < index.tree.leaf_count / 2
        and index.leaf_sizes.sum() == 6000
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_splits_skewed_leaf_and_breaks_ties_by_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 20)
    matrix = np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32)
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix))
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), k=5, visits=900
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        matrix, range(0, 900, 20), 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1, 2]), (1, [-1, -1]), (1, [-1, -1]), (2, [3]), (3, [1, 1, 7])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = corpus.with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1, 1])]
        )
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -3.0),
    ]


def test_handles_extreme_vector_magnitudes(spark):
    vectors_df = spark.createDataFrame(
        [(0, [2.0**-600]), (1, [2.0**600]), (2, [1.0])], ["vec_id", "embedding"]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"))
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 2.0**-600),
    ]


def test_vectors_with_same_id_share_a_ranking(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [1, 0]), (0, [0, 1]), (1, [4, 1]), (1, [2, 3])]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"), k=3)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 4.0),
        (0, 2, 1, 3.0),
        (0, 3, 1, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_vectors_df(spark, rows), create_vectors_df(spark, [(0, [1.0])])
        ).collect()
        == []
    )
