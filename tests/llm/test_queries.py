"""Tests for the predefined queries and the pipeline on the sample corpus."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerwatch.llm import queries
from ledgerwatch.llm.training import is_held_out
from tests.llm import corpus
from tests.llm.test_neighbours import brute_force_neighbours


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = conn.sql(statement).fetchall()
    assert sorted(map(tuple, query(spark, sample).collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "table", "agrees", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.94),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, sample, query, table, agrees, least):
    held_out_df = (
        query(spark, sample)
        .where("held_out")
        .join(queries.read_corpus_table(spark, sample, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({agrees}))").first()[0] >= least


def test_slots_are_contiguous_and_documents_move_only_to_new_shard(spark, sample):
    rows = queries.document_shards(spark, sample).collect()
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (n, slot) for n in range(40) for slot in range(counts[n])
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample):
    matrix = np.stack(
        pq.read_table(f"{sample}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in brute_force_neighbours(
            matrix, range(0, len(matrix), 20), 20
        )
    }
    actual = set(
        map(tuple, queries.nearest_embeddings(spark, sample).drop("rank").collect())
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_removes_expected_documents(spark, sample, tmp_path):
    labelled_df = queries.read_corpus_table(spark, sample, "documents").join(
        queries.read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    clean_df = labelled_df.join(
        queries.benchmark_overlap(spark, sample).where("NOT contaminated"), "doc_id"
    )
    first, second, third = (
        row.text
        for row in clean_df.where("quality = 1 AND n_chars > 4000")
        .sort("doc_id")
        .take(3)
    )
    benchmark_text = queries.read_corpus_table(spark, sample, "benchmark").first().text
    texts = {
        1: first,
        2: f"{second}\n{first.splitlines()[1]}",
        3: labelled_df.where(is_held_out(4, 2))
        .where("quality = 0")
        .sort("doc_id")
        .first()
        .text,
        4: first,
        5: first.replace("\n", " "),
        6: f"{third} {benchmark_text}",
        7: None,
        8: "",
    }
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts.items()).selectExpr(
            "*", "0L AS n_chars"
        )
    )
    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, sample).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [[1, 2, 4, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2], [1, 2]]
    assert (
        first.splitlines()[1]
        not in docs_df.where("doc_id = 2").first().text.splitlines()
    )
    assert all(
        row.round_trip and row.n_chars == len(row.text) for row in docs_df.collect()
    )


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []
