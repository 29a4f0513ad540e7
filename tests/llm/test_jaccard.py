"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import links, partenum
from ledgerwatch.llm.arrays import Ragged
from ledgerwatch.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm import corpus


def brute_force_near_duplicates(rows, width: int, threshold: str) -> Counter:
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in (corpus.split_words(text) for _, text in rows)
    ]
    ids = [doc_id for doc_id, _ in rows]
    neighbours = [[] for _ in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(
        [n for n in range(len(rows)) if shingles[n] and ids[n] is not None], 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(threshold):
            neighbours[a].append(b)
            neighbours[b].append(a)
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return Counter(
        (
            ids[n],
            len(shingles[n]),
            min(ids[m] for m in groups[n]),
            len(neighbours[n]),
            min(ids[m] for m in [n, *neighbours[n]] if shingles[m] == shingles[n]),
        )
        for n in range(len(rows))
    )


def make_mixed_corpus() -> list:
    """Build near-duplicates around the threshold, a transitive chain, boilerplate, a large group and short texts."""
    texts = [
        corpus.apply_random_edits(
            corpus.generate_text(n % 25, 3 + n % 25 * 9), n, n % 4
        )
        for n in range(150)
    ]
    texts += [
        " ".join(corpus.generate_words(70, 400)[start : start + 100])
        for start in range(0, 120, 6)
    ]
    texts += [
        f"{corpus.generate_text(71, 60)} {corpus.generate_text(100 + n, n)}"
        for n in range(40)
    ]
    texts += [
        corpus.apply_random_edits(corpus.generate_text(72, 150), n, n % 5)
        for n in range(120)
    ]
    texts += [
        "One two",
        "one  TWO",
        "one two three",
        "one two three four",
        "one one one one one",
        "one " * 9,
    ]
    return [
        (n * 37 % 1009, text) for n, text in enumerate(texts)
    ] + corpus.make_edge_case_rows(5000)


@pytest.mark.parametrize(("width", "similarity"), [(4, "0.85"), (1, "0.5")])
def test_groups_and_link_counts_match_brute_force(spark, width, similarity):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, make_mixed_corpus())
    )
    actual = jaccard_join(docs, width, float(similarity)).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(
        make_mixed_corpus(), width, similarity
    )


def test_splitting_large_groups_preserves_all_links(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_LOAD", 4000)
    actual = jaccard_join(
        corpus.create_documents_df(spark, make_mixed_corpus())
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(
        make_mixed_corpus(), 5, "0.8"
    )


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    vocab = [f"w{n}" for n in range(60)]
    rows = [(2, vocab[:24]), (1, vocab[:20]), (3, vocab[30:54]), (4, vocab[30:49])]
    docs = corpus.create_documents_df(
        spark,
        [(n, " ".join(words)) for n, words in rows] + corpus.make_edge_case_rows(10),
    )
    docs = corpus.with_conflicting_columns(docs).select(
        *corpus.CONFLICTING_COLUMN_NAMES, "text", "doc_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(deduplicated.collect()) == Counter(
        row for row in docs.collect() if row.doc_id != 2
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(corpus.create_documents_df(spark, [])).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.5", "0.8", "0.85", "0.97"]),
    st.floats(0, 1),
    st.integers(0),
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    overlap, similarity, split_ratio, seed
):
    n_differences = int(overlap / Fraction(similarity)) - overlap
    features = np.random.default_rng(seed).integers(
        2**64, size=overlap + n_differences, dtype=np.uint64
    )
    split_index = overlap + round(split_ratio * n_differences)
    first = features[:split_index]
    second = np.delete(features, slice(overlap, split_index))
    sets = Ragged(np.concatenate([first, second]), [len(first), len(second)])
    postings = partenum.build_postings(sets, np.array([0, 1]), Fraction(similarity))
    shared = np.intersect1d(
        *(postings["signature"][postings["doc_id"] == n] for n in (0, 1))
    )
    if n_differences:
        assert (
            len(shared)
            > postings["spare"][np.isin(postings["signature"], shared)].max()
        )
