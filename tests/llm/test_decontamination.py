"""Test benchmark decontamination against a brute-force sliding-window search."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.decontamination import drop_contaminated, find_benchmark_passages
from ledgerwatch.llm.wu_manber import WindowSearch
from tests.llm import corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG_BENCHMARK_ITEM = corpus.generate_words(3, 2500)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (9, corpus.generate_text(1, 30)),
    (10, corpus.generate_text(1, 12)),
    (10, corpus.generate_text(1, 12)),
    (2, "Who's 42?"),
    (3, " ".join(LONG_BENCHMARK_ITEM)),
    (4, "Ünï"),
    (5, None),
    (6, "?!"),
    (None, "has no id"),
]
TEXTS = [
    f"Before: {corpus.generate_text(1, 15).upper().replace(' ', ', ')}; after",
    corpus.generate_text(1, 9),
    " ".join(corpus.generate_words(1, 18)[9:]),
    "who s 42 who-s_42 whos 42",
    *(
        " ".join(LONG_BENCHMARK_ITEM[start : start + 10])
        for start in (995, 999, 1000, 2490)
    ),
]
ROWS = [*enumerate(TEXTS), *corpus.make_edge_case_rows(100)]


def brute_force_contamination(text, items, width: int) -> tuple:
    words = corpus.split_words(text, WORD_PATTERN)
    windows = {}
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, corpus.split_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        for start in range(max(len(item) - width + 1, 1) if item else 0):
            windows.setdefault(tuple(item[start : start + width]), set()).add(item_id)
    for length in set(map(len, windows)):
        for start in range(len(words) - length + 1):
            if item_ids := windows.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("pass_bytes", [10**6, 7000])
def test_passages_match_brute_force_with_single_or_multiple_passes(
    spark, benchmark, pass_bytes
):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    result = find_benchmark_passages(docs, benchmark, pass_bytes=pass_bytes).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in result
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS, 10))
        for doc_id, text in ROWS
    )
    assert (0, 17, tuple(range(1, 16)), ("10", "9")) in actual
    corpus.assert_other_columns_preserved(result, "n_words")


def test_drops_only_contaminated_documents(spark, benchmark):
    clean_docs = drop_contaminated(
        corpus.create_documents_df(spark, enumerate([*TEXTS, None])), benchmark
    )
    assert sorted(map(tuple, clean_docs.collect())) == [
        (1, TEXTS[1]),
        (2, TEXTS[2]),
        (len(TEXTS), None),
    ]


def test_empty_benchmark_or_corpus_has_no_matches(spark, benchmark):
    assert drop_contaminated(
        corpus.create_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
    assert (
        find_benchmark_passages(
            corpus.create_documents_df(spark, []), benchmark
        ).collect()
        == []
    )


REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from("aab"), max_size=200).map(" ".join), max_size=5
)


@settings(deadline=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS, st.integers(1, 10))
def test_wu_manber_shifts_never_skip_a_match(texts, items, width):
    searcher = WindowSearch([item.encode() for item in items], width)
    word_counts, hit_positions, matched_ids = searcher.search(
        [text.encode() for text in texts]
    )
    rows = zip(
        word_counts,
        hit_positions.to_arrow().to_pylist(),
        matched_ids.to_arrow().to_pylist(),
    )
    actual = [
        (n_words, tuple(positions), tuple(map(str, ids)))
        for n_words, positions, ids in rows
    ]
    assert actual == [
        brute_force_contamination(text, enumerate(items), width) for text in texts
    ]
