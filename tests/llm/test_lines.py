"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from fractions import Fraction

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm import lines as line_dedup
from ledgerwatch.llm import prefix_filter
from ledgerwatch.llm.lines import drop_similar_lines, remove_similar_lines
from tests.compare import get_physical_plan
from tests.llm import corpus


def brute_force_line_dedup(rows, similarity: str) -> Counter:
    seen_word_sets = []
    removed_by_doc = {}
    threshold = Fraction(similarity)
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for line_no, words in enumerate(
            set(corpus.split_words(line)) for line in text.split("\n")
        ):
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if any(
                overlap and overlap >= threshold * (total_size - overlap)
                for overlap, total_size in overlaps
            ):
                removed_by_doc.setdefault(doc_id, []).append(line_no)
            seen_word_sets.append(words)
    expected = Counter()
    for doc_id, text in rows:
        lines, removed_lines = [] if text is None else text.split("\n"), tuple(
            removed_by_doc.get(doc_id, ())
        )
        deduplicated = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        expected[doc_id, text and deduplicated, len(lines), removed_lines] += 1
    return expected


def make_mixed_corpus() -> list:
    """Build documents from near-duplicate lines of varying length, small-vocabulary lines and blank lines."""
    rng = random.Random(1)
    lines = [
        corpus.apply_random_edits(
            corpus.generate_text(n % 30, 2 + n % 30 * 2), n, n % 7
        )
        for n in range(500)
    ]
    lines += [
        corpus.apply_random_edits(corpus.generate_text(50, 500), n, 20 + 3 * n)
        for n in range(40)
    ]
    lines += [
        " ".join(rng.sample("a b c d e f g H h".split(), rng.randint(1, 7)))
        for _ in range(200)
    ]
    lines += ["", " ", "All rights reserved.\r"] * 30
    rng.shuffle(lines)
    return [
        (n * 37 % 1009, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)
    ] + corpus.make_edge_case_rows(5000)


def count_result_rows(rows) -> Counter:
    return Counter(
        (row.doc_id, row.text, row.n_lines, tuple(row.removed_lines)) for row in rows
    )


def test_removed_lines_match_brute_force(spark):
    actual = remove_similar_lines(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, make_mixed_corpus())
        )
    ).collect()
    assert count_result_rows(actual) == brute_force_line_dedup(
        make_mixed_corpus(), "0.8"
    )
    corpus.assert_other_columns_preserved(actual)


def test_splitting_long_posting_lists_preserves_all_matches(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "MAX_POSTINGS", 20)
    monkeypatch.setattr(prefix_filter, "MAX_NEIGHBOURS", 2)
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, make_mixed_corpus())
    )
    actual = remove_similar_lines(docs, similarity=0.7).collect()
    assert count_result_rows(actual) == brute_force_line_dedup(
        make_mixed_corpus(), "0.7"
    )
    corpus.assert_other_columns_preserved(actual)


def test_drops_document_only_when_all_its_words_are_removed(spark):
    rows = [
        (1, "a b c d e"),
        (2, "D c b a\n \na b c d e"),
        (3, "a b c\na b c d e f"),
        (4, ""),
        (5, None),
    ]
    deduplicated = drop_similar_lines(corpus.create_documents_df(spark, rows))
    assert sorted(map(tuple, deduplicated.collect())) == [
        (1, "a b c d e"),
        (3, "a b c"),
        (4, ""),
        (5, None),
    ]


def test_pair_text_join_reuses_shuffle_exchange(spark, as_if_huge):
    postings = spark.createDataFrame([(5, 1), (2, 0)], ["doc_id", "line"])
    lines = checkpointed(
        line_dedup._line_texts(
            corpus.create_documents_df(spark, [(2, "2\nb"), (5, "a\n5")]), postings
        )
    )
    pair_schema = "place struct<doc_id: long, line: long>, earlier struct<doc_id: long, line: long>"
    pair_texts = line_dedup._join_pair_texts(
        spark.createDataFrame([((5, 1), (2, 0))], pair_schema), lines
    )
    assert [(row.text, row.earlier_text) for row in pair_texts.collect()] == [
        ("5", "2")
    ]
    assert "ReusedExchange" in get_physical_plan(pair_texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(corpus.create_documents_df(spark, [])).collect() == []
