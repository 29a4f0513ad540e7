"""Test cross-entropy differences against brute-force leave-one-out n-gram models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import cross_entropy
from ledgerwatch.llm.cross_entropy import cross_entropy_difference
from tests.llm import corpus

SMOOTHING = 5.0


def brute_force_cross_entropy(rows, is_target, order: int) -> list[tuple[float, float]]:
    texts = [
        corpus.split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for _, text in rows
    ]
    target_mask = [doc_id is not None and is_target(doc_id) for doc_id, _ in rows]
    word_counts = Counter(
        word
        for words, in_target in zip(texts, target_mask)
        if in_target
        for word in words
    )
    vocab_size = sum(count >= 2 for count in word_counts.values()) + 2
    texts = [
        [
            "<end>",
            *[word if word_counts[word] >= 2 else "<unknown>" for word in words],
            "<end>",
        ]
        for words in texts
    ]

    def ngrams_ending_at(tokens, pos):
        return [
            tuple(tokens[pos + 1 - length : pos + 1])
            for length in range(min(order, pos + 1) + 1)
        ]

    def entropy(tokens, counts, target_size):
        scale, bits = target_size / max(counts[()], 1), 0
        for pos in range(1, len(tokens)):
            probability = 1 / vocab_size
            for ngram in ngrams_ending_at(tokens, pos)[1:]:
                prior = vocab_size if len(ngram) == 1 else SMOOTHING
                probability = (scale * counts[ngram] + prior * probability) / (
                    scale * counts[ngram[:-1]] + prior
                )
            bits -= math.log2(probability)
        return bits / (len(tokens) - 1)

    ngram_counts = [
        Counter(
            ngram
            for pos in range(1, len(tokens))
            for ngram in ngrams_ending_at(tokens, pos)
        )
        for tokens in texts
    ]
    expected = []
    for held_out, tokens in enumerate(texts):
        target, background = Counter(), Counter()
        for other in set(range(len(texts))) - {held_out}:
            background.update(ngram_counts[other])
            target.update(ngram_counts[other] if target_mask[other] else ())
        expected.append(
            (
                entropy(tokens, target, target[()]),
                entropy(tokens, background, target[()]),
            )
        )
    return expected


@pytest.mark.parametrize("order", [1, 2, 3])
def test_entropies_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 2000)
    rows = [
        (n, corpus.generate_text(n, 5 * n, ["ta", "mo", "ka"])) for n in range(30)
    ] + corpus.make_edge_case_rows(101)
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = cross_entropy_difference(
        docs, F.col("doc_id") % 3 == 0, order, smoothing=SMOOTHING
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = dict(
        zip(
            [doc_id for doc_id, _ in rows],
            brute_force_cross_entropy(rows, lambda n: n % 3 == 0, order),
        )
    )
    for row in actual:
        assert (row.target_entropy, row.background_entropy) == pytest.approx(
            expected[row.doc_id]
        )
        assert row.score == pytest.approx(row.target_entropy - row.background_entropy)


def test_vocabulary_includes_word_seen_twice_in_large_target(spark):
    # Synthetic texts. Documents with an id below 3 form the target corpus.
    texts = [
        "ta mo ka " * 700_000,
        "ta twice once",
        "mo twice",
        "ta twice",
        "ta once",
        "ta never",
    ]
    rows = list(enumerate(texts))
    scored = cross_entropy_difference(
        corpus.create_documents_df(spark, rows),
        F.col("doc_id") < 3,
        smoothing=SMOOTHING,
    )
    actual = [
        (row.target_entropy, row.background_entropy) for row in sorted(scored.collect())
    ]
    assert actual[3] != actual[4] == actual[5]
    assert actual == [
        pytest.approx(entropies)
        for entropies in brute_force_cross_entropy(rows, lambda n: n < 3, 2)
    ]


def test_trigrams_do_not_collide_with_large_vocabulary(spark):
    # Each synthetic text occurs twice and shares no word with the rest. Packing three word ids overflows 64 bits.
    n_pairs, length = 2700, 1000
    words = F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda n: F.concat_ws("w", F.col("id") % n_pairs, n),
    )
    docs = spark.range(2 * n_pairs).select(
        F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text")
    )
    actual = cross_entropy_difference(
        docs, F.lit(True), 3, smoothing=SMOOTHING
    ).collect()

    def singleton_prob(lower_order_prob, context_count=1):
        return (1 + SMOOTHING * lower_order_prob) / (context_count + SMOOTHING)

    n_other_docs = 2 * n_pairs - 1
    vocab_size = n_pairs * length + 2
    word_prob, end_prob = (
        (count + 1) / (n_other_docs * (length + 1) + vocab_size)
        for count in (1, n_other_docs)
    )
    probs = [
        singleton_prob(word_prob, n_other_docs),
        *[singleton_prob(singleton_prob(word_prob))] * (length - 1),
        singleton_prob(singleton_prob(end_prob)),
    ]
    entropy = -sum(map(math.log2, probs)) / len(probs)
    assert [row.target_entropy for row in actual] == pytest.approx(
        [entropy] * 2 * n_pairs
    )
    assert [row.background_entropy for row in actual] == pytest.approx(
        [entropy] * 2 * n_pairs
    )


def test_scores_texts_without_words(spark):
    rows = [(0, None), (1, ""), (2, "?!")]
    actual = sorted(
        cross_entropy_difference(
            corpus.create_documents_df(spark, rows), F.lit(True), smoothing=SMOOTHING
        ).collect()
    )
    expected = [
        pytest.approx(entropies)
        for entropies in brute_force_cross_entropy(rows, lambda n: True, 2)
    ]
    assert [(row.target_entropy, row.background_entropy) for row in actual] == expected


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rows = [
        (n, corpus.generate_text(n, 200, ["ta", "mo"] if n % 2 else ["ta", "mo", "pi"]))
        for n in range(60)
    ]
    scored = cross_entropy_difference(
        corpus.create_documents_df(spark, rows), F.col("doc_id") % 4 == 1
    )
    assert {row.doc_id % 2 for row in scored.orderBy("score").take(30)} == {1}


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    docs = corpus.create_documents_df(spark, [(1, "a b a"), (2, None)])
    assert [
        row.score for row in cross_entropy_difference(docs, F.lit(False)).collect()
    ] == [0, 0]
    assert cross_entropy_difference(docs.limit(0), F.lit(True)).collect() == []
