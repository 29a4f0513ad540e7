"""Test the language, toxicity and quality classifiers on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm import convnet
from ledgerwatch.llm.arrays import Ragged, mix64
from ledgerwatch.llm.kneser_ney import ClassModels
from ledgerwatch.llm.language import fit_languages, identify_language
from ledgerwatch.llm.quality import drop_low_quality, fit_quality, score_quality
from ledgerwatch.llm.svm import fit_svm
from ledgerwatch.llm.toxicity import fit_toxicity, score_toxicity
from ledgerwatch.llm.training import SampleSize, binary_sample
from ledgerwatch.llm.words import WHITE_SPACE, Words
from tests.llm import corpus

# Synthetic languages: two related pairs, each sharing most of its syllables.
LANGUAGES = {
    "north": ["ta", "ren", "mo", "sil", "ka"],
    "east": ["ta", "ren", "mo", "sil", "kö"],
    "south": ["жу", "би", "ф", "zhu", "wy"],
    "west": ["жу", "би", "ф", "zhu", "qy"],
}
# Synthetic insults.
INSULTS = ["blarg", "snork", "grelb"]


def in_language(seed: int, count: int = 40) -> tuple[str, str]:
    language = list(LANGUAGES)[seed % 4]
    return corpus.generate_text(seed, count, LANGUAGES[language]), language


def maybe_toxic(seed: int) -> tuple[str, int]:
    words = corpus.generate_words(seed, 60 + seed % 90) + random.Random(seed).choices(
        INSULTS, k=3 * (seed % 5 == 0)
    )
    random.Random(seed).shuffle(words)
    return " ".join(words), int(seed % 5 == 0)


def maybe_junk(seed: int) -> tuple[str, int]:
    """Generate a text and its quality label: 1 if clean, 0 if deliberately corrupted."""
    text = corpus.generate_text(seed, 20 + seed % 200)
    corrupted = {
        0: text.upper().replace(" ", "!! "),
        1: text.replace(" ", " | "),
        2: text.replace(" ", "### "),
    }
    return corrupted.get(seed % 8, text), int(seed % 8 not in corrupted)


def score_documents(spark, score_fn, model, examples) -> dict:
    """Score the examples and edge-case rows (from id 1000) with conflicting columns added; return rows by id."""
    rows = [*enumerate(text for text, _ in examples), *corpus.make_edge_case_rows(1000)]
    scored = score_fn(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    corpus.assert_other_columns_preserved(scored, "score", "predicted")
    return {row.doc_id: row for row in scored}


def test_groups_languages_into_families_and_identifies_them(spark):
    train_rows = [
        *map(in_language, range(200)),
        (None, "north"),
        ("ta ren", None),
        ("123", "digits"),
    ]
    model = fit_languages(corpus.create_labelled_df(spark, train_rows, "string"))
    held_out = list(map(in_language, range(200, 300)))
    assert model.families == [["east", "north"], ["south", "west"]]
    scored = score_documents(spark, identify_language, model, held_out)
    assert [scored[n].lang_pred for n in range(100)] == [
        language for _, language in held_out
    ]
    assert [scored[n].lang_pred == "und" for n in range(1000, 1010)] == [True] * 5 + [
        False
    ] * 5
    mostly_west = f"{in_language(0, 2000)[0]} {in_language(3, 200_000)[0]}"
    assert model.identify([mostly_west.encode()])[0].tolist() == ["west"]


def test_accepts_explicit_language_families(spark):
    train_df = corpus.create_labelled_df(spark, map(in_language, range(100)), "string")
    model = fit_languages(train_df, family_of={"north": "upper", "east": "upper"})
    assert model.families == [["east", "north"], ["south"], ["west"]]
    assert model.identify([in_language(n)[0].encode() for n in range(100, 104)])[
        0
    ].tolist() == list(LANGUAGES)


@pytest.mark.parametrize(
    ("seen", "expected"), [([], ("und", 0)), ([("ta ren", "north")], ("north", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, seen, expected):
    model = fit_languages(corpus.create_labelled_df(spark, seen, "string"))
    docs = corpus.create_documents_df(spark, [(1, "mo")])
    assert identify_language(docs, model).first()[2:] == expected
    assert identify_language(docs.limit(0), model).collect() == []


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    signs = np.tile([1.0, -1.0], 100)
    features = rng.normal(size=(200, 5)) + signs[:, None] / 2
    weights = fit_svm(features, signs)
    losses = np.maximum(1 - signs * (features @ weights), 0)
    assert weights == pytest.approx(2 * (losses * signs) @ features, abs=0.01)


def test_flags_only_toxic_texts(spark):
    model = fit_toxicity(
        corpus.create_labelled_df(
            spark, [*map(maybe_toxic, range(300)), (None, 1), ("blarg", None)]
        )
    )
    held_out = list(map(maybe_toxic, range(300, 500)))
    scored = score_documents(spark, score_toxicity, model, held_out)
    assert [scored[n].predicted for n in range(200)] == [label for _, label in held_out]
    assert [scored[n].score for n in range(1000, 1004)] == [0] * 4
    assert not any(scored[n].predicted for n in range(1000, 1010))


def test_insult_scores_as_toxic_in_context_seen_only_once():
    texts, labels = zip(*map(maybe_toxic, range(300)), ("rarely blarg", 1))
    models = ClassModels(
        Words([text.encode() for text in texts], WHITE_SPACE).hashes(),
        np.array(labels),
        2,
    )
    [(non_toxic, toxic)] = models.log_likelihoods(
        Words([b"rarely blarg"], WHITE_SPACE).hashes()
    )
    assert toxic - non_toxic > 3


@pytest.mark.parametrize("order", [1, 2, 3])
def test_kneser_ney_next_word_probabilities_sum_to_one_per_class(order):
    rng = np.random.default_rng(0)
    labels = np.arange(60) % 2
    words = mix64(
        np.concatenate([rng.integers(6 + 2 * label, size=20) for label in labels])
    )
    models = ClassModels(Ragged(words, [20] * 60), labels, order)
    for prefix in ([], [1, 2], [7, 6], [3, 99]):
        texts = [prefix, *[[*prefix, word] for word in range(9)]]
        likelihoods = models.log_likelihoods(
            Ragged(mix64(np.array(sum(texts, []))), list(map(len, texts)))
        )
        assert np.exp(likelihoods[1:] - likelihoods[0]).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )


@pytest.mark.parametrize(
    "seen", [[], [("blarg", 1)], [("ta", 0)], [("!", 0), ("?", 1)]]
)
def test_toxicity_flags_nothing_without_training_words_for_both_classes(spark, seen):
    model = fit_toxicity(corpus.create_labelled_df(spark, seen))
    docs = corpus.create_documents_df(spark, [(1, "blarg ta")])
    assert score_toxicity(docs, model).first().predicted == 0
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_rejects_corrupted_text_regardless_of_position(spark):
    network = fit_quality(
        corpus.create_labelled_df(
            spark, [*map(maybe_junk, range(200)), ("", 1), ("x", None)]
        ),
        steps=200,
    )
    corrupted_suffix_row = (corpus.generate_text(1, 500) + maybe_junk(194)[0] * 50, 0)
    held_out = [*map(maybe_junk, range(200, 399)), corrupted_suffix_row]
    scored = score_documents(spark, score_quality, network, held_out)
    assert [scored[n].predicted for n in range(200)] == [label for _, label in held_out]
    assert (scored[1000].score, scored[1001].score, scored[1009].predicted) == (0, 0, 1)
    unbatched_scores = [
        network.probabilities([text.encode()])[0] for text, _ in held_out
    ]
    assert unbatched_scores == pytest.approx(
        [scored[n].score for n in range(200)], abs=1e-11
    )


@pytest.mark.parametrize(
    ("seen", "kept"), [([], [1]), ([("ta", 1)], [1]), ([("###", 0)], [])]
)
def test_quality_is_constant_without_both_classes(spark, seen, kept):
    network = fit_quality(corpus.create_labelled_df(spark, seen))
    docs = corpus.create_documents_df(spark, [(1, "ta"), (2, None)])
    assert [row.doc_id for row in drop_low_quality(docs, network).collect()] == kept
    assert drop_low_quality(docs.limit(0), network).collect() == []


@pytest.mark.parametrize("size", [4, 98, 99, 100, 195, 196, 250])
def test_chunks_cover_every_convolution_window(size):
    text = bytes(range(size))
    width = convnet.FILTER_BYTES
    chunks = [chunk.tobytes() for chunk in convnet.chunk_texts([text]).values]
    assert all(
        any(text[pos : pos + width] in chunk for chunk in chunks)
        for pos in range(size - width + 1)
    )


def test_gradients_match_finite_differences():
    texts = [maybe_junk(n)[0].encode()[:140] for n in range(100, 108)]
    labels = np.arange(8) % 2
    trained = convnet.train(convnet.chunk_texts(texts), labels, steps=2)
    network = convnet.Network(*(weights.astype(float) for weights in trained))
    rng = np.random.default_rng(0)
    gradients = convnet.loss_gradients(
        network, convnet.chunk_texts(texts).values.reshape(8, 2, -1), labels
    )

    def loss(**overrides):
        return -np.log(
            np.abs(1 - labels - network._replace(**overrides).probabilities(texts))
        ).mean()

    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = 1e-8 * rng.normal(size=weights.shape)
        assert loss(**{name: weights + delta}) - loss() == pytest.approx(
            (gradient * delta).sum(), rel=0.01, abs=0
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    train_df = corpus.create_labelled_df(
        spark, [(f"{n % 700:03}" * (1 + 9 * (n % 2)), n % 2) for n in range(1000)]
    )
    (texts, labels), (repartitioned_texts, _) = (
        binary_sample(df, SampleSize(50, 600))
        for df in (train_df, train_df.repartition(3))
    )
    assert np.bincount(labels).tolist() == [50, 20]
    assert len(set(texts)) == 70 and texts.tolist() == repartitioned_texts.tolist()
