"""Interpolated Kneser-Ney language models for two classes, with pooled counts for rare n-grams.

Independently estimated models differ by chance on nearly every word, and that noise masks the few
discriminative words. An n-gram therefore keeps per-class counts only if the evidence for a class
difference outweighs the cost of a parameter (the Bayesian information criterion), or if it has such
an n-gram as a suffix. For all other n-grams, both classes back off to the pooled count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerwatch.llm.arrays import GOLDEN_GAMMA, HashIndex, Ragged, mix64

DISCOUNT = 0.75

# Smaller frequency ratios reflect differences in the classes' mix of languages and topics.
_DISCRIMINATIVE_RATIO = 4


class _OrderModel(NamedTuple):
    """Per-class discounted n-gram probabilities and context backoff weights for one n-gram order."""

    grams: HashIndex
    probabilities: np.ndarray
    contexts: HashIndex
    backoff_weights: np.ndarray


class ClassModels:
    """Language models for labels 0 and 1, fitted to texts given as sequences of word hashes."""

    def __init__(self, texts: Ragged, labels: np.ndarray, order: int) -> None:
        token_labels = texts.spread(labels.astype(np.uint8))
        text_salts = mix64(texts.owners())
        self._orders: list[_OrderModel] = []
        levels = list(_n_grams(texts, order))
        has_discriminative_suffix = np.zeros(len(token_labels), bool)
        for length, (contexts, ngrams) in enumerate(levels, 1):
            keys, first_indices, ngram_indices = np.unique(
                ngrams, return_index=True, return_inverse=True
            )
            bins = 2 * ngram_indices + token_labels
            counts = _class_counts(
                bins[_first_occurrence_indices(ngrams + text_salts)], len(keys)
            )
            is_discriminative = (
                _is_discriminative(counts) | has_discriminative_suffix[first_indices]
            )
            has_discriminative_suffix = is_discriminative[ngram_indices]
            # The highest order uses document frequencies. Lower orders use continuation counts (distinct predecessors).
            if length < order:
                counts = _class_counts(
                    bins[_first_occurrence_indices(levels[length][1] + token_labels)],
                    len(keys),
                )
            self._orders.append(
                _estimate_order_model(
                    keys,
                    contexts[first_indices],
                    _pool_counts(counts, is_discriminative),
                )
            )

    def log_likelihoods(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each text, indexed by text and label."""
        probabilities = 1 / len(self._orders[0].probabilities)
        for model, (contexts, ngrams) in zip(
            self._orders, _n_grams(texts, len(self._orders))
        ):
            backoff = (
                model.backoff_weights.take(model.contexts.find(contexts), axis=0)
                * probabilities
            )
            probabilities = (
                model.probabilities.take(model.grams.find(ngrams), axis=0) + backoff
            )
        return texts.holding(np.log(probabilities, dtype=np.float64)).reduce()


def _n_grams(texts: Ragged, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``order``, yield the hashes of every word's context and of the n-gram ending there."""
    contexts = np.zeros_like(texts.values)
    for length in range(1, order + 1):
        ngrams = mix64(contexts * GOLDEN_GAMMA + texts.values)
        yield contexts, ngrams
        contexts = np.roll(ngrams, 1)
        contexts[texts.offsets[:-1][texts.sizes > 0]] = length


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


def _class_counts(bins: np.ndarray, ngram_count: int) -> np.ndarray:
    return (
        np.bincount(bins, minlength=2 * ngram_count).reshape(-1, 2).astype(np.float32)
    )


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0, dtype=np.float64) + 1
    return (totals / totals.sum()).astype(np.float32)


def _is_discriminative(doc_freqs: np.ndarray) -> np.ndarray:
    """Flag n-grams whose frequency difference between classes is both statistically significant and large."""
    lifts = doc_freqs / (
        doc_freqs.sum(axis=1, keepdims=True) * _class_proportions(doc_freqs)
    )
    g_statistic = 2 * (doc_freqs * np.log(np.maximum(lifts, 1e-9))).sum(axis=1)
    meets_min_ratio = np.maximum(*lifts.T) >= _DISCRIMINATIVE_RATIO * np.minimum(
        *lifts.T
    )
    return meets_min_ratio & (g_statistic >= np.log1p(doc_freqs.sum()))


def _pool_counts(counts: np.ndarray, is_discriminative: np.ndarray) -> np.ndarray:
    """Return per-class counts scaled to the combined size for discriminative n-grams, and pooled counts otherwise."""
    return np.where(
        is_discriminative[:, None],
        counts / _class_proportions(counts),
        counts.sum(axis=1, keepdims=True),
    )


def _estimate_order_model(
    ngrams: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> _OrderModel:
    context_keys, context_indices = np.unique(contexts, return_inverse=True)
    probabilities = np.zeros((len(ngrams) + 1, 2), np.float32)
    backoff_weights = np.ones((len(context_keys) + 1, 2), np.float32)
    for label, label_counts in enumerate(counts.T):
        discounts = np.minimum(label_counts, DISCOUNT)
        totals = np.bincount(context_indices, label_counts)
        probabilities[:-1, label] = (label_counts - discounts) / np.maximum(
            totals, DISCOUNT
        )[context_indices]
        np.divide(
            np.bincount(context_indices, discounts),
            totals,
            backoff_weights[:-1, label],
            where=totals > 0,
        )
    return _OrderModel(
        HashIndex(ngrams), probabilities, HashIndex(context_keys), backoff_weights
    )
