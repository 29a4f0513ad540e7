"""Toxicity scoring based on the per-word log-likelihood ratio of toxic and non-toxic language models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.arrays import Ragged, sigmoid
from ledgerwatch.llm.kneser_ney import ClassModels
from ledgerwatch.llm.tasks import MEGABYTE, apply_arrow_udf, utf8, with_struct_fields
from ledgerwatch.llm.training import SampleSize, binary_sample
from ledgerwatch.llm.words import NOT_ALPHANUMERIC, Words, as_bytes

DEFAULT_SAMPLE = SampleSize(rows=2000, text_bytes=4 * MEGABYTE)
DEFAULT_THRESHOLD = 0.7

_FOLDS = 3
# Pseudo-count of non-toxic words added to every text to smooth the scores of very short texts.
_PADDING_WORDS = 20
# Ratios beyond this many nats per word are log-scaled, so that outliers cannot flatten the fitted curve.
_LINEAR_RANGE = 0.05


class ToxicityModel(NamedTuple):
    """Kneser-Ney models for both classes, and a calibration from log-likelihood ratio to probability.

    ``usual`` is the baseline: the median per-word log-likelihood ratio of non-toxic texts.
    """

    classes: ClassModels
    usual: float
    slope: float
    intercept: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        words = Words(texts, NOT_ALPHANUMERIC).hashes()
        raw_scores = _normalise_ratios(
            _log_likelihood_ratios(self.classes, words), words.sizes, self.usual
        )
        return np.where(
            words.sizes > 0, sigmoid(self.slope * raw_scores + self.intercept), 0.0
        )


def fit_toxicity(
    examples: DataFrame, sample_size: SampleSize = DEFAULT_SAMPLE, order: int = 2
) -> ToxicityModel:
    """Train on a bounded sample of ``examples``: ``text`` and ``label`` (1 for toxic, 0 for non-toxic).

    ``sample_size`` also bounds the model size. Scores are calibrated on out-of-fold predictions with
    balanced class weights. If either class has no examples, every text scores 0.
    """
    texts, labels = binary_sample(examples, sample_size)
    words = Words(texts, NOT_ALPHANUMERIC).hashes()
    if labels.all() or not labels.any():
        return ToxicityModel(ClassModels(words, labels, order), 0.0, 0.0, -np.inf)
    log_ratios = np.zeros(len(labels))
    folds = np.arange(len(labels)) % _FOLDS
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        val_idx = np.flatnonzero(folds == fold)
        log_ratios[val_idx] = _log_likelihood_ratios(
            ClassModels(words.take(train_idx), labels[train_idx], order),
            words.take(val_idx),
        )
    baseline = float(np.median((log_ratios / np.maximum(words.sizes, 1))[labels == 0]))
    coefficients = _fit_logistic_curve(
        _normalise_ratios(log_ratios, words.sizes, baseline), labels
    )
    return ToxicityModel(ClassModels(words, labels, order), baseline, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, without a shuffle. Text that is null or has no
    words scores 0.
    """

    def predict_batch(texts: pa.Array):
        scores = model.probabilities(as_bytes(texts))
        return scores, (scores >= threshold).astype("int32")

    return with_struct_fields(
        docs, apply_arrow_udf(utf8(), predict_batch, "score double, predicted int")
    )


def _log_likelihood_ratios(class_models: ClassModels, words: Ragged) -> np.ndarray:
    non_toxic, toxic = class_models.log_likelihoods(words).T
    return toxic - non_toxic


def _normalise_ratios(
    log_ratios: np.ndarray, lengths: np.ndarray, baseline: float
) -> np.ndarray:
    return np.arcsinh(
        (log_ratios - baseline * lengths) / (lengths + _PADDING_WORDS) / _LINEAR_RANGE
    )


def _fit_logistic_curve(
    raw_scores: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> list[float]:
    """Fit a logistic regression with balanced class weights and return its slope and intercept."""
    features = np.column_stack([raw_scores, np.ones(len(labels))])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + l2_penalty * coefficients
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
