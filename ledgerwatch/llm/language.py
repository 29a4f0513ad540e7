"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) on byte n-gram features.
Each SVM is trained on only two classes, so it learns the features that separate closely related languages.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.arrays import sigmoid
from ledgerwatch.llm.svm import fit_svm, predict_one_vs_one
from ledgerwatch.llm.tasks import MEGABYTE, apply_arrow_udf, utf8, with_struct_fields
from ledgerwatch.llm.training import SampleSize, sample_per_label
from ledgerwatch.llm.words import as_bytes

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleSize(rows=500, text_bytes=4 * MEGABYTE)

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_GRAM_BYTES = (1, 2, 3, 4)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
# Each training example is augmented with an excerpt of this size to represent short texts.
_EXCERPT_BYTES = 64
# Calibrated so that a text exactly on an SVM's margin gets a confidence of 0.95 from that SVM.
_CONFIDENCE_SLOPE = 3.0


class LanguageModel(NamedTuple):
    """Languages grouped by family, with the between-family and within-family SVM weights."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    def identify(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text. Empty texts are undetermined."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        features = _extract_features(texts).astype(np.float64)
        has_text = np.array([bool(text) for text in texts])
        family_ids, family_margins = predict_one_vs_one(
            features, self.between, len(self.families)
        )
        for family_id in np.unique(family_ids[has_text]):
            mask = has_text & (family_ids == family_id)
            members = np.array(self.families[family_id], object)
            predictions, margins = predict_one_vs_one(
                features[mask], self.within[family_id], len(members)
            )
            languages[mask] = members[predictions]
            scores[mask] = sigmoid(
                _CONFIDENCE_SLOPE * np.stack([family_margins[mask], margins])
            ).prod(axis=0)
        return languages, scores.round(12)


def fit_languages(
    examples: DataFrame,
    sample: SampleSize = DEFAULT_SAMPLE,
    family_of: Mapping[str, str] | None = None,
) -> LanguageModel:
    """Fit a classifier on a bounded ``sample`` of ``examples``, which have a ``text`` and a language ``label``.

    ``family_of`` maps languages to families; an unmapped language forms its own family. By default,
    families are inferred by clustering the languages' n-gram profiles. Each SVM is fitted in its own
    task. Examples with no label or no letters are ignored.
    """
    labelled = examples.select("text", F.col("label").cast("string"))
    sampled = checkpointed(sample_per_label(labelled, sample).where(_has_letter()))
    profiles = dict(
        sampled.groupBy("label")
        .applyInArrow(_build_language_profile, "label string, mean array<float>")
        .collect()
    )
    families = (
        _cluster_languages(profiles)
        if family_of is None
        else _group_by_family(sorted(profiles), family_of)
    )
    class_sets = [
        families,
        *([[language] for language in family] for family in families),
    ]
    weights = _fit_pairwise_svms(
        sampled,
        [pair for classes in class_sets for pair in combinations(classes, 2)],
        sample.rows,
    )
    between, *within, _ = np.split(
        weights, np.cumsum([math.comb(len(classes), 2) for classes in class_sets])
    )
    return LanguageModel(families, between, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full text, and ``score``, the confidence from 0 to 1.

    Each row is classified from its text alone, without a shuffle. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model had no training examples.
    """
    texts = F.when(_has_letter(), utf8())
    result = apply_arrow_udf(
        texts,
        lambda batch: model.identify(as_bytes(batch)),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, result)


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed n-grams, plus an intercept term."""
    padded = [b" %b " % text.decode(errors="ignore").lower().encode() for text in texts]
    data = b"  ".join([*padded, b" "]).translate(_LETTERS_ONLY)
    sliding_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    end_offsets = np.cumsum([len(text) + 2 for text in padded])
    counts = np.zeros((len(texts), _FEATURES + 1), np.float32)
    for start in range(0, len(sliding_windows), MEGABYTE // 16):
        windows = sliding_windows[start : start + MEGABYTE // 16].copy()
        sizes = np.diff(np.clip(end_offsets - start, 0, len(windows)), prepend=0)
        rows = np.flatnonzero(sizes)
        # Skip n-grams starting with two spaces: they are uninformative, and only they can cross into the next text.
        is_valid = (windows & 0xFFFF) != 0x2020
        row_offsets = np.repeat(np.arange(len(rows)) * _FEATURES, sizes[rows])[is_valid]
        for length in _GRAM_BYTES:
            hashes = (
                windows[is_valid] & np.uint32(256**length - 1)
            ) * _NGRAM_HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
            chunk_counts = np.bincount(
                row_offsets + hashes, minlength=len(rows) * _FEATURES
            )
            counts[rows[0] : rows[-1] + 1, :-1] += chunk_counts.reshape(-1, _FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts[:, -1] = 0.01
    return np.sqrt(counts, out=counts)


def _build_language_profile(examples: pa.Table) -> pa.Table:
    mean = _extract_features(as_bytes(examples["text"])).mean(axis=0)
    return pa.table(
        {"label": examples["label"][:1], "mean": [mean / np.linalg.norm(mean)]}
    )


def _cluster_languages(profiles: Mapping[str, Sequence[float]]) -> list[list[str]]:
    """Group n languages into ceil(sqrt(n)) families by average-linkage agglomerative clustering."""
    clusters = [[language] for language in sorted(profiles)]
    means = np.array([profiles[language] for language in sorted(profiles)])
    while len(clusters) > math.ceil(math.sqrt(len(profiles))):
        similarity = np.triu(means @ means.T + 1, k=1)
        first, second = np.unravel_index(similarity.argmax(), similarity.shape)
        means[first] = np.average(
            means[[first, second]], 0, [len(clusters[first]), len(clusters[second])]
        )
        clusters[first] = sorted(clusters[first] + clusters.pop(second))
        means = np.delete(means, second, axis=0)
    return clusters


def _group_by_family(
    languages: Sequence[str], family_of: Mapping[str, str]
) -> list[list[str]]:
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of.get(language, language), []).append(language)
    return list(families.values())


def _fit_pairwise_svms(
    sampled: DataFrame,
    pairs: Sequence[tuple[list[str], list[str]]],
    rows_per_group: int,
) -> np.ndarray:
    """Fit one SVM per pair of language groups, using about ``rows_per_group`` examples from each group."""
    weights = np.zeros((len(pairs), _FEATURES + 1))
    assignments = [
        {
            "label": language,
            "duel": pair_id,
            "sign": sign,
            "quota": math.ceil(rows_per_group / len(group)),
        }
        for pair_id, pair in enumerate(pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    if assignments:
        assigned = sampled.join(
            F.broadcast(
                sampled.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "label",
        )
        by_pair = assigned.where(F.col("rank") <= F.col("quota")).groupBy("duel")
        fitted = by_pair.applyInArrow(
            _fit_pair_svm, "duel long, weights array<float>"
        ).toArrow()
        weights[fitted["duel"].to_numpy()] = np.stack(fitted["weights"].to_numpy())
    return weights


def _fit_pair_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
    texts = as_bytes(examples["text"])
    excerpts = [
        text[max(len(text) - _EXCERPT_BYTES, 0) // 2 :][:_EXCERPT_BYTES]
        for text in texts
    ]
    weights = fit_svm(
        _extract_features(texts + excerpts), np.tile(examples["sign"].to_numpy(), 2)
    )
    return pa.table({"duel": examples["duel"][:1], "weights": [weights]})
