"""Sampling and holdout splits of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tasks import utf8

MAX_LABELS = 1000

# Duplicate texts are sampled together and then deduplicated, so oversample to compensate.
_OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class SampleSize:
    """Per-label sample limits. Sampling stops on reaching ``rows`` texts or ``text_bytes`` bytes."""

    rows: int
    text_bytes: int


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its id."""
    return F.crc32(utf8("doc_id")) % num_folds == fold


def sample_per_label(examples: DataFrame, sample_size: SampleSize) -> DataFrame:
    """Sample distinct, untruncated texts per ``label``, as bytes, with a pseudo-random ``rank``.

    Sampling depends only on the texts, not on ids, row order or partitioning. Rows without a label or
    text are dropped, as is any single text larger than ``sample_size.text_bytes``.
    """
    labelled_df = examples.where(F.col("label").isNotNull())
    label_counts = labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    rates = {
        label: _OVERSAMPLING_FACTOR * sample_size.rows / count
        for label, count in label_counts
    }
    rate = F.create_map(*[F.lit(value) for pair in rates.items() for value in pair])[
        F.col("label")
    ]
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    length = F.octet_length("text")
    # The first predicate does not use the label, so it is pushed down below the join of texts and labels.
    sampled_df = labelled_df.where(
        (sample_key < max(rates.values())) & (sample_key < rate)
        if rates
        else F.lit(False)
    )
    window = Window.partitionBy("label").orderBy(sample_key, "text")
    ranked_df = (
        sampled_df.where(length.between(1, sample_size.text_bytes))
        .select("label", utf8())
        .distinct()
        .withColumns(
            {
                "rank": F.row_number().over(window),
                "before": F.sum(length).over(window) - length,
            }
        )
    )
    return ranked_df.where(
        (F.col("rank") <= sample_size.rows) & (F.col("before") < sample_size.text_bytes)
    ).drop("before")


def binary_sample(
    examples: DataFrame, sample_size: SampleSize
) -> tuple[np.ndarray, np.ndarray]:
    """Run `sample_per_label` on rows labelled 0 or 1 and collect texts and labels in deterministic order."""
    labelled_df = examples.select("text", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    sample = (
        sample_per_label(labelled_df, sample_size)
        .toArrow()
        .sort_by([("label", "ascending"), ("rank", "ascending")])
    )
    return sample["text"].to_numpy(), sample["label"].to_numpy()
