"""Document quality classification with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerwatch.llm import convnet
from ledgerwatch.llm.tasks import MEGABYTE, apply_arrow_udf, utf8, with_struct_fields
from ledgerwatch.llm.training import SampleSize, binary_sample
from ledgerwatch.llm.words import as_bytes

DEFAULT_SAMPLE = SampleSize(rows=2000, text_bytes=8 * MEGABYTE)
DEFAULT_THRESHOLD = 0.7


def fit_quality(
    examples: DataFrame, sample_size: SampleSize = DEFAULT_SAMPLE, steps: int = 800
) -> convnet.Network:
    """Train on a bounded sample of ``examples``: ``text`` and ``label`` (1 for high quality, 0 for low).

    With no negative examples the network accepts every text; with only negative ones it rejects them all.
    """
    texts, labels = binary_sample(examples, sample_size)
    if labels.all() or not labels.any():
        return convnet.constant_network(int(labels.all()))
    return convnet.train(convnet.chunk_texts(texts), labels, steps)


def score_quality(
    docs: DataFrame, network: convnet.Network, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, without a shuffle. Null or empty text scores 0.
    """
    return with_struct_fields(docs, _predict_quality(network, threshold))


def drop_low_quality(
    docs: DataFrame, network: convnet.Network, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return docs.where(_predict_quality(network, threshold)["predicted"] == 1)


def _predict_quality(network: convnet.Network, threshold: float) -> Column:
    def predict_batch(texts: pa.Array):
        scores = network.probabilities(as_bytes(texts)).round(12)
        return scores, (scores >= threshold).astype("int32")

    return apply_arrow_udf(utf8(), predict_batch, "score double, predicted int")
