"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share a vocabulary, order and smoothing, and background
counts are scaled to the size of the target. Neither model is sampled, so both are too large to
broadcast. Instead, the corpus is split into blocks. Each block shuffles its pre-aggregated n-gram
counts to hash shards and receives the global totals, so even a very frequent n-gram costs only one
entry per block. The vocabulary also grows with the target, so it is sharded rather than collected:
each block first looks up the ids of its distinct words in the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.arrays import Ragged, mix64, hash_to_bucket
from ledgerwatch.llm.tasks import (
    MEGABYTE,
    PACKED_SHARD_SCHEMA,
    pack_entries,
    pack_by_shard,
    shard_count,
    text_slices,
    unpack_entries,
    utf8,
)
from ledgerwatch.llm.words import NOT_ALPHANUMERIC, Words, as_bytes

SCORES = "doc_id long, n_words long, target_entropy double, background_entropy double, score double"
BLOCK_BYTES = 4 * MEGABYTE

_MAX_ORDER = 3
_MIN_USES = 2
# An n-gram is encoded as an integer whose digits are its token ids. Ids start at 1, so keys of different
# lengths never collide. If a key could overflow 64 bits, a 64-bit hash is used instead, as it is for words.
_END_OF_TEXT, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BLOCKS = (
    "doc_ids array<long>, is_target array<boolean>, sizes array<long>, "
    "words binary, n_words long, tokens binary, n_tokens long"
)
_ADDRESSED = f"{PACKED_SHARD_SCHEMA}, asker long"
_WORD = np.dtype([("hash", "<u8"), ("target_uses", "<u4")])
_PLACE = np.dtype("<i4")
_ID = np.dtype("<u8")
_REQUEST = np.dtype([("gram", "<u8"), ("counts", "<u4", 2)])
_TOTALS = np.dtype([("counts", "<i8", 2)])


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    smoothing: float = 1000.0,
) -> DataFrame:
    """Score each document under a model of the ``is_target`` documents against a model of the whole corpus.

    Each output row has ``doc_id``, ``n_words``, ``target_entropy`` and ``background_entropy`` in bits per
    token, and their difference as ``score``. Lower scores are closer to the target. Scoring is
    leave-one-out: a row's own counts are excluded, so target documents get no advantage.

    The vocabulary has no size limit and holds every word that occurs at least twice in the target. Other
    words map to one unknown token. Each context gets ``smoothing`` pseudo-counts from the next lower order.

    Every text ends with an end-of-text token, the only token of a null or empty text. Duplicate rows are
    counted separately, and a null ``is_target`` is treated as false. With no target documents, all scores are 0.
    """
    if not 1 <= order <= _MAX_ORDER or smoothing <= 0:
        raise ValueError("need an order of 1 to 3 and positive smoothing")
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    blocks = docs.select(F.col("doc_id").cast("long"), target_flag, utf8()).mapInArrow(
        _tokenise_batches, _BLOCKS
    )
    blocks = checkpointed(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_tokens, n_words = blocks.agg(
        F.zeroifnull(F.sum("n_tokens")), F.zeroifnull(F.sum("n_words"))
    ).first()
    vocab_ids, vocab_size, id_limit = _vocabulary(
        blocks, shard_count(docs.sparkSession, n_words)
    )
    n_shards = shard_count(docs.sparkSession, n_tokens * max(order - 1, 1))

    def request_counts(row: pa.Table, word_ids: pa.Table) -> pa.Table:
        requests = _NgramBlock(row, word_ids, order, id_limit).requests()
        return pa.table(
            _build_count_requests(
                requests,
                hash_to_bucket(mix64(requests["gram"]), n_shards),
                row["block"][0],
            )
        )

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        word_ids = responses.filter(responses["has_ids"])
        counts = responses.filter(pc.invert(responses["has_ids"]))
        block = _NgramBlock(row, word_ids, order, id_limit)
        totals = np.empty((len(block.grams), 2))
        request_order = np.argsort(
            hash_to_bucket(mix64(block.grams), n_shards), kind="stable"
        )
        totals[request_order] = unpack_entries(counts.sort_by("shard"), _TOTALS).values[
            "counts"
        ]
        return block.scores(totals, vocab_size, smoothing)

    # Both cogroups use the same grouping, so the blocks are shuffled only once.
    by_block = blocks.drop("words").groupBy("block")
    requests = by_block.cogroup(vocab_ids.groupBy("asker")).applyInArrow(
        request_counts, _ADDRESSED
    )
    counts = requests.groupBy("shard").applyInArrow(_resolve_ngram_counts, _ADDRESSED)
    responses = vocab_ids.withColumn("has_ids", F.lit(True)).unionByName(
        counts.withColumn("has_ids", F.lit(False))
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        score_block, SCORES
    )


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Tokens are 1-based indices into its sorted ``words``, with 0 for end of text."""
    for batch in text_slices(batches, BLOCK_BYTES):
        texts = Words(as_bytes(batch["text"]), NOT_ALPHANUMERIC).hashes()
        hashes, word_indices = np.unique(texts.values, return_inverse=True)
        in_target = texts.spread(batch["is_target"].to_numpy(zero_copy_only=False))
        words = np.empty(len(hashes), _WORD)
        words["hash"], words["target_uses"] = hashes, np.bincount(
            word_indices[in_target], minlength=len(hashes)
        )
        tokens = np.insert(word_indices + 1, texts.offsets[1:], 0).astype(_PLACE)
        columns = {
            "doc_ids": batch["doc_id"],
            "is_target": batch["is_target"],
            "sizes": texts.sizes + 1,
        }
        columns = {
            name: Ragged(values, [len(batch)]).to_arrow()
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                **columns,
                **_compress_entries("words", words),
                **_compress_entries("tokens", tokens),
            }
        )


def _compress_entries(name: str, entries: np.ndarray) -> dict[str, list]:
    """Return a block's data and count columns. Bytes are transposed, as in packed shards, to compress better."""
    transposed = (
        entries.view(np.uint8).reshape(len(entries), entries.itemsize).T.tobytes()
    )
    return {
        name: [pa.compress(transposed, "zstd", asbytes=True)],
        f"n_{name}": [len(entries)],
    }


def _decompress_entries(
    row: pa.Table | pa.RecordBatch, name: str, dtype: np.dtype
) -> np.ndarray:
    count = row[f"n_{name}"][0].as_py()
    transposed = pa.decompress(row[name][0].as_buffer(), count * dtype.itemsize, "zstd")
    return (
        np.frombuffer(transposed, np.uint8)
        .reshape(dtype.itemsize, count)
        .T.ravel()
        .view(dtype)
    )


def _vocabulary(blocks: DataFrame, n_shards: int) -> tuple[DataFrame, int, int]:
    """Return each block's packed word ids, the vocabulary size, and an exclusive upper bound on the ids."""

    def request_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            words = _decompress_entries(row, "words", _WORD)
            yield _build_count_requests(
                words, hash_to_bucket(words["hash"], n_shards), row["block"][0]
            )

    def assign_word_ids(shard: pa.Table) -> pa.Table:
        requests = unpack_entries(shard, _WORD)
        _, word_indices = np.unique(requests.values["hash"], return_inverse=True)
        in_vocab = (
            np.bincount(word_indices, requests.values["target_uses"]) >= _MIN_USES
        )
        # Interleave ids across shards so that no shard needs the vocabulary sizes of the others.
        ids = np.where(
            in_vocab,
            _FIRST_WORD
            + (np.cumsum(in_vocab) - 1) * n_shards
            + shard["shard"][0].as_py(),
            _UNKNOWN,
        )
        responses = _build_count_responses(
            shard, requests.holding(ids[word_indices].astype(_ID))
        )
        return responses.append_column(
            "n_known", pa.repeat(int(in_vocab.sum()), len(responses))
        )

    requests = blocks.select("block", "words", "n_words").mapInArrow(
        request_word_ids, _ADDRESSED
    )
    responses = checkpointed(
        requests.groupBy("shard").applyInArrow(
            assign_word_ids, f"{_ADDRESSED}, n_known long"
        )
    )
    shard_sizes = responses.select("shard", "n_known").distinct()
    n_known, max_shard_size = shard_sizes.agg(
        F.zeroifnull(F.sum("n_known")), F.zeroifnull(F.max("n_known"))
    ).first()
    return (
        responses.drop("n_known"),
        n_known + 2,
        _FIRST_WORD + max_shard_size * n_shards,
    )


def _build_count_requests(
    entries: np.ndarray, shard_ids: np.ndarray, asker: pa.Scalar
) -> pa.RecordBatch:
    packed = pack_by_shard(entries, shard_ids)
    return packed.append_column("asker", pa.repeat(asker, len(packed)))


def _build_count_responses(shard: pa.Table, entries: Ragged) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"],
            "parcel": pack_entries(entries),
            "asker": shard["asker"],
        }
    )


def _resolve_ngram_counts(shard: pa.Table) -> pa.Table:
    """Replace each packed request entry with the corpus-wide counts of its n-gram."""
    requests = unpack_entries(shard, _REQUEST)
    _, ngram_indices = np.unique(requests.values["gram"], return_inverse=True)
    totals = np.empty(len(ngram_indices), _TOTALS)
    for model_index, counts in enumerate(requests.values["counts"].T):
        totals["counts"][:, model_index] = np.bincount(ngram_indices, counts)[
            ngram_indices
        ]
    return _build_count_responses(shard, requests.holding(totals))


class _NgramBlock:
    """Index of a block's distinct n-grams, from length 0 (the empty n-gram, counted at every token) to ``order``."""

    def __init__(
        self, row: pa.Table, word_ids: pa.Table, order: int, id_limit: int
    ) -> None:
        doc_ids, is_target, sizes = (
            row[name][0].values for name in ("doc_ids", "is_target", "sizes")
        )
        # Sorted word hashes map to ascending shards, so sorting by shard restores the block's word order.
        ids = np.insert(
            unpack_entries(word_ids.sort_by("shard"), _ID).values, 0, _END_OF_TEXT
        )
        self._doc_ids = doc_ids
        self._texts = Ragged(
            ids[_decompress_entries(row, "tokens", _PLACE)], sizes.to_numpy()
        )
        self._in_target = self._texts.spread(is_target.to_numpy(zero_copy_only=False))
        # The predecessor of a text's first token wraps around to its end-of-text token.
        self._before = np.arange(len(self._in_target)) - 1
        self._before[self._texts.offsets[:-1]] = self._texts.offsets[1:] - 1

        ngrams = np.zeros_like(self._texts.values)
        self.grams = np.zeros(1, np.uint64)
        self._ending = [np.zeros_like(self._before)]
        for length in range(1, order + 1):
            contexts = ngrams[self._before]
            fits_uint64 = id_limit**length <= 2**64
            ngrams = (
                contexts * np.uint64(id_limit) if fits_uint64 else mix64(contexts)
            ) + self._texts.values
            unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
            self._ending.append(ngram_indices + len(self.grams))
            self.grams = np.concatenate([self.grams, unique_ngrams])

    def requests(self) -> np.ndarray:
        """Return each n-gram with its target and background counts in this block."""
        entries = np.zeros(len(self.grams), _REQUEST)
        entries["gram"] = self.grams
        for model_index, token_selector in enumerate((self._in_target, slice(None))):
            occurrences = np.concatenate(
                [ngram_indices[token_selector] for ngram_indices in self._ending]
            )
            entries["counts"][:, model_index] = np.bincount(
                occurrences, minlength=len(entries)
            )
        return entries

    def scores(self, totals: np.ndarray, vocab_size: int, smoothing: float) -> pa.Table:
        """Compute the block's `SCORES` rows from each n-gram's global target and background counts."""
        counts = self._in_other_texts(totals, 0)
        scale = counts[0] / np.maximum(counts, 1)
        probabilities = np.full(counts.shape, 1 / vocab_size)
        for length in range(1, len(self._ending)):
            context_counts = counts.take(self._before, axis=1)
            counts = self._in_other_texts(totals, length)
            if length == 3:
                scale[:, self._texts.offsets[:-1]] = (
                    0  # The first token has no two-token context.
                )
            prior = vocab_size if length == 1 else smoothing
            probabilities = (scale * counts + prior * probabilities) / (
                scale * context_counts + prior
            )
        sizes = self._texts.sizes
        target, background = (
            -self._texts.holding(log_probs).reduce() / sizes
            for log_probs in np.log2(probabilities)
        )
        column_names = [field.split()[0] for field in SCORES.split(",")]
        return pa.table(
            [self._doc_ids, sizes - 1, target, background, target - background],
            column_names,
        )

    def _in_other_texts(self, totals: np.ndarray, length: int) -> np.ndarray:
        """Return per-model counts of the n-gram ending at each token, excluding the token's own document."""
        ngram_indices = self._ending[length]
        doc_counts = self._texts.spread(self._texts.sizes)
        if length:
            _, doc_ngram_indices = np.unique(
                self._texts.owners() << 32 | ngram_indices, return_inverse=True
            )
            doc_counts = np.bincount(doc_ngram_indices)[doc_ngram_indices]
        return np.stack(
            [
                totals[ngram_indices, 0] - doc_counts * self._in_target,
                totals[ngram_indices, 1] - doc_counts,
            ]
        )
