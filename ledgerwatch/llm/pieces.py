"""SentencePiece encoding and decoding between texts and token ids."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerwatch.llm.arrays import Ragged, is_run_start
from ledgerwatch.llm.piece_model import WORD_MARKER, PieceModel, read_piece_model
from ledgerwatch.llm.tasks import MEGABYTE, apply_arrow_udf, with_struct_fields
from ledgerwatch.llm.viterbi import Segmenter
from ledgerwatch.llm.words import as_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Larger batches contain more repeated words and prefixes, so more of the encoding work is reused.
_SLICE_BYTES = 4 * MEGABYTE


class Tokenizer:
    """Batch encoder and decoder whose output matches the SentencePiece library."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def encode(self, texts: Sequence[bytes]) -> Ragged:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        words, word_offsets = self._words(self._marked(texts))
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = (
            words.dictionary.take(order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        ids_by_word = (
            self._ids(sorted_words)
            .to_arrow()
            .take(np.argsort(order))
            .take(words.indices)
        )
        tokens = Ragged(
            ids_by_word.values.to_numpy(),
            np.diff(ids_by_word.offsets.to_numpy()[word_offsets]),
        )
        if self.model.byte_ids:
            return tokens
        starts_run = is_run_start(tokens.values) | is_run_start(tokens.owners())
        return tokens.where(starts_run | (tokens.values != self.model.unknown_id))

    def decode(self, tokens: Ragged) -> list[bytes]:
        """Decode each row of token ids to bytes. Out-of-vocabulary ids decode to the unknown piece."""
        in_vocab = (tokens.values >= 0) & (tokens.values < len(self.model.surfaces))
        ids = np.where(in_vocab, tokens.values, self.model.unknown_id)
        surfaces = tokens.holding(self.model.surfaces.take(ids)).to_arrow()
        texts = as_bytes(pc.binary_join(surfaces, b""))
        return (
            [text.removeprefix(b" ") for text in texts]
            if self.model.marks_start
            else texts
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.model.scores, self.model.merges_pairs)

    @cached_property
    def _separates(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: character boundaries that no piece spans."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.model.scores for pair in pairwise(piece.encode())
        }:
            table[pair] = False
        return table.ravel()

    def _marked(self, texts: Sequence[bytes]) -> list[bytes]:
        """Apply the model's normalisation and dummy prefix, and replace word markers with spaces."""
        if self.model.normaliser:
            normalise = SentencePieceProcessor(
                model_proto=self.model.normaliser
            ).normalize
            texts = [normalise(text.decode()).encode() for text in texts]
        elif self.model.marks_start:
            texts = [text and b" " + text for text in texts]
        return [text.replace(WORD_MARKER.encode(), b" ") for text in texts]

    def _words(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at guaranteed token boundaries. Return the words and the offset of each text's first word."""
        text_bytes = Ragged(
            np.frombuffer(b"".join(texts), np.uint8), [len(text) for text in texts]
        )
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._separates[
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        ]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            Ragged(text_bytes.values, np.diff(boundaries))
            .to_binary()
            .dictionary_encode()
        )
        return words, np.searchsorted(boundaries, text_bytes.offsets)

    def _ids(self, sorted_words: Sequence[str]) -> Ragged:
        pieces, piece_counts = [], []
        for word_pieces in self._segmenter.split_sorted(sorted_words):
            pieces += word_pieces
            piece_counts.append(len(word_pieces))
        encoded_pieces = pa.array(pieces, pa.string()).dictionary_encode()
        ids_by_piece = pa.array(
            map(self.model.ids_of, encoded_pieces.dictionary.to_pylist()),
            pa.list_(pa.int32()),
        )
        ids = Ragged.from_arrow(ids_by_piece.take(encoded_pieces.indices))
        return Ragged(ids.values, Ragged(ids.sizes, piece_counts).reduce())


def default_model_path() -> Path:
    """Return the default model's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a model's path, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


def load_tokenizer(path: str | os.PathLike | None = None) -> Tokenizer:
    """The unigram or byte-pair model at ``path``, or else at the `default_model_path`.

    The file is read where the application starts, and the vocabulary travels with the tasks.
    """
    return Tokenizer(read_piece_model(Path(path or default_model_path())))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each text without truncation, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. No special tokens are added, and no shuffle
    is needed. Null or empty text has no tokens. Like SentencePiece, the encoder treats the word marker
    U+2581 as a space, so text containing it does not round-trip.
    """
    tokenizer = Tokenizer(tokenizer.model)

    def encode_batch(batch: pa.Array):
        texts = as_bytes(batch)
        tokens = tokenizer.encode(texts)
        return (
            tokens.to_arrow(),
            tokens.sizes,
            [a == b for a, b in zip(tokenizer.decode(tokens), texts)],
        )

    valid_utf8 = F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, apply_arrow_udf(valid_utf8, encode_batch, schema, _SLICE_BYTES)
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null array decodes to an empty string, and special tokens are skipped. Null and out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer = Tokenizer(tokenizer.model)

    def decode_batch(batch: pa.Array):
        tokens = Ragged.from_arrow(batch).holding(
            pc.list_flatten(batch).fill_null(-1).to_numpy()
        )
        return [[text.decode(errors="replace") for text in tokenizer.decode(tokens)]]

    return with_struct_fields(
        df, apply_arrow_udf(F.col("token_ids"), decode_batch, "text string")
    )
