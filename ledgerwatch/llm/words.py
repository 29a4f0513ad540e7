"""Word tokenization, shingling and Jaccard similarity. Only ASCII letters are lowercased."""

from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

# The two sets of word separators. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [
        text or b"" for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


class Words:
    """A batch of tokenized texts. ``starts`` and ``ends`` are word offsets in ``data``; ``counts`` is per text."""

    def __init__(self, texts: Sequence[bytes], separators: bytes) -> None:
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self.data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def hashes(self) -> Ragged:
        """Return the sequence of word hashes for each text."""
        sizes = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, sizes)) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = Ragged.ranges(1, (sizes[long_words] - 1) // 8)
        word_indices = extra_blocks.spread(long_words)
        offsets = 8 * extra_blocks.values
        block_hashes = mix64(
            self._eight_bytes(
                self.starts[word_indices] + offsets, sizes[word_indices] - offsets
            )
        )
        hashes[long_words] += extra_blocks.holding(
            mix64(block_hashes + offsets.view(np.uint64))
        ).reduce()
        return Ragged(mix64(hashes), self.counts)

    def spellings(self) -> pa.Array:
        """Return the words of all texts as a flat Arrow binary array."""
        return Ragged(
            self.data[self.data != _SPACE], self.ends - self.starts
        ).to_binary()

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]


def shingle_sets(texts: Sequence[bytes], width: int) -> Ragged:
    """Hash each text's distinct ``width``-word shingles. A shorter text has one, or none if it has no words."""
    words = Words(texts, WHITE_SPACE).hashes()
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = Ragged(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.sizes + padding,
    )
    num_windows = max(len(padded.values) - width + 1, 0)
    rolling_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded.values[offset : offset + num_windows]
    starts = Ragged.ranges(padded.offsets[:-1], np.maximum(padded.sizes - width + 1, 0))
    return starts.holding(mix64(rolling_hashes[starts.values])).distinct()


def split_words(text: Column | str, separators: bytes) -> Column:
    """Split ``text`` into a Spark array of words, using the same rules as `Words`."""
    word_pattern = "[^" + "".join(f"\\x{code:02X}" for code in separators) + "]+"
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(word_pattern), 0
    )


def exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so boundary cases use exact integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def are_similar(left: Column | str, right: Column | str, threshold: Fraction) -> Column:
    """Return whether two arrays of distinct values have a Jaccard similarity of at least ``threshold``."""
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    total_size = F.size(left).cast("long") + F.size(right)
    return meets_jaccard_threshold(overlap, total_size, threshold)


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Return whether two sets meet ``threshold``, given their intersection size and the sum of their sizes.

    ``overlap`` and ``total_size`` may be numbers, NumPy arrays or Spark columns.
    """
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
