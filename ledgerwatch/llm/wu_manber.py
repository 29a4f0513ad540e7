"""Wu-Manber multi-pattern search (Wu and Manber, 1994), with words as the alphabet."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgerwatch.llm.arrays import Ragged, mix64, hash_to_bucket, slice_by_budget
from ledgerwatch.llm.words import NOT_ALPHANUMERIC, Words

_BLOCK_WORDS = 2
_MAX_SHIFT_CELLS = 1 << 24
# The scan is vectorised across cursors, each covering a segment of this many words.
_SEGMENT_WORDS = 128
_COMPARISON_BATCH_SIZE = 1 << 18


class WindowSearch:
    """Searches texts for the items' ``width``-word windows. A shorter item counts as a single window."""

    def __init__(self, item_texts: Sequence[bytes], width: int) -> None:
        words = Words(item_texts, NOT_ALPHANUMERIC)
        self._vocabulary = pc.unique(words.spellings())
        items = self._word_ids(words)
        lengths = np.minimum(items.sizes, width)
        # Build separate tables per pattern length, since the shortest pattern bounds the maximum shift.
        self._patterns = [
            _Patterns(items, np.flatnonzero(lengths == length), length)
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def search(self, texts: Sequence[bytes]) -> tuple[np.ndarray, Ragged, Ragged]:
        """Return the word count, matched word positions and matched item indices for each text."""
        word_ids = self._word_ids(Words(texts, NOT_ALPHANUMERIC))
        is_match = np.zeros(len(word_ids.values), bool)
        matches = [np.zeros(0, np.int64)]
        for patterns in self._patterns:
            starts, window_ids = patterns.occurrences(word_ids.values)
            text_ids = np.searchsorted(word_ids.offsets, starts, side="right") - 1
            in_bounds = starts + patterns.length <= word_ids.offsets[text_ids + 1]
            for offset in range(patterns.length):
                is_match[starts[in_bounds] + offset] = True
            pairs = np.unique(text_ids[in_bounds] << 32 | window_ids[in_bounds])
            for batch in slice_by_budget(
                patterns.items.sizes[pairs & 0xFFFFFFFF], _COMPARISON_BATCH_SIZE
            ):
                items = patterns.items.take(pairs[batch] & 0xFFFFFFFF)
                matches.append(
                    np.unique(items.spread(pairs[batch] >> 32) << 32 | items.values)
                )
        match_positions = Ragged.ranges(0, word_ids.sizes).where(is_match)
        return (
            word_ids.sizes,
            match_positions,
            _group_packed_pairs(np.concatenate(matches), len(texts)),
        )

    def _word_ids(self, words: Words) -> Ragged:
        """Encode words as vocabulary IDs. Out-of-vocabulary words share one extra ID."""
        ids = pc.index_in(words.spellings(), value_set=self._vocabulary)
        return Ragged(
            ids.fill_null(pa.scalar(len(self._vocabulary), ids.type)).to_numpy(),
            words.counts,
        )


class _Patterns:
    """The distinct windows of one ``length``, with their shift table and suffix hash buckets."""

    def __init__(self, items: Ragged, item_ids: np.ndarray, length: int) -> None:
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        starts = Ragged.ranges(
            items.offsets[item_ids], items.sizes[item_ids] - length + 1
        )
        windows = sliding_window_view(items.values, length)[starts.values]
        self._windows, window_ids = np.unique(windows, axis=0, return_inverse=True)
        self.items = _group_packed_pairs(
            window_ids.ravel() << 32 | starts.spread(item_ids), len(self._windows)
        )

        # A block's shift is its minimum distance from the end of any window containing it.
        word_ids = self._windows.ravel()
        ends = np.arange(length - 1, self._windows.size, length)
        max_shift = length - self._block + 1
        self._shifts = np.full(
            min(8 * len(word_ids), _MAX_SHIFT_CELLS),
            max_shift,
            np.min_scalar_type(max_shift),
        )
        for distance in reversed(range(max_shift)):
            self._shifts[self._cells(word_ids, ends - distance)] = distance
        keys = self._bucket_keys(word_ids, ends)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window ID of each match in ``word_ids``."""
        ends = self._stops(word_ids)
        keys = self._bucket_keys(word_ids, ends)
        bucket_starts = np.searchsorted(self._buckets, keys)
        bucket_sizes = (
            np.searchsorted(self._buckets, keys, side="right") - bucket_starts
        )
        matches = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_budget(bucket_sizes, _COMPARISON_BATCH_SIZE):
            candidates = Ragged.ranges(bucket_starts[batch], bucket_sizes[batch])
            starts = candidates.spread(ends[batch]) - self.length + 1
            window_ids = self._by_bucket[candidates.values]
            is_match = (
                sliding_window_view(word_ids, self.length)[starts]
                == self._windows[window_ids]
            ).all(axis=1)
            matches.append(np.stack([starts[is_match], window_ids[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def _stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return candidate window end positions, using the shift table to skip most other positions."""
        cursors = np.arange(self.length - 1, len(word_ids), _SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + _SEGMENT_WORDS, len(word_ids))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._cells(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, segment_ends = (
                cursors[cursors < segment_ends],
                segment_ends[cursors < segment_ends],
            )
        return np.concatenate(candidates)

    def _cells(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each of ``ends`` to a shift table index."""
        blocks = (
            word_ids[ends - self._block + 1].astype(np.int64) << 32 | word_ids[ends]
        )
        return hash_to_bucket(mix64(blocks), len(self._shifts))

    def _bucket_keys(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix and prefix block hashes into one key. The prefix hash reduces collisions."""
        return self._cells(word_ids, ends) << 32 | self._cells(
            word_ids, ends - self.length + self._block
        )


def _group_packed_pairs(pairs: np.ndarray, num_rows: int) -> Ragged:
    """Return the distinct values per row from pairs packed as ``row << 32 | value``."""
    pairs = np.unique(pairs)
    return Ragged(pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=num_rows))
