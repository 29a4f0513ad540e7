"""NumPy utilities for vectorized operations on variable-length rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = values
        self.sizes = np.asarray(sizes, np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array whose row ``i`` holds ``sizes[i]`` consecutive integers from ``starts[i]``."""
        shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return cls(np.arange(len(shifts)) + shifts, sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes, axis=0)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row lengths and the given ``values``."""
        return Ragged(values, self.sizes)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to zero."""
        reduced = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.sizes > 0
        reduced[is_nonempty] = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return reduced

    def take(self, row_indices: np.ndarray) -> "Ragged":
        value_indices = Ragged.ranges(
            self.offsets[row_indices], self.sizes[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = is_run_start(values)
        is_first_occurrence[self.offsets[:-1][self.sizes > 0]] = True
        return self.holding(values).where(is_first_occurrence)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        data = self.values.view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    keys = keys.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        keys ^= keys >> np.uint64(shift)
        keys *= multiplier
    keys ^= keys >> np.uint64(31)
    return keys


def hash_to_bucket(hashes: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Map hashes to bucket indices in ``[0, count)``, preserving their sort order."""
    return (
        (hashes >> np.uint64(32)) * np.asarray(count, np.uint64) >> np.uint64(32)
    ).view(np.int64)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_runs(values: np.ndarray) -> Ragged:
    """Group consecutive equal ``values`` into rows."""
    return Ragged(
        values, np.diff(np.flatnonzero(is_run_start(values)), append=len(values))
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Excluding its last item, each costs less than ``budget``."""
    prefix_costs = np.cumsum(costs) - costs
    for start, end in pairwise(group_runs(prefix_costs // budget).offsets.tolist()):
        yield slice(start, end)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class HashIndex:
    """An index for constant-time lookup of hashes in sorted ``keys``, bucketed by their leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        self.absent = len(keys)
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        bucket_sizes = np.bincount(
            hash_to_bucket(keys, 2 * len(self._keys)), minlength=2 * len(self._keys)
        )
        self._firsts = (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or ``absent`` (one past the last key) if it is not found."""
        positions = self._firsts[hash_to_bucket(hashes, len(self._firsts))].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        return np.where(self._keys[positions] == hashes, positions, self.absent)
