"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share a signature.

Set sizes are bucketed into bands such that similar sets fall in the same or adjacent bands, and each
pair is matched in the band of its smaller set. Each band bounds the Hamming distance of a pair, and
splits the features into more than half that many partitions. By the pigeonhole principle, some
partition contains at most one difference. Each partition is split into subpartitions, and every
leave-one-out combination of them yields a signature, so one signature excludes that difference.
"""

from fractions import Fraction

import numpy as np

from ledgerwatch.llm.arrays import Ragged, mix64, hash_to_bucket

SUBPARTS = 3

# 0.5 partitions per difference would suffice. The slack lets a set discard its most frequent signatures.
_PARTS_PER_DIFFERENCE = 0.6

# Within a band, a set shares more than ``spare`` of its signatures with any similar set in that band.
POSTING = np.dtype(
    [
        ("signature", "<u8"),
        ("doc_id", "<i8"),
        ("spare", "<i4"),
        ("in_own_band", "?"),
        ("is_shared", "?"),
    ]
)


def signatures_per_feature(threshold: Fraction) -> float:
    """Estimate the number of signatures per feature for a large set."""
    return 2 * SUBPARTS * _PARTS_PER_DIFFERENCE * float(1 / threshold - 1)


def build_postings(
    sets: Ragged, doc_ids: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build signature postings for sets of hashed features, in each set's own size band and the one below.

    A set that can only match an identical set produces no postings.
    """
    if threshold == 1:
        return np.zeros(0, POSTING)
    band_limits = _band_limits(int(sets.sizes.max(initial=0)), threshold)
    band_idx = np.searchsorted(band_limits, sets.sizes)
    limits = (band_limits[band_idx], band_limits[np.maximum(band_idx - 1, 0)])
    return np.concatenate(
        [_postings_in_band(sets, doc_ids, limit, threshold) for limit in limits]
    )


def _band_limits(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size, up to the band of ``max_size``. The first band holds the empty set."""
    limits = [0]
    while limits[-1] < max_size:
        limits.append((limits[-1] + 1) * threshold.denominator // threshold.numerator)
    return np.array(limits)


def _max_hamming_distance(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _postings_in_band(
    sets: Ragged, doc_ids: np.ndarray, band_limit: np.ndarray, threshold: Fraction
) -> np.ndarray:
    max_distance = _max_hamming_distance(np.minimum(sets.sizes, band_limit), threshold)
    num_partitions = np.ceil(
        _PARTS_PER_DIFFERENCE * (_max_hamming_distance(band_limit, threshold) + 1)
    ).astype(np.int64)
    # The first difference in a partition changes all but one of its signatures; the second changes the last.
    max_mismatches = (SUBPARTS - 1) * np.minimum(
        max_distance, num_partitions
    ) + np.maximum(max_distance - num_partitions, 0)

    slots = Ragged.ranges(band_limit << 32, SUBPARTS * num_partitions)
    hash_sums = np.zeros(len(slots.values), np.uint64)
    slot_idx = sets.spread(slots.offsets[:-1]) + hash_to_bucket(
        sets.values, sets.spread(slots.sizes)
    )
    np.add.at(hash_sums, slot_idx, sets.values)
    leave_one_out_sums = (
        np.repeat(sum(hash_sums.reshape(-1, SUBPARTS).T), SUBPARTS) - hash_sums
    )

    postings = np.zeros(len(hash_sums), POSTING)
    postings["signature"] = mix64(leave_one_out_sums + mix64(slots.values))
    postings["doc_id"] = slots.spread(doc_ids)
    postings["spare"] = slots.spread(slots.sizes - max_mismatches - 1)
    postings["in_own_band"] = slots.spread(sets.sizes <= band_limit)
    return postings.compress(slots.spread(max_distance > 0))
