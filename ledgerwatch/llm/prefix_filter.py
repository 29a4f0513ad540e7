"""Candidate filters for an exact set-similarity join on lines (PPJoin: Xiao, Wang, Lin and Yu, 2008).

When each line's words are sorted in a global order, rarest first, two similar lines must share a word
in their prefixes (prefix filter), have similar sizes (length filter) and have enough words remaining
from that word onward (positional filter). A 128-bit parity sketch gives an additional upper bound on
their overlap. None of the filters produces false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import Ragged, mix64, group_runs, slice_by_budget
from ledgerwatch.llm.words import WHITE_SPACE, Words, meets_jaccard_threshold

# Word frequencies use a fixed number of hash buckets. A collision only overestimates a frequency.
RARITY_CELLS = 1 << 21
LEVELS_PER_DOUBLING = 5

# Posting lists longer than this are salted to split them across tasks.
MAX_POSTINGS = 1 << 16
# Maximum number of neighbours a posting is compared with. Longer lists are flagged for an exhaustive join.
MAX_NEIGHBOURS = 512

# ``rest`` is the line's word count from this word onward; ``low`` and ``high`` are the halves of its sketch.
_FIELDS = {
    "word": "<i4",
    "low": "<i8",
    "high": "<i8",
    "doc_id": "<i8",
    "line": "<i4",
    "size": "<i4",
    "rest": "<i4",
}
POSTING = np.dtype([*_FIELDS.items(), ("is_divided", "?")])
SURVIVORS = (
    "word long, low long, high long, doc_id long, line long, size long, rest long, "
    "is_open boolean, distance long, guess_doc_id long, guess_line long"
)

_NO_GUESS = np.iinfo(np.int64).max
_PAIRS_AT_ONCE = 1 << 17


def frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(RARITY_CELLS)).view(np.int64)


def prefix_postings(
    texts: Sequence[bytes],
    doc_ids: np.ndarray,
    frequency_levels: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a posting and its partitioning hash for each word in each line's prefix.

    ``frequency_levels`` holds the log-scaled count of each frequency bucket.
    """
    lines_by_text = [text.split(b"\n") for text in texts]
    line_numbers = Ragged.ranges(0, np.fromiter(map(len, lines_by_text), np.int64))
    words = Words(
        [line for lines in lines_by_text for line in lines], WHITE_SPACE
    ).hashes()
    sort_keys = (
        frequency_levels[frequency_buckets(words.values)].astype(np.uint64) << 56
        | words.values >> 8
    )
    lines = words.holding(sort_keys).distinct()
    prefix_lengths = np.where(
        lines.sizes > 0, lines.sizes - _min_overlap(lines.sizes, threshold) + 1, 0
    )
    prefixes = Ragged.ranges(lines.offsets[:-1], prefix_lengths)
    keys = lines.values[prefixes.values]

    postings = np.zeros(len(keys), POSTING)
    postings["word"] = keys.astype(np.int32)
    postings["doc_id"] = prefixes.spread(line_numbers.spread(doc_ids))
    postings["line"] = prefixes.spread(line_numbers.values)
    postings["size"] = prefixes.spread(lines.sizes)
    postings["rest"] = prefixes.spread(lines.offsets[1:]) - prefixes.values
    is_high = lines.values >> 6 & 1
    bit = lines.values & 63
    for half, is_in_half in (("low", is_high ^ 1), ("high", is_high)):
        postings[half] = prefixes.spread(
            lines.holding(is_in_half << bit).reduce(np.bitwise_xor)
        )

    num_salts = np.ceil(
        np.exp2(((keys >> 56) + 1) / LEVELS_PER_DOUBLING) / MAX_POSTINGS
    ).astype(np.uint64)
    postings["is_divided"] = num_salts > 1
    salts = (
        mix64(mix64(postings["doc_id"]) + postings["line"].astype(np.uint64))
        % num_salts
    )
    return postings, mix64(mix64(keys) + salts)


def filter_postings(postings: np.ndarray, threshold: Fraction) -> pa.Table:
    """Return the postings that could be part of a match, with the `SURVIVORS` schema.

    ``is_open`` marks postings whose line could be the later line of a match. The ``guess_*`` columns
    identify the earlier line with the smallest sketch distance among those that passed the filters.
    The full list of candidate pairs is not returned.
    """
    sort_keys = postings["word"].astype(np.int64) << 32 | postings["size"]
    order = np.argsort(sort_keys)
    keys, postings = sort_keys[order], postings.take(order)
    columns = {name: postings[name].astype(np.int64) for name in _FIELDS}
    word, low, high, doc_id, line, size, remaining = columns.values()

    lookback = np.arange(len(keys)) - np.searchsorted(
        keys, word << 32 | _min_overlap(size, threshold)
    )
    overflow_flags = group_runs(word).holding(
        postings["is_divided"] | (lookback > MAX_NEIGHBOURS)
    )
    needs_exhaustive_join = overflow_flags.spread(overflow_flags.reduce(np.logical_or))
    lookback = np.minimum(lookback, MAX_NEIGHBOURS)

    best = np.full(len(keys), _NO_GUESS)
    is_earlier_candidate = np.zeros(len(keys), bool)
    for chunk in slice_by_budget(lookback, _PAIRS_AT_ONCE):
        probes = np.arange(chunk.start, chunk.stop)
        neighbours = Ragged.ranges(probes - lookback[chunk], lookback[chunk])
        a, b = neighbours.spread(probes), neighbours.values
        distance = sum(
            np.bitwise_count((half[a] ^ half[b]).view(np.uint64))
            for half in (low, high)
        )
        total_size = size[a] + size[b]
        max_overlap = np.minimum(
            np.minimum(remaining[a], remaining[b]), (total_size - distance) >> 1
        )
        passed = np.flatnonzero(
            meets_jaccard_threshold(max_overlap, total_size, threshold)
        )
        a, b, distance = a[passed], b[passed], distance[passed].astype(np.int64)
        for later, earlier in ((a, b), (b, a)):
            is_same_doc = doc_id[earlier] == doc_id[later]
            is_ordered = np.where(
                is_same_doc,
                line[earlier] < line[later],
                doc_id[earlier] < doc_id[later],
            )
            np.minimum.at(
                best,
                later[is_ordered],
                distance[is_ordered] << 32 | earlier[is_ordered],
            )
            is_earlier_candidate[earlier[is_ordered]] = True

    has_candidate = best != _NO_GUESS
    best_index = np.where(has_candidate, best & 0xFFFFFFFF, 0)
    candidate_cols = {
        "distance": best >> 32,
        "guess_doc_id": doc_id[best_index],
        "guess_line": line[best_index],
    }
    candidate_cols = {
        name: pa.array(values, mask=~has_candidate)
        for name, values in candidate_cols.items()
    }
    is_open = has_candidate | needs_exhaustive_join
    return pa.table({**columns, "is_open": is_open, **candidate_cols}).filter(
        is_open | is_earlier_candidate
    )


def sketch_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance of two postings' sketches, a lower bound on how many words differ."""
    return F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(
        a["high"].bitwiseXOR(b["high"])
    )


def pass_filters(a: Column, b: Column, threshold: Fraction) -> Column:
    """Apply the `filter_postings` predicate to two postings of the same word, given as Spark structs."""
    total_size = a["size"] + b["size"]
    max_overlap = F.least(
        a["rest"], b["rest"], F.shiftright(total_size - sketch_distance(a, b), 1)
    )
    return meets_jaccard_threshold(max_overlap, total_size, threshold)


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum word overlap for a match, which is also the minimum size of a matching line."""
    return -(-sizes * threshold.numerator // threshold.denominator)
