"""Word splitting, shingling and the array helpers match pure Python reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.arrays import HashIndex, slice_by_budget
from ledgerwatch.llm.tasks import pack_by_shard, unpack_entries
from ledgerwatch.llm.words import WHITE_SPACE, Words, shingle_sets
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("aAbÉé \n\t\x00\x1f.", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts], WHITE_SPACE)
    expected = [word.encode() for text in texts for word in split_words(text)]
    hashes = words.hashes().values.tolist()
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_distinct_ngram_counts(texts, width):
    ngram_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in map(split_words, texts)
    ]
    assert shingle_sets(
        [text.encode() for text in texts], width
    ).sizes.tolist() == list(map(len, ngram_sets))


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, other_keys):
    keys, lookup_keys = sorted(keys), [*keys, *other_keys]
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else len(keys) for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_batches_cover_every_item_once_within_budget(costs):
    batches = [
        costs[batch_slice]
        for batch_slice in slice_by_budget(np.array(costs, np.int64), 10)
    ]
    assert sum(batches, []) == costs
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**31), 2**31 - 1))))
def test_packing_preserves_entry_order_within_each_shard(rows):
    entries = np.array(rows, [("shard", "<i8"), ("value", "<i4")])
    packed = pack_by_shard(entries, entries["shard"])
    unpacked = unpack_entries(packed, entries.dtype)
    assert unpacked.values.tolist() == sorted(rows, key=lambda row: row[0])
    assert (
        unpacked.spread(packed["shard"].to_numpy()).tolist()
        == unpacked.values["shard"].tolist()
    )
