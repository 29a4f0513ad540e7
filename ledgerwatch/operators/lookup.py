"""Join large, possibly skewed DataFrames to lookup tables with few rows per key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.operators.skew import HotKeys, sample_for_skew

BROADCAST_BYTES_SETTING = "spark.ledgerwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Each Bloom filter word is stored as a row of two longs, so this caps the filter at 32 MB.
MAX_FILTER_WORDS = 1 << 21

_FIELD_BYTES = 16
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of a materialized table. Its size is bounded, so it is always broadcast.

    The false positive rate is about 1 in 60, and rises once the table exceeds ten million keys.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        key_hash = F.xxhash64(*keys)
        one = F.lit(1).cast("long")
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        word_count = min(table.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        self._bits = reduce(
            Column.bitwiseOR,
            [F.call_function("shiftleft", one, pos) for pos in bit_positions],
        )
        self._word = F.pmod(
            F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(word_count)
        )
        self._words = checkpointed(
            table.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Key types must match the table's."""
        joined = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(self._bits) == self._bits
        return joined.where(might_match).drop("_word", "_bits"), joined.where(
            ~might_match
        ).drop("_word", "_bits")


class LookupTable:
    """A lookup table that is materialized and sized up front to choose a join strategy.

    Small tables are broadcast to avoid a shuffle; Spark would otherwise learn their size only
    after shuffling the input rows. Large tables use a shuffle join with salted hot keys.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = checkpointed(table)
        self.keys = list(keys)
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.is_small = _size_in_bytes(self.table) <= broadcast_threshold

    def attach(
        self, rows: DataFrame, how: str = "inner", probed: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table. ``probed`` is an optional, cheaper equivalent of ``sample_for_skew(rows)``."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys = HotKeys.find(
            sample_for_skew(rows) if probed is None else probed, *self.keys
        )
        # Force a sort-merge join, since Spark's own size estimate may be far too low.
        return hot_keys.join(rows, self.table.hint("merge"), how)

    def pick(
        self, rows: DataFrame, how: str = "semi", probed: DataFrame | None = None
    ) -> DataFrame:
        """Like `attach`, for selective ``semi`` or ``inner`` joins. Avoids shuffling most non-matching rows."""
        if self.is_small:
            return self.attach(rows, how)
        bloom = KeyBloomFilter(self.table, *self.keys)
        (candidates, _), (probed, _) = bloom.split(rows), bloom.split(
            sample_for_skew(rows) if probed is None else probed
        )
        return self.attach(candidates, how, probed)


def semi_join_on_keys(existing: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the ``existing`` rows whose ``keys`` occur in ``batch``, shuffling them only for large batches."""
    return LookupTable(batch.select(*keys).distinct(), *keys).attach(existing, "semi")


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate uncompressed size as a fixed cost per field plus the size of variable-length values."""
    variable_length_columns = [
        name
        for name, dtype in table.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_length_columns
    ]
    row_bytes = sum(lengths, F.lit(_FIELD_BYTES * len(table.columns)))
    return table.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
