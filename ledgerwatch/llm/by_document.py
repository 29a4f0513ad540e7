"""Join per-document results to the corpus without shuffling the text of unmatched documents."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.tasks import unique_column_name
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.skew import sample_for_skew

# The largest prime below 2^27, which limits the bitmap to 2^21 rows of two longs (32 MB).
BITMAP_BITS = 134_217_689


class DocumentLookup:
    """A lookup table with few rows per ``doc_id``, materialized once.

    A small table is broadcast. For a large table, a bitmap of its ids is broadcast as a prefilter, so only
    documents whose bit is set enter the shuffle join. Collisions cause extra documents to be shuffled but
    do not affect the result. The prefilter becomes less effective as the table approaches ``BITMAP_BITS`` ids.
    """

    def __init__(self, table: DataFrame) -> None:
        self._lookup = LookupTable(table, "doc_id")
        self.table = self._lookup.table

    def attach(self, docs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``docs`` to the table with an ``inner``, ``left`` or ``left_anti`` join. Null ids never match."""
        if self._lookup.is_small:
            return self._lookup.attach(docs, how)
        joined = self._lookup.attach(
            self._sifted(docs, True),
            how,
            probed=self._sifted(sample_for_skew(docs), True),
        )
        return (
            joined
            if how == "inner"
            else joined.unionByName(self._sifted(docs, False), allowMissingColumns=True)
        )

    def _sifted(self, docs: DataFrame, is_set: bool) -> DataFrame:
        word_col = unique_column_name(docs, "word")
        bits_col = unique_column_name(docs, "bits")
        joined = docs.join(
            F.broadcast(self._bitmap.toDF(word_col, bits_col)),
            _word() == F.col(word_col),
            "left",
        )
        has_bit = F.coalesce(F.col(bits_col).bitwiseAND(_bit_mask()) != 0, F.lit(False))
        return joined.where(has_bit == is_set).drop(word_col, bits_col)

    @cached_property
    def _bitmap(self) -> DataFrame:
        return checkpointed(
            self.table.groupBy(_word().alias("word")).agg(
                F.bit_or(_bit_mask()).alias("bits")
            )
        )


def _bitmap_position() -> Column:
    return F.pmod(F.col("doc_id").cast("long"), F.lit(BITMAP_BITS))


def _word() -> Column:
    return F.shiftright(_bitmap_position(), 6)


def _bit_mask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (_bitmap_position() % 64).cast("int")
    )
