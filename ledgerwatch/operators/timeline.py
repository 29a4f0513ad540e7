"""Ordered window operations that handle skewed keys.

A standard window processes all rows of a key in one task. This module range-partitions a hot key into
slices that run in parallel, passing each slice the small amount of state it needs from earlier ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerwatch.functions.times import epoch_seconds
from ledgerwatch.operators.frames import with_columns_evaluated_once, union_all
from ledgerwatch.operators.skew import (
    SPLIT_POINT_JSON_OPTIONS,
    SplitPoint,
    find_split_points,
)
from ledgerwatch.session import get_shuffle_partitions

_SLICE = "_slice"
_PASSED = "_passed"
_TASK = "_task"
_COPIES = "_copies"
_REPLICATION_CHUNK_SIZE = 10_000


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per key. Spark also applies the limit before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = rows.withColumn("_place", F.row_number().over(latest_first))
    return ranked.where(F.col("_place") <= count).drop("_place")


@dataclass(frozen=True)
class Timeline:
    """A window over ``keys`` in ascending ``order``, with hot keys sliced at the split points in ``cuts``.

    Rows between two split points share an even slice id. Rows equal to a split point get the odd id in
    between, so even very large groups of ties are detected and never sorted in one task. Non-skewed
    keys are not split, and without hot keys every operation falls back to a standard window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SplitPoint]

    @classmethod
    def plan(
        cls, sample: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline with split points chosen from a ``sample`` of the input rows."""
        return cls(
            keys, order, list(dict.fromkeys(find_split_points(sample, keys, order)))
        )

    def look_back(
        self,
        rows: DataFrame,
        count: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window ``columns`` that depend on at most ``count`` preceding rows.

        Rows that tie on key and order must be exact duplicates. All duplicates after the first ``count``
        get the same result, so at a heavily duplicated split point it is computed once and replicated.
        Counting those duplicates takes a scan, which Spark prunes if there is no such split point.
        """
        if not self.cuts:
            return rows.withColumns(columns(self._window()))
        sliced = self._sliced(rows)
        slice_id = F.col(_SLICE)
        hot_rows = sliced.where(self._is_hot)
        tails = last_rows(hot_rows, [*self.keys, _SLICE], self.order, count)
        # Every other slice contains a split point's row, so a tail is needed at most 2 * count slices ahead.
        overlap_rows = tails.withColumn(
            _SLICE, F.explode(F.sequence(slice_id + 1, slice_id + 2 * count))
        )
        regular_rows = sliced.where(~self._is_on_crowded_cut).withColumn(
            _COPIES, F.lit(1)
        )
        collapsed_ties = _collapse_duplicates(
            hot_rows.where(self._is_on_crowded_cut), count
        )
        windowed = (
            self._dealt(union_all([regular_rows, collapsed_ties, overlap_rows]))
            .withColumns(
                columns(self._window(_TASK, _SLICE).orderBy(*self.order, _COPIES))
            )
            .where(F.col(_COPIES).isNotNull())
        )
        return _expand_duplicates(windowed).drop(_TASK, _SLICE)

    def running(
        self, rows: DataFrame, name: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        """Add column ``name`` with the running aggregate of ``value`` per key, including tied rows."""
        if not self.cuts:
            return rows.withColumn(name, agg.aggregate(value).over(self._window()))
        sliced = self._sliced(rows).withColumn("_key", F.struct(*self.keys))
        totals = sliced.where(self._is_hot).groupBy("_key", _SLICE)
        totals = totals.agg(agg.aggregate(value).alias("_total"))
        slice_window = Window.partitionBy("_key").orderBy(_SLICE)
        merged_total = agg.aggregate(F.col("_total"))
        preceding_total = merged_total.over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.when(self._is_on_cut, merged_total.over(slice_window)).otherwise(
            preceding_total
        )
        # Safe to broadcast: at most three rows per split point, regardless of input size.
        carries = F.broadcast(totals.select("_key", _SLICE, carry.alias("_carry")))
        # Rows on a split point need only the carried aggregate, so they can stay spread across tasks.
        within_slice = agg.aggregate(F.when(~self._is_on_cut, value))
        return (
            self._dealt(
                sliced, F.when(self._is_on_cut, F.spark_partition_id()).otherwise(0)
            )
            .withColumn(name, within_slice.over(self._window(_TASK, _SLICE)))
            .withColumn("_key", F.struct(*self.keys))
            .join(carries, ["_key", _SLICE], "left")
            .select(
                *rows.columns, agg.combine(F.col("_carry"), F.col(name)).alias(name)
            )
        )

    @property
    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(
            list({split.key_hash for split in self.cuts})
        )

    @property
    def _is_on_cut(self) -> Column:
        return F.col(_SLICE).bitwiseAND(1) == 1

    @property
    def _is_on_crowded_cut(self) -> Column:
        """Whether a row is on a split point sampled more than once. Others are too rare to cause skew."""
        return F.col(_SLICE).isin(
            [2 * index + 1 for index, split in enumerate(self.cuts) if split.draws > 1]
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _dealt(self, sliced: DataFrame, offset: Column | int = 0) -> DataFrame:
        """Assign each key's slices to partitions round-robin. Hashing would distribute them unevenly."""
        num_partitions = get_shuffle_partitions(sliced.sparkSession)
        position = F.hash(*self.keys).cast("bigint") + F.shiftright(_SLICE, 1) + offset
        return sliced.withColumn(
            _TASK, F.pmod(position, F.lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, _TASK)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice id, using a binary search over the split points for hot keys.

        The search is unrolled into one projection per step, since Spark generates code for projections but
        would interpret a loop. ``num_passed`` counts split points up to the row and is null for non-hot keys.
        """
        sort_key = F.struct(*self.keys, *self.order)
        num_passed = F.col(_PASSED)
        points_schema = ArrayType(rows.select(*self.keys, *self.order).schema)

        def get_split_point(
            index: Column, split_points: Sequence[SplitPoint]
        ) -> Column:
            points_json = F.lit(
                "[" + ",".join(split.point for split in split_points) + "]"
            )
            return F.get(
                F.from_json(points_json, points_schema, SPLIT_POINT_JSON_OPTIONS), index
            )

        searched = rows.withColumn(_PASSED, F.when(self._is_hot, 0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            step = 1 << bit
            midpoint = get_split_point(
                F.shiftright(num_passed, bit + 1), self.cuts[step - 1 :: 2 * step]
            )
            searched = searched.withColumn(
                _PASSED,
                F.when(midpoint <= sort_key, num_passed + step).otherwise(num_passed),
            )
        slice_id = 2 * num_passed - F.when(
            get_split_point(num_passed - 1, self.cuts) == sort_key, 1
        ).otherwise(0)
        return with_columns_evaluated_once(
            searched, **{_SLICE: F.zeroifnull(slice_id)}
        ).drop(_PASSED)


def _collapse_duplicates(tied_rows: DataFrame, count: int) -> DataFrame:
    """Collapse duplicates into at most ``count`` individual rows plus one weighted row for the rest."""
    counted = tied_rows.groupBy(*tied_rows.columns).agg(F.count("*").alias(_COPIES))
    num_individual = F.least(F.col(_COPIES) - 1, F.lit(count)).cast("int")
    weights = F.array_append(
        F.array_repeat(F.lit(1).cast("bigint"), num_individual),
        F.col(_COPIES) - num_individual,
    )
    return counted.withColumn(_COPIES, F.explode(weights))


def _expand_duplicates(rows: DataFrame) -> DataFrame:
    """Replicate each row by its weight, exploding in two steps to keep chunk arrays bounded."""
    chunks = rows.withColumn(
        _COPIES,
        F.explode(F.sequence(_COPIES, F.lit(1), F.lit(-_REPLICATION_CHUNK_SIZE))),
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(_COPIES, F.lit(_REPLICATION_CHUNK_SIZE))
    )
    return chunks.withColumn(_COPIES, F.explode(copy_indices)).drop(_COPIES)


def trailing(
    rows: DataFrame,
    key: str,
    time: str,
    seconds: int,
    **columns: tuple[MergeableAggregate, str],
) -> DataFrame:
    """Add ``columns`` as rolling aggregates over the last ``seconds``, including the row's own second.

    ``rows`` must have one row per key and whole second, which bounds the size of each ``seconds``-long block.
    Each window merges a prefix of its own block with a suffix of the previous one. Both are running
    aggregates, which take linear time where a sliding frame would take quadratic time.
    """
    epoch_time = epoch_seconds(time)
    offset = F.pmod(epoch_time, F.lit(seconds))
    is_current_block = F.col("_blocks_on") == 0
    replicated = rows.withColumn("_blocks_on", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_block": epoch_time - offset + F.col("_blocks_on") * seconds,
            "_offset": offset,
        }
    )
    block_window = Window.partitionBy(key, "_block")
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {
        name: agg.combine(
            agg.aggregate(F.when(is_current_block, F.col(source))).over(prefix_window),
            agg.aggregate(F.when(~is_current_block, F.col(source))).over(suffix_window),
        )
        for name, (agg, source) in columns.items()
    }
    return (
        replicated.withColumns(aggregates)
        .where(is_current_block)
        .drop("_blocks_on", "_block", "_offset")
    )
