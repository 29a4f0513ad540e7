"""Aggregates whose result does not depend on how rows are ordered or partitioned."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def money_sum(amount: Column | str) -> Column:
    """Sum finite amounts, returning null if there are none.

    Integer parts sum exactly in a double. Summing them separately from the fractional parts keeps
    order-dependent rounding errors from pushing a total that equals a threshold above it.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded_amount = F.rint(amount)
    return F.sum(rounded_amount) + F.sum(amount - rounded_amount)


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch
    with itself makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def percentiles(col_name: str, percents: Sequence[int], accuracy: int) -> list[Column]:
    """Return ``p<percent>_<col_name>`` columns from one sketch, with a relative rank error of at most 1/accuracy."""
    estimates = F.percentile_approx(
        col_name, [percent / 100 for percent in percents], accuracy
    )
    return [
        estimates[i].alias(f"p{percent}_{col_name}")
        for i, percent in enumerate(percents)
    ]
