"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.conditions import any_of, matching_condition_names


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_labelled(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in frames.items()
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. Wrapping it in
    a generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def sort_prefix_key(*keys: str) -> Column:
    """Return a hash to prepend to ``keys`` when Spark sorts only to group equal keys.

    Spark sorts fastest when keys differ in their first eight bytes. IDs rarely do, but their hashes do.
    """
    return F.hash(*keys)


def sorted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, using a hash prefix to speed up sort-based aggregation of strings or structs."""
    return (
        rows.groupBy(sort_prefix_key(*keys).alias("_lead"), *keys)
        .agg(*aggregates)
        .drop("_lead")
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order`` (nulls lowest), plus any ``aggregates``.

    Uses an aggregate instead of a window, so each task shuffles one row per key, even for hot keys.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    max_row = F.max(F.struct(*order, *other_columns)).alias("winner")
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    columns = [name if name in keys else f"winner.{name}" for name in rows.columns]
    return sorted_aggregate(rows, keys, max_row, *extra_aggs).select(
        *columns, *aggregates
    )


def explode_matching_conditions(
    rows: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_column``."""
    matching = rows.where(any_of(conditions.values()))
    if len(conditions) == 1:
        return matching.withColumn(label_column, F.lit(next(iter(conditions))))
    return matching.withColumn(
        label_column, F.explode(matching_condition_names(conditions))
    )
