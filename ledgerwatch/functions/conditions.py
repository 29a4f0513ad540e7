"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that evaluate to true, in input order."""
    name_exprs = [
        F.when(condition, F.lit(name)) for name, condition in conditions.items()
    ]
    return F.array_compact(F.array(*name_exprs).cast("array<string>"))
