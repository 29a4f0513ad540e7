"""Parsers for transaction string fields. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept more formats than these, so values are validated before casting.
NUMBER_PATTERN = r"^ *(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))|(?i:nan)) *\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d\z"


def is_blank(name: str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return F.col(name).isNull() | (F.trim(name) == "")


def is_finite(name: str) -> Column:
    """Check that the number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.col(name).isNotNull() & (F.abs(name) < math.inf)


def parse_amount(name: str) -> Column:
    """Parse an ASCII decimal number, NaN or infinity as a double, ignoring surrounding spaces."""
    text = F.col(name)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_time(name: str) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    text = F.col(name)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_leading_date(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` prefix as a date, ignoring any trailing text."""
    return F.when(F.col(name).rlike(DATE_PATTERN), date_text(name).try_cast("date"))


def date_text(name: str) -> Column:
    """Extract the date part of a timestamp string without validation, so every row gets a partition."""
    return F.substring(name, 1, 10)


def hour_text(name: str) -> Column:
    """Extract the hour part of a timestamp string without validation, keeping any leading zero."""
    return F.substring(name, 12, 2)


def safe_partition_value(value: Column) -> Column:
    """Return the value, or null if it cannot be used in a partition directory name.

    File systems reject names containing a NUL character, and Spark treats names ending in
    ``._COPYING_`` as incomplete uploads.
    """
    return F.when(~value.isin("", "._COPYING_") & ~value.contains("\0"), value)
