"""Transaction decoding, type conversion and validation for batch and streaming DataFrames.

A *record* has the six core fields as strings. A *transaction* has a numeric amount, plus the
date and hour partition columns. Other columns are passed through.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.conditions import any_of
from ledgerwatch.functions.fields import (
    safe_partition_value,
    date_text,
    hour_text,
    is_finite,
    parse_amount,
    parse_time,
)
from ledgerwatch.functions.times import (
    DAY,
    format_duration,
    epoch_seconds,
    seconds_between,
)
from ledgerwatch.operators.frames import with_columns_evaluated_once
from ledgerwatch.schemas import CORE_FIELDS, TEXT, TRANSACTION, RAW_PAYLOAD
from ledgerwatch.settings import Limits


def decode(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the JSON ``payload`` with a string column for each of ``keys``, all null if it is malformed."""
    # Unlike from_json, json_tuple parses a payload once, however many filters read its fields.
    payload_json = F.col("payload").cast("string")
    parsed = messages.select("*", F.json_tuple(payload_json, *keys).alias(*keys))
    if "amount" in keys:
        # A JSON number that overflows a double is returned as "Infinity", with quotes not in the payload.
        overflowed = F.col("amount").isin(
            '"Infinity"', '"-Infinity"'
        ) & ~payload_json.contains("Infinity\\")
        unquoted = F.replace("amount", F.lit('"'))
        parsed = parsed.withColumn(
            "amount", F.when(overflowed, unquoted).otherwise(F.col("amount"))
        )
    return parsed.drop("payload")


def decode_raw(messages: DataFrame) -> DataFrame:
    """Decode messages from the raw topic into records."""
    return decode(messages, RAW_PAYLOAD.names).withColumnRenamed(
        "timestamp", "txn_timestamp"
    )


def decode_routed(messages: DataFrame) -> DataFrame:
    """Decode messages from the clean or invalid topic into transactions. Inverse of `encode`."""
    return normalize(decode(messages, CORE_FIELDS))


def encode(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction to a JSON ``payload``, omitting null fields."""
    payload = F.to_json(F.struct(*TRANSACTION.names), {"ignoreNullFields": "true"})
    return transactions.select(payload.cast("binary").alias("payload"))


def normalize(records: DataFrame) -> DataFrame:
    """Convert records to transactions, preserving the original amount string in ``amount_text``.

    Also accepts rows that are already transactions, such as those read from an archive.
    """
    if records.schema["amount"].dataType == TEXT:
        renamed = records.withColumnRenamed("amount", "amount_text")
        records = with_columns_evaluated_once(
            renamed, amount=parse_amount("amount_text")
        )
    elif "amount_text" not in records.columns:
        records = records.withColumn("amount_text", F.col("amount").cast("string"))
    return records.withColumns(
        {"txn_date": date_text("txn_timestamp"), "txn_hour": hour_text("txn_timestamp")}
    )


def archive_partition_date() -> Column:
    """Return ``txn_date`` as read back from an archive partition, where empty strings become null."""
    return safe_partition_value(date_text("txn_timestamp")).alias("txn_date")


def has_null(required: Sequence[str] = CORE_FIELDS) -> Column:
    """Return whether a required field is null. Empty strings, unusual values and duplicates pass validation."""
    return any_of(F.col(name).isNull() for name in required)


def split(
    records: DataFrame, required: Sequence[str] = CORE_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split records into clean and invalid transactions. Each record appears in exactly one output."""
    transactions = normalize(records)
    return transactions.where(~has_null(required)), transactions.where(
        has_null(required)
    )


def with_txn_time(transactions: DataFrame) -> DataFrame:
    """Add ``txn_time`` and its date ``txn_day``. Both are null if the timestamp is invalid."""
    parsed = with_columns_evaluated_once(
        transactions, txn_time=parse_time("txn_timestamp")
    )
    return parsed.withColumn("txn_day", F.col("txn_time").cast("date"))


def is_from_future(limits: Limits) -> Column:
    """Return whether ``txn_time`` is ahead of the arrival time by more than the allowed clock skew."""
    return (
        seconds_between(F.col("received_at"), F.col("txn_time"))
        > limits.clock_ahead_seconds
    )


def with_event_watermark(
    transactions: DataFrame, lateness_days: float | None, limits: Limits
) -> DataFrame:
    """Add ``event_time`` from ``txn_time``, with a watermark delay of ``lateness_days`` if given.

    A future-dated message counts toward its own event-time window, whose state is kept until that time has
    passed. It does not advance the watermark, since one such message would make all subsequent ones late.
    """
    events = transactions.withColumn(
        "event_time", F.timestamp_seconds(epoch_seconds("txn_time"))
    )
    if lateness_days is None:
        return events
    watermarked = events.withColumn(
        "clock", F.when(~is_from_future(limits), F.col("event_time"))
    )
    watermarked = watermarked.withWatermark(
        "clock", format_duration(lateness_days * DAY)
    )
    # Column metadata tells downstream operators which column to compare with the watermark.
    return watermarked.withMetadata(
        "event_time", watermarked.schema["clock"].metadata
    ).drop("clock")


def filter_date_range(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows with a valid timestamp from ``start_date`` through ``end_date``, adding ``txn_time``."""
    # Valid timestamps sort lexicographically, and a string filter can be pushed down to the scan.
    candidates = records.where(
        F.col("txn_timestamp").between(f"{start_date} 00:00:00", f"{end_date} 23:59:59")
    )
    return with_txn_time(candidates).where(F.col("txn_time").isNotNull())


def filter_usable(
    records: DataFrame, required: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Return clean transactions with a finite amount and a valid timestamp."""
    clean, _ = split(records, required)
    return with_txn_time(clean.where(is_finite("amount"))).where(
        F.col("txn_time").isNotNull()
    )


def decode_usable_messages(messages: DataFrame) -> DataFrame:
    """Decode clean topic messages, keeping those with a customer id, finite amount and valid timestamp."""
    return filter_usable(decode_routed(messages), required=["customer_id"])
