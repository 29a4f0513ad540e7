"""Topic monitoring: message previews, offset gaps, throughput, schema drift and ingestion latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import percentiles
from ledgerwatch.functions.formats import payload_keys
from ledgerwatch.functions.times import seconds_between, start_of_hour, start_of_minute
from ledgerwatch.operators.frames import union_labelled
from ledgerwatch.operators.transactions import decode, with_txn_time
from ledgerwatch.schemas import RAW_PAYLOAD

TOPIC_PARTITION_KEY = ("topic_name", "partition_no")

# Detect gaps in blocks of 2^16 offsets, so no single task processes an entire topic partition.
OFFSET_BLOCK_BITS = 16


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union messages from multiple topics, adding a ``topic_name`` column."""
    return union_labelled(topics, "topic_name")


def first_messages(messages: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` messages of each partition as text, with the partition's message count."""
    row_number = F.row_number().over(
        Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("msg_offset")
    )
    earliest_messages = messages.withColumn("place", row_number).where(
        F.col("place") <= count
    )
    partition_counts = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.count("*").alias("partition_messages")
    )
    return earliest_messages.join(partition_counts, list(TOPIC_PARTITION_KEY)).select(
        *TOPIC_PARTITION_KEY,
        "msg_offset",
        "received_at",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("payload_text"),
        "partition_messages",
    )


def offset_gaps(messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    boundary = F.struct("msg_offset", "received_at")
    with_block = messages.withColumn("block", F.shiftright("msg_offset", block_bits))
    message_ranges = with_block.select(
        *TOPIC_PARTITION_KEY, "block", boundary.alias("low"), boundary.alias("high")
    )
    block_ranges = with_block.groupBy(*TOPIC_PARTITION_KEY, "block").agg(
        F.struct(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("received_at", "msg_offset").alias("received_at"),
        ).alias("low"),
        F.struct(
            F.max("msg_offset").alias("msg_offset"),
            F.max_by("received_at", "msg_offset").alias("received_at"),
        ).alias("high"),
    )
    return _gaps_between_ranges(message_ranges, "block").unionByName(
        _gaps_between_ranges(block_ranges)
    )


def _gaps_between_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Find gaps between consecutive offset ranges, each bounded by its ``low`` and ``high`` message."""
    window = Window.partitionBy(*TOPIC_PARTITION_KEY, *extra_keys).orderBy(
        "low.msg_offset"
    )
    prev_offset = F.col("before.msg_offset")
    next_offset = F.col("low.msg_offset")
    with_previous = ranges.withColumn("before", F.lag("high").over(window))
    return with_previous.where(next_offset - prev_offset > 1).select(
        *TOPIC_PARTITION_KEY,
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_count"),
        F.col("before.received_at").alias("before_at"),
        F.col("low.received_at").alias("after_at"),
    )


def throughput(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and undecodable payloads per topic and minute."""
    return messages.groupBy(
        "topic_name", start_of_minute("received_at").alias("minute_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
        (F.count("*") - F.count(payload_keys("payload"))).alias("undecodable_count"),
    )


def key_drift(raw_messages: DataFrame) -> DataFrame:
    """Compute the daily share of messages with each top-level key; undecodable messages get a null key."""
    with_day = raw_messages.withColumn(
        "received_day", F.col("received_at").cast("date")
    )
    daily_totals = with_day.groupBy("received_day").agg(
        F.count("*").alias("day_messages")
    )
    distinct_keys = F.coalesce(
        F.array_distinct(payload_keys("payload")), F.array(F.lit(None))
    )
    key_name = F.explode(distinct_keys).alias("key_name")
    key_counts = (
        with_day.select("received_day", key_name)
        .groupBy("received_day", "key_name")
        .count()
    )
    return key_counts.join(daily_totals, "received_day").select(
        "received_day",
        "key_name",
        F.col("count").alias("message_count"),
        (F.col("count") / F.col("day_messages")).alias("day_share"),
        F.col("key_name").isin(RAW_PAYLOAD.names).eqNullSafe(True).alias("is_expected"),
    )


def ingest_delays(raw_messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarize ingestion latency in seconds per arrival hour, with a percentile rank error of 1/accuracy."""
    decoded = decode(raw_messages, ["timestamp"])
    parsed = with_txn_time(decoded.withColumnRenamed("timestamp", "txn_timestamp"))
    delay = seconds_between(F.col("txn_time"), F.col("received_at")).cast("double")
    delays = parsed.dropna(subset="txn_time").select(
        start_of_hour("received_at").alias("hour_start"), delay.alias("delay")
    )
    return delays.groupBy("hour_start").agg(
        F.count("*").alias("message_count"),
        F.max("delay").alias("max_delay"),
        *percentiles("delay", [50, 95, 99], accuracy),
    )
