"""Monitoring queries for the raw, clean and invalid topics and the streams that consume them."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import scratch_folder
from ledgerwatch.jobs import monitors
from ledgerwatch.jobs.system import System
from ledgerwatch.operators import messages
from ledgerwatch.plans import sql
from ledgerwatch.plans.scratch import run_monitor, scratch_catalog_names, scratch_system
from ledgerwatch.schemas import RAW_PAYLOAD
from ledgerwatch.settings import Paces, Settings
from ledgerwatch.sources.tables import TOPIC_TABLES, read_table
from ledgerwatch.streaming.replay import create_backlog_topic
from ledgerwatch.streaming.runner import run_streams


def peek_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten messages and the message count for each topic partition.

    Payloads are returned as unparsed text so that malformed messages can be inspected.
    """
    return messages.first_messages(_all_messages(spark, data_dir))


PEEK_TOPIC_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic_name, partition_no, msg_offset, received_at, decode(payload) AS payload_text,
    count(*) OVER (PARTITION BY topic_name, partition_no) AS partition_messages
FROM messages
QUALIFY row_number() OVER (PARTITION BY topic_name, partition_no ORDER BY msg_offset) <= 10
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each topic, since the streams do not fail on data loss.

    Returns one row per contiguous range of missing offsets. The arrival times of the messages before
    and after the gap indicate when the loss occurred.
    """
    return messages.offset_gaps(_all_messages(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic_name, partition_no, lag(msg_offset) OVER ordered + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER ordered - 1 AS missing_count,
    lag(received_at) OVER ordered AS before_at, received_at AS after_at
FROM messages
WINDOW ordered AS (PARTITION BY topic_name, partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each day's payload keys and flagging those the schema would drop.

    Returns one row per arrival date and top-level key, with its share of that day's messages.
    Undecodable payloads are counted under a null key.
    """
    return messages.key_drift(read_table(spark, data_dir, "raw_messages"))


PAYLOAD_KEY_DRIFT_SQL = f"""
WITH dated AS (
    SELECT received_at::DATE AS received_day, body,
        count(*) OVER (PARTITION BY received_at::DATE) AS day_messages
    FROM {sql.with_json_body("raw_messages")}),
keyed AS (
    SELECT *, unnest(if(body IS NULL, [NULL], list_distinct(json_keys(body)))) AS key_name FROM dated)
SELECT received_day, key_name, count(*) AS message_count, count(*) / day_messages AS day_share,
    coalesce(key_name IN {tuple(RAW_PAYLOAD.names)}, false) AS is_expected
FROM keyed GROUP BY received_day, key_name, day_messages
"""


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly ingestion latency for the raw topic.

    Latency is measured in seconds from a message's valid event time to its arrival, and clock skew
    can make it negative. The count and maximum are exact; percentiles are estimated with a sketch.
    """
    return messages.ingest_delays(read_table(spark, data_dir, "raw_messages"))


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three topics and record their message and byte counts per minute.

    Messages are bucketed by arrival time, regardless of when they are processed. An increase in
    ``undecodable_count`` indicates a faulty producer.
    """
    return run_monitor(
        scratch_system(spark, data_dir, "raw", "clean", "invalid"), monitors.throughput
    )


STREAM_TOPIC_THROUGHPUT_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic_name, date_trunc('minute', received_at) AS minute_start, count(*) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) - count(body) AS undecodable_count
FROM {sql.with_json_body("messages")} GROUP BY ALL
"""


def stream_health_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Run the core streams on all three topics and return metrics for each micro-batch.

    Simulates recovery from an outage by processing the backlog in roughly ``batches`` micro-batches.
    Returns one row per stream and batch with its size, duration, remaining backlog, state size, and
    latency from message arrival to output write. For recorded messages, that latency mostly reflects
    their age; ``delay_in_run_seconds`` covers only the time since the streams started.
    """
    work_dir = scratch_folder(spark, "backlog")
    (raw, raw_trigger), (clean, clean_trigger), (invalid, invalid_trigger) = (
        create_backlog_topic(
            read_table(spark, data_dir, name), work_dir / name, batches
        )
        for name in TOPIC_TABLES
    )
    triggers = Paces(
        archive=raw_trigger,
        split=raw_trigger,
        quarantine=invalid_trigger,
        amount_rule=clean_trigger,
        count_rule=clean_trigger,
    )
    settings = Settings(paces=triggers, names=scratch_catalog_names(work_dir))
    # The recorded clean and invalid topics are not derived from the recorded raw topic,
    # so the split stream writes to separate output topics.
    ingestion = System(work_dir / "intake", settings, raw=raw)
    detection = System(work_dir / "rules", settings, clean=clean, invalid=invalid)
    run_streams(
        ingestion.archiving(),
        ingestion.splitting(),
        *detection.detecting(),
        watcher=ingestion.health.record,
    )
    return ingestion.health.read()


def _all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.union_topics(
        {name: read_table(spark, data_dir, name) for name in TOPIC_TABLES}
    )
