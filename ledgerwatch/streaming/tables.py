"""Tables maintained by streaming queries. Each class defines a table and the stream that writes to it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.times import MINUTE
from ledgerwatch.operators import behaviour, messages
from ledgerwatch.operators.cases import current_cases
from ledgerwatch.operators.frames import cached, greatest_per_key
from ledgerwatch.operators.transactions import decode_usable_messages
from ledgerwatch.schemas import (
    CASE_VERSION,
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    TRANSACTION,
    record,
)
from ledgerwatch.settings import DEFAULT_LIMITS, LIVE_TRIGGERS, Limits, TriggerConfig
from ledgerwatch.sources.parquet import stream_parquet
from ledgerwatch.sources.stores import BatchLog, MergingTable
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe

TOTALS = record(transaction_count=LONG, total_amount=DOUBLE)
VELOCITY_WINDOW = record(
    record(customer_id=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP), TOTALS
)
SESSION = record(
    record(customer_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP), TOTALS
)
CLOSED_DAY = record(
    record(customer_id=TEXT, txn_day=DATE),
    TOTALS,
    late_count=LONG,
    over_count_limit=BOOLEAN,
)
LATE_MESSAGE = record(
    TRANSACTION, partition_no=LONG, msg_offset=LONG, received_at=TIMESTAMP
)
TOPIC_MINUTE = record(
    topic_name=TEXT,
    minute_start=TIMESTAMP,
    message_count=LONG,
    payload_bytes=LONG,
    undecodable_count=LONG,
)


class LiveTable(MergingTable):
    """A table whose folder also holds its stream's checkpoint, so both are deleted together."""

    @property
    def checkpoint(self) -> Folder:
        return self.log.folder / "_checkpoint"


class CaseTable(LiveTable):
    """The latest version of each case. Stale and duplicate versions are ignored."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, CASE_VERSION, current_cases)

    def stream(
        self, source_folder: Folder, trigger: TriggerConfig = LIVE_TRIGGERS.monitors
    ) -> Stream:
        """Build the stream that upserts case versions from new Parquet files in ``source_folder``."""

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            self.write(current_cases(batch_df), batch_id)

        writer = stream_parquet(source_folder, CASE_VERSION).writeStream.foreachBatch(
            upsert
        )
        return Stream("cases", writer, self.checkpoint, trigger)


class VelocityTable(LiveTable):
    """Ten-minute windows in which a customer exceeded the transaction count limit."""

    def __init__(self, folder: Folder) -> None:
        keep_latest = partial(
            greatest_per_key, keys=["customer_id", "window_start"], order=["batch_id"]
        )
        super().__init__(folder, VELOCITY_WINDOW, keep_latest)

    def stream(
        self,
        clean_topic: Topic,
        trigger: TriggerConfig = LIVE_TRIGGERS.monitors,
        limits: Limits = DEFAULT_LIMITS,
        lateness_days: float | None = None,
    ) -> Stream:
        """Build the stream that counts transactions per window, evicting state older than ``lateness_days``."""
        windows = behaviour.velocity_windows(
            decode_usable_messages(subscribe(clean_topic, trigger)),
            limits,
            lateness_days,
        )
        writer = windows.writeStream.outputMode("update").foreachBatch(self.write)
        return Stream("velocity", writer, self.checkpoint, trigger, clean_topic)


class SessionTable(LiveTable):
    """Activity sessions per customer. A late message may extend a session or merge two.

    Spark's session windows can do that only by emitting every session in every batch. Instead,
    each micro-batch is sessionised on its own, and the table merges overlapping or adjacent sessions.
    """

    def __init__(self, folder: Folder, gap_seconds: int = 30 * MINUTE) -> None:
        super().__init__(
            folder, SESSION, partial(behaviour.merge_sessions, gap_seconds=gap_seconds)
        )
        self.gap_seconds = gap_seconds

    def stream(
        self, clean_topic: Topic, trigger: TriggerConfig = LIVE_TRIGGERS.monitors
    ) -> Stream:
        """Build the stream that sessionises the usable messages from ``clean_topic``."""

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            self.write(behaviour.sessions(batch_df, self.gap_seconds), batch_id)

        transactions = decode_usable_messages(subscribe(clean_topic, trigger))
        writer = transactions.select("customer_id", "txn_time", "amount").writeStream
        return Stream(
            "sessions",
            writer.foreachBatch(upsert),
            self.checkpoint,
            trigger,
            clean_topic,
        )


class DailyCloseTable(LiveTable):
    """Daily totals per customer, finalised ``grace_days`` after the day ends.

    Messages that arrive after that only increment ``late_count`` and are written to ``late_messages``.
    Lateness depends only on a message's event time and arrival time, and each micro-batch writes
    partial aggregates to the table, so no streaming state is needed.
    """

    def __init__(
        self,
        folder: Folder,
        late_folder: Folder,
        grace_days: int = 1,
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        super().__init__(folder, CLOSED_DAY, self._added_up)
        self.late_messages = BatchLog(late_folder, LATE_MESSAGE)
        self.grace_days = grace_days
        self.limits = limits

    def stream(
        self, clean_topic: Topic, trigger: TriggerConfig = LIVE_TRIGGERS.monitors
    ) -> Stream:
        """Build the stream that aggregates the usable messages from ``clean_topic`` into daily totals."""
        is_late = (
            F.date_diff(F.col("received_at").cast("date"), "txn_day") > self.grace_days
        )
        increments = {
            "transaction_count": (~is_late).cast("int"),
            "total_amount": F.when(is_late, 0.0).otherwise(F.col("amount")),
            "late_count": is_late.cast("int"),
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.late_messages.write(batch_df.where(is_late), batch_id)
                self.write(self._added_up(batch_df.withColumns(increments)), batch_id)

        transactions = decode_usable_messages(subscribe(clean_topic, trigger)).select(
            *LATE_MESSAGE.names, "txn_day"
        )
        writer = transactions.writeStream.foreachBatch(write_batch)
        return Stream("daily_close", writer, self.checkpoint, trigger, clean_topic)

    def _added_up(self, increments_df: DataFrame) -> DataFrame:
        return increments_df.groupBy("customer_id", "txn_day").agg(
            F.sum("transaction_count").alias("transaction_count"),
            money_sum("total_amount").alias("total_amount"),
            F.sum("late_count").alias("late_count"),
            (F.sum("transaction_count") > self.limits.daily_count).alias(
                "over_count_limit"
            ),
        )


class ThroughputTable(LiveTable):
    """Message and byte counts per topic and minute."""

    def __init__(self, folder: Folder) -> None:
        keep_latest = partial(
            greatest_per_key, keys=["topic_name", "minute_start"], order=["batch_id"]
        )
        super().__init__(folder, TOPIC_MINUTE, keep_latest)

    def stream(
        self,
        topics: Mapping[str, Topic],
        trigger: TriggerConfig = LIVE_TRIGGERS.monitors,
    ) -> Stream:
        """Build a single stream that reads all ``topics``, using the mapping's keys as topic names."""
        topic_dfs = {
            name: topic.read_stream(trigger.max_messages)
            for name, topic in sorted(topics.items())
        }
        writer = messages.throughput(
            messages.union_topics(topic_dfs)
        ).writeStream.outputMode("update")
        return Stream(
            "throughput", writer.foreachBatch(self.write), self.checkpoint, trigger
        )
