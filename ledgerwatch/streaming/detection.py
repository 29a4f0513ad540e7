"""Streams that apply detection rules to live transactions and write the resulting alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwatch import vocabulary as words
from ledgerwatch.folders import Folder
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.times import utc_now
from ledgerwatch.operators import rules
from ledgerwatch.operators.baselines import baseline_deviations
from ledgerwatch.operators.frames import cached, union_all
from ledgerwatch.operators.lookup import semi_join_on_keys
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import Timeline, last_rows
from ledgerwatch.operators.transactions import (
    decode_raw,
    decode_routed,
    decode_usable_messages,
    with_event_watermark,
)
from ledgerwatch.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, record
from ledgerwatch.settings import DEFAULT_LIMITS, LIVE_TRIGGERS, Limits, TriggerConfig
from ledgerwatch.sources.stores import (
    STATE_COMPACTION_INTERVAL,
    BatchSink,
    MergingTable,
    SnapshotTable,
)
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe

MESSAGE_POSITION = record(partition_no=LONG, msg_offset=LONG)
MESSAGE_ALERT_BASE = record(
    MESSAGE_POSITION, transaction_id=TEXT, customer_id=TEXT, amount=DOUBLE
)

QUALITY_ALERT = record(
    MESSAGE_POSITION,
    fraud_type=TEXT,
    alert_level=TEXT,
    transaction_id=TEXT,
    customer_id=TEXT,
    received_at=TIMESTAMP,
)
PATTERN_ALERT = record(
    MESSAGE_ALERT_BASE, fraud_type=TEXT, history_mean=DOUBLE, history_sd=DOUBLE
)
DEVIATION_ALERT = record(MESSAGE_ALERT_BASE, z_score=DOUBLE)
BASELINE = record(customer_id=TEXT, usual_mean=DOUBLE, usual_sd=DOUBLE)
RECENT_AMOUNT = record(
    MESSAGE_POSITION, received_at=TIMESTAMP, customer_id=TEXT, amount=DOUBLE
)

ARRIVAL_ORDER = ("received_at", "partition_no", "msg_offset")


def amount_rule_stream(
    clean: Topic,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.amount_rule,
    limits: Limits = DEFAULT_LIMITS,
) -> Stream:
    """Emit one alert for each message whose amount exceeds the limit."""
    alerts_df = rules.high_amount(decode_routed(subscribe(clean, pace)), limits)
    return Stream(
        "amount_rule",
        _append_only_alert_writer(alerts_df, alerts),
        checkpoint,
        pace,
        clean,
    )


def count_rule_stream(
    clean: Topic,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.count_rule,
    limits: Limits = DEFAULT_LIMITS,
) -> Stream:
    """Count messages per customer and day, alerting in each batch where an updated count exceeds the limit.

    There is no watermark, so late data is always counted and state is never evicted. Use `CountedDays`
    to finalize old days instead.
    """
    alerts_df = rules.high_count_alerts(
        decode_routed(subscribe(clean, pace)), limits, clock=utc_now()
    )
    writer = _append_only_alert_writer(alerts_df, alerts).outputMode("update")
    return Stream("count_rule", writer, checkpoint, pace, clean)


def daily_amount_stream(
    clean: Topic,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.count_rule,
    limits: Limits = DEFAULT_LIMITS,
    lateness_days: float | None = None,
) -> Stream:
    """Keep an alert active while a customer's daily total exceeds the limit.

    A day can only have triggered an alert if the sum of its positive amounts exceeds the limit, so
    all other days are filtered out without querying the alert store.
    """
    transactions = with_event_watermark(
        decode_usable_messages(subscribe(clean, pace)), lateness_days, limits
    )
    gross_amount = money_sum(F.greatest("amount", F.lit(0.0)))
    daily_stats = rules.daily_stats(
        transactions, _day_window(lateness_days), gross_amount=gross_amount
    )
    candidate_conditions = {
        words.SUSPICIOUS_AMOUNT: F.col("gross_amount") > limits.daily_total
    }
    is_active = rules.daily_rule_conditions(limits)[words.SUSPICIOUS_AMOUNT]
    alert_updates = rules.alerts_from_daily_stats(
        daily_stats, candidate_conditions
    ).withColumn("is_withdrawn", ~is_active)
    writer = alert_updates.writeStream.outputMode("update").foreachBatch(alerts.write)
    return Stream("daily_amount_rule", writer, checkpoint, pace, clean)


def quality_stream(
    raw: Topic,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.split,
) -> Stream:
    """Emit one ``QUALITY_ALERT`` for each data quality rule that a raw message violates."""
    alerts_df = rules.row_alerts(
        decode_raw(subscribe(raw, pace, skip_lost=True)), words.QUALITY_RULES
    )
    writer = alerts_df.select(*QUALITY_ALERT.names).writeStream.foreachBatch(
        alerts.write
    )
    return Stream("quality_rules", writer, checkpoint, pace, raw)


def pattern_stream(
    clean: Topic,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.amount_rule,
    limits: Limits = DEFAULT_LIMITS,
) -> Stream:
    """Emit a ``PATTERN_ALERT`` for each amount that is an outlier against the customer's recent history.

    Batches must be processed in arrival order. Recent amounts are stored in a table alongside the
    checkpoint, because keyed state would send all of a batch's rows for a hot key to a single task.
    """
    select_recent = partial(
        last_rows, keys=["customer_id"], order=ARRIVAL_ORDER, count=limits.history
    )
    history_table = MergingTable(
        checkpoint / "recent_amounts",
        RECENT_AMOUNT,
        select_recent,
        STATE_COMPACTION_INTERVAL,
    )

    def detect_outliers(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            history_table.write(select_recent(batch_df), batch_id)
            amounts = union_all(
                [
                    batch_df,
                    semi_join_on_keys(
                        history_table.changes(before=batch_id), batch_df, "customer_id"
                    ),
                ]
            )
            timeline = Timeline.plan(
                sample_for_skew(batch_df), ["customer_id"], ARRIVAL_ORDER
            )
            outliers = rules.deviations(amounts, timeline, limits)
            alerts.write(outliers.where(F.col("batch_id").isNull()), batch_id)

    transactions = decode_usable_messages(subscribe(clean, pace))
    writer = transactions.select("transaction_id", *RECENT_AMOUNT.names).writeStream
    return Stream(
        "pattern_rule", writer.foreachBatch(detect_outliers), checkpoint, pace, clean
    )


def baseline_stream(
    clean: Topic,
    baselines: SnapshotTable,
    alerts: BatchSink,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.amount_rule,
    limits: Limits = DEFAULT_LIMITS,
) -> Stream:
    """Emit a ``DEVIATION_ALERT`` for each amount that is an outlier against the customer's stored ``BASELINE``.

    Each batch reads the latest baselines, so they can be refreshed while the stream runs.
    """

    def detect_outliers(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            baselines_df = semi_join_on_keys(baselines.read(), batch_df, "customer_id")
            alerts.write(baseline_deviations(batch_df, baselines_df, limits), batch_id)

    writer = (
        decode_usable_messages(subscribe(clean, pace))
        .select(*MESSAGE_ALERT_BASE.names)
        .writeStream
    )
    return Stream(
        "baseline_rule", writer.foreachBatch(detect_outliers), checkpoint, pace, clean
    )


def _append_only_alert_writer(
    alerts_df: DataFrame, alerts: BatchSink
) -> DataStreamWriter:
    return alerts_df.withColumn("is_withdrawn", F.lit(False)).writeStream.foreachBatch(
        alerts.write
    )


def _day_window(lateness_days: float | None) -> list[Column]:
    """Return the window grouping key needed to evict old state, or an empty list if there is no watermark."""
    return [F.window("event_time", "1 day")] if lateness_days else []
