"""Daily count rule for long-running jobs: a watermark finalizes old days, and late data is retained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import is_finite
from ledgerwatch.functions.times import DAY, epoch_seconds, utc_now
from ledgerwatch.operators.frames import cached, union_all
from ledgerwatch.operators.lookup import semi_join_on_keys
from ledgerwatch.operators.rules import with_daily_alert_fields
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import MAX, Timeline
from ledgerwatch.operators.transactions import (
    decode_routed,
    is_from_future,
    with_txn_time,
)
from ledgerwatch.schemas import DATE, LONG, TEXT, TIMESTAMP, record
from ledgerwatch.settings import DEFAULT_LIMITS, LIVE_TRIGGERS, Limits, TriggerConfig
from ledgerwatch.sources.stores import STATE_COMPACTION_INTERVAL, BatchLog, BatchSink
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe
from ledgerwatch.streaming.tables import LATE_MESSAGE, TOTALS, LiveTable
from ledgerwatch.vocabulary import HIGH_TRANSACTION_COUNT

COUNTED = "counted"
DAY_OUTCOME = record(record(customer_id=TEXT, txn_day=DATE, outcome=TEXT), TOTALS)
EXCLUDED_MESSAGE = record(LATE_MESSAGE, outcome=TEXT)

# Maximum event time seen so far, in epoch seconds, effective for messages from ``received_at`` onward.
_EVENT_TIME_PROGRESS = record(received_at=TIMESTAMP, newest=LONG)


class CountedDays(LiveTable):
    """Message counts per customer, day and ``outcome``. Each message gets the first matching outcome:

    - ``unusable``: the message has no customer ID or no valid event time;
    - ``future``: its event time is too far ahead of its arrival time, so it must not advance the watermark;
    - ``late``: its day ended at or before the watermark, which lags the maximum event time of earlier arrivals;
    - ``counted``.

    Uncounted messages are stored in ``set_aside``. Spark's built-in watermark advances once per batch and
    silently drops late rows. This one is computed per message, so results are independent of batch
    boundaries and restarts as long as arrival order is preserved. It needs only two rows of state, and
    finalized days are never read again.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(
            folder, DAY_OUTCOME, _added_up, STATE_COMPACTION_INTERVAL, _sort_by_day
        )
        self.set_aside = BatchLog(folder / "set_aside", EXCLUDED_MESSAGE)
        self.clock = BatchLog(folder / "clock", _EVENT_TIME_PROGRESS)

    def stream(
        self,
        clean: Topic,
        alerts: BatchSink,
        lateness_days: float,
        pace: TriggerConfig = LIVE_TRIGGERS.count_rule,
        limits: Limits = DEFAULT_LIMITS,
    ) -> Stream:
        """Build a stream that counts ``clean`` messages and alerts whenever an updated daily count exceeds the limit."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                classified_df = _with_outcome(
                    self._with_newest(batch_df, batch_id), lateness_days, limits
                )
            delta_cols = {
                "transaction_count": F.lit(1),
                "total_amount": F.when(is_finite("amount"), F.col("amount")),
            }
            deltas = checkpointed(_added_up(classified_df.withColumns(delta_cols)))
            self.set_aside.write(
                classified_df.where(F.col("outcome") != COUNTED), batch_id
            )
            alerts.write(
                self._alerts(
                    deltas.where(F.col("outcome") == COUNTED), batch_id, limits
                ),
                batch_id,
            )
            self.write(deltas, batch_id)

        messages = with_txn_time(decode_routed(subscribe(clean, pace))).select(
            *LATE_MESSAGE.names, "txn_time", "txn_day"
        )
        is_plausible = F.col("customer_id").isNotNull() & ~is_from_future(limits)
        writer = messages.withColumn(
            "is_plausible", is_plausible
        ).writeStream.foreachBatch(process_batch)
        return Stream("count_rule", writer, self.checkpoint, pace, clean)

    def _with_newest(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``newest``, the maximum plausible event time among messages that arrived strictly earlier."""
        effective_from = (
            F.col("received_at") + F.expr("INTERVAL 1 MICROSECOND")
        ).alias("received_at")
        event_times = batch_df.where("is_plausible").select(
            effective_from, epoch_seconds("txn_time").alias("reading")
        )
        previous_state = self.clock.read_previous(batch_id)
        events = union_all(
            [
                batch_df,
                event_times,
                previous_state.select("received_at", F.col("newest").alias("reading")),
            ]
        )
        events = events.withColumn("topic", F.lit(0))
        timeline = Timeline.plan(sample_for_skew(events), ["topic"], ["received_at"])
        events = checkpointed(timeline.running(events, "newest", MAX, F.col("reading")))
        # Keep two rows of state, because the next batch may start at this batch's last arrival timestamp.
        max_event_times = (
            events.where(F.col("reading").isNotNull())
            .select(*_EVENT_TIME_PROGRESS.names)
            .distinct()
        )
        self.clock.write(
            max_event_times.orderBy(F.desc("received_at")).limit(2), batch_id
        )
        return events.where(F.col("reading").isNull())

    def _alerts(self, deltas: DataFrame, batch_id: int, limits: Limits) -> DataFrame:
        first_day = F.lit(deltas.agg(F.min("txn_day").cast("string")).first()[0]).cast(
            "date"
        )
        previous_totals = self.changes(before=batch_id).where(
            F.col("txn_day") >= first_day
        )
        daily_totals = _added_up(
            union_all(
                [
                    deltas,
                    semi_join_on_keys(
                        previous_totals, deltas, "customer_id", "txn_day", "outcome"
                    ),
                ]
            )
        )
        alert_cols = {
            "fraud_type": F.lit(HIGH_TRANSACTION_COUNT),
            "fraud_timestamp": utc_now().cast("string"),
            "txn_date": F.col("txn_day").cast("string"),
            "is_withdrawn": F.lit(False),
        }
        return with_daily_alert_fields(
            daily_totals.where(
                F.col("transaction_count") > limits.daily_count
            ).withColumns(alert_cols)
        )


def _with_outcome(
    messages: DataFrame, lateness_days: float, limits: Limits
) -> DataFrame:
    day_end = (F.unix_date("txn_day").cast("bigint") + 1) * DAY
    outcome = (
        F.when(F.col("customer_id").isNull() | F.col("txn_time").isNull(), "unusable")
        .when(is_from_future(limits), "future")
        .when(day_end <= F.col("newest") - lateness_days * DAY, "late")
        .otherwise(COUNTED)
    )
    return messages.withColumn("outcome", outcome)


def _sort_by_day(days: DataFrame) -> DataFrame:
    return days.orderBy("txn_day", "customer_id")


def _added_up(shares: DataFrame) -> DataFrame:
    return shares.groupBy("customer_id", "txn_day", "outcome").agg(
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("total_amount").alias("total_amount"),
    )
