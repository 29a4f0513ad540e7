"""Streaming rules, run over the recorded topics until all messages are consumed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed, scratch_folder
from ledgerwatch.functions.times import timestamp_ntz_literal
from ledgerwatch.jobs import monitors
from ledgerwatch.jobs.system import System
from ledgerwatch.operators.frames import union_all
from ledgerwatch.plans import sql
from ledgerwatch.plans.scratch import run_monitor, run_monitor_in_chunks, scratch_system
from ledgerwatch.schemas import ALERT
from ledgerwatch.settings import DEFAULT_LIMITS, ALL_AVAILABLE_NOW, Limits, Settings
from ledgerwatch.sources.alert_stores import AlertStore, FolderAlertStore
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming import drills
from ledgerwatch.streaming.lateness import COUNTED
from ledgerwatch.streaming.replay import replay
from ledgerwatch.vocabulary import HIGH_AMOUNT, HIGH_TRANSACTION_COUNT

FIRST_READING_AT = datetime(2024, 12, 28, 15)


def detect_fraud_stream(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the fraud detection job (quarantine and both rules), and return the stored alerts.

    Each clean message above the amount limit raises a HIGH_AMOUNT alert. Each customer and date above
    the count limit raises one HIGH_TRANSACTION_COUNT alert, stamped with the processing time and
    upserted by later batches. Invalid messages are quarantined and raise no alerts.
    """
    system = scratch_system(spark, data_dir, "clean", "invalid", limits=limits)
    system.run(*system.detecting())
    return system.alerts.current().drop("total_amount")


# SQL equivalent of detect_fraud_stream, with null in place of the processing time on count alerts.
LIVE_ALERTS_WITHOUT_CLOCK_SQL = f"""
WITH {sql.CLEAN}
SELECT transaction_id, customer_id, transaction_type, amount, {sql.ALERT_CURRENCY},
    'HIGH_AMOUNT' AS fraud_type, txn_timestamp AS fraud_timestamp, txn_date,
    1::BIGINT AS transaction_count
FROM clean WHERE amount > 1e8
UNION ALL
SELECT 'DAILY_AGG', customer_id, 'MULTIPLE_TXNS', 0, 'IRR', 'HIGH_TRANSACTION_COUNT', NULL, txn_date, count(*)
FROM clean WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY customer_id, txn_date HAVING count(*) > 100
"""


def resume_count_rule_after_stop(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Stop the count rule halfway through the clean topic, resume it, and return its alerts.

    This simulates a deployment or an outage. Running counts are restored from the checkpoint, so the
    alerts match those of an uninterrupted run.
    """
    alerts = _count_alerts_after_runs(spark, data_dir, runs=2, limits=limits).current()
    return alerts.select("customer_id", "txn_date", "fraud_type", "transaction_count")


RESUME_COUNT_RULE_AFTER_STOP_SQL = f"""
WITH {sql.CLEAN}
SELECT customer_id, txn_date, 'HIGH_TRANSACTION_COUNT' AS fraud_type, count(*) AS transaction_count
FROM clean WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY customer_id, txn_date HAVING count(*) > 100
"""


def stream_count_alert_updates(
    spark: SparkSession,
    data_dir: str,
    batches: int = 4,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return all count alert versions: one per batch that updated a customer-day above the limit.

    This is the audit trail for the current alerts. Each version has the running count, its
    ``batch_id`` and that batch's processing time.
    """
    versions = _count_alerts_after_runs(spark, data_dir, batches, limits).log()
    return versions.select(*ALERT.names, "txn_date", "transaction_count", "batch_id")


def deliver_alerts_after_sink_failure(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Deliver the high-amount alerts despite a sink failure, and return the stored alerts.

    This simulates an alert store outage: a batch fails after its rows are written, and the job is
    restarted. The store ends up with exactly one alert per message above the limit.
    """
    work_dir = scratch_folder(spark, "sink_failure")
    store = FolderAlertStore(work_dir / "alerts")
    messages = read_table(spark, data_dir, "clean_messages")
    drills.fail_and_restart(messages, store.sink(HIGH_AMOUNT), work_dir, limits=limits)
    return store.current().select(*ALERT.names)


DELIVER_ALERTS_AFTER_SINK_FAILURE_SQL = f"""
WITH {sql.CLEAN}
SELECT transaction_id, customer_id, transaction_type, amount, {sql.ALERT_CURRENCY},
    'HIGH_AMOUNT' AS fraud_type, txn_timestamp AS fraud_timestamp
FROM clean WHERE amount > 1e8
"""


def serve_live_alert_table(
    spark: SparkSession,
    data_dir: str,
    first_reading_at: datetime = FIRST_READING_AT,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Expose the live alerts as a catalog view, and take three snapshots with plain SQL.

    The first snapshot covers the messages received before ``first_reading_at``. The second follows a
    compaction and the remaining messages, with one batch written twice. The third follows another
    compaction. Each counts the latest version of every alert once, aggregated by rule and customer.
    """
    work_dir = scratch_folder(spark, "served_alerts")
    messages = read_table(spark, data_dir, "clean_messages")
    store = FolderAlertStore(work_dir / "alerts", view=work_dir.name)
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(first_reading_at)
    snapshot_sql = """SELECT :number AS reading_no, fraud_type, customer_id, count(*) AS alert_count,
        sum(transaction_count) AS transaction_count, max(amount) AS max_amount
        FROM IDENTIFIER(:view) GROUP BY fraud_type, customer_id"""
    snapshot_points = drills.compact_while_serving(
        messages.where(is_before_cutoff),
        messages.where(~is_before_cutoff),
        store,
        work_dir,
        limits,
    )
    return union_all(
        checkpointed(
            spark.sql(snapshot_sql, args={"number": snapshot_no, "view": store.view})
        )
        for snapshot_no, _ in enumerate(snapshot_points, 1)
    )


SERVE_LIVE_ALERT_TABLE_SQL = f"""
WITH {sql.CLEAN},
seen AS (SELECT *, unnest(if(received_at < '{FIRST_READING_AT}', [1, 2, 3], [2, 3])) AS reading_no FROM clean),
alerts (reading_no, fraud_type, customer_id, messages, amount) AS (
    SELECT reading_no, 'HIGH_AMOUNT', customer_id, 1, amount FROM seen WHERE amount > 1e8
    UNION ALL
    SELECT reading_no, 'HIGH_TRANSACTION_COUNT', customer_id, count(*), 0
    FROM seen WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY reading_no, customer_id, txn_date HAVING count(*) > 100)
SELECT reading_no, fraud_type, customer_id, count(*) AS alert_count, sum(messages)::BIGINT AS transaction_count,
    max(amount) AS max_amount
FROM alerts GROUP BY ALL
"""


def stream_count_rule_with_lateness(
    spark: SparkSession,
    data_dir: str,
    lateness_days: float = 1,
    batches: int = 2,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the count rule with a watermark, and count all messages by customer, day and outcome.

    A message is ``counted``, or excluded as ``unusable``, ``future`` or ``late``. It is late if its day
    ended at least ``lateness_days`` before the maximum event time previously received. The stream is
    restarted between ``batches``. ``is_alert`` flags the days whose counted messages exceed the limit.
    """
    work_dir = scratch_folder(spark, "system")
    topic = FolderTopic(work_dir / "feed")
    system = System(
        work_dir,
        Settings(limits, ALL_AVAILABLE_NOW, lateness_days=lateness_days),
        clean=topic,
    )
    for _ in replay(
        read_table(spark, data_dir, "clean_messages"),
        "received_at",
        topic.folder,
        batches,
    ):
        system.run(system.counting())
    count = F.col("transaction_count")
    is_alert = (F.col("outcome") == COUNTED) & (count > limits.daily_count)
    return system.counted_days.read().select(
        "customer_id",
        "txn_day",
        "outcome",
        count.alias("message_count"),
        is_alert.alias("is_alert"),
    )


STREAM_COUNT_RULE_WITH_LATENESS_SQL = f"""
WITH {sql.CLEAN},
checked AS (
    SELECT *, CASE WHEN customer_id IS NULL OR txn_time IS NULL THEN 'unusable'
        WHEN txn_time > received_at + INTERVAL 1 HOUR THEN 'future' END AS fault
    FROM clean),
marks AS (
    SELECT received_at, max(max(txn_time) FILTER (fault IS NULL)) OVER (
        ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOURS AS watermark
    FROM checked GROUP BY received_at)
SELECT customer_id, txn_day, outcome, count(*) AS message_count, outcome = 'counted' AND count(*) > 100 AS is_alert
FROM (
    SELECT *, coalesce(fault, if(txn_day + INTERVAL 1 DAY <= watermark, 'late', 'counted')) AS outcome
    FROM checked JOIN marks USING (received_at))
GROUP BY customer_id, txn_day, outcome
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise data-quality alerts from the raw topic, each with its message's partition and offset.

    A message gets one alert for each of MISSING_FIELD, INVALID_TYPE and NEGATIVE_AMOUNT that
    applies. This reads the raw topic because the split discards the text of an unparseable amount.
    """
    return run_monitor(scratch_system(spark, data_dir, "raw"), monitors.quality).drop(
        "batch_id"
    )


STREAM_QUALITY_ALERTS_SQL = f"""
WITH {sql.RAW}
SELECT partition_no, msg_offset, unnest({sql.matching_condition_names(sql.QUALITY_RULES)}) AS fraud_type,
    'MEDIUM' AS alert_level, transaction_id, customer_id, received_at
FROM raw
"""


def stream_daily_amount_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the daily amount rule as a stream, and return the alerts not retracted by a reversal.

    An alert stays active while the customer's signed daily total exceeds the limit, and is updated
    as messages arrive. The stream is stopped and resumed once during the run.
    """
    return run_monitor_in_chunks(
        spark, data_dir, monitors.daily_amounts, limits=limits
    ).select(
        "customer_id",
        F.col("txn_date").cast("date").alias("txn_day"),
        "fraud_type",
        "transaction_count",
        "total_amount",
        "fraud_timestamp",
    )


STREAM_DAILY_AMOUNT_ALERTS_SQL = f"""
WITH {sql.LIVE}
SELECT customer_id, txn_day, 'SUSPICIOUS_AMOUNT' AS fraud_type, count(*) AS transaction_count,
    fsum(amount) AS total_amount, max(txn_timestamp) AS fraud_timestamp
FROM live GROUP BY customer_id, txn_day HAVING total_amount > 1e8
"""


def stream_daily_close(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Finalize each customer's daily totals after a one-day grace period, excluding late messages.

    Reported totals must not change afterwards. A message that arrives 48 hours or more after the
    start of its day only increments ``late_count`` and is written to a late-message table.
    """
    return run_monitor(
        scratch_system(spark, data_dir, "clean", limits=limits), monitors.daily_close
    )


STREAM_DAILY_CLOSE_SQL = f"""
WITH {sql.LIVE}
SELECT customer_id, txn_day, count(*) FILTER (NOT is_late) AS transaction_count,
    fsum(if(is_late, 0, amount)) AS total_amount, count(*) FILTER (is_late) AS late_count,
    transaction_count > 100 AS over_count_limit
FROM (SELECT *, received_at >= txn_day + INTERVAL 48 HOURS AS is_late FROM live)
GROUP BY customer_id, txn_day
"""


def stream_pattern_anomalies(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Alert on amounts that deviate sharply from the customer's most recently received amounts.

    This applies the pattern rule in arrival order rather than event-time order. The stream is stopped
    and resumed once during the run, and each customer's last twenty amounts are restored from state.
    """
    return run_monitor_in_chunks(
        spark, data_dir, monitors.patterns, limits=limits
    ).drop("batch_id")


STREAM_PATTERN_ANOMALIES_SQL = f"""
WITH {sql.LIVE}
SELECT partition_no, msg_offset, transaction_id, customer_id, amount, fraud_type,
    history_mean, history_sd
FROM {sql.select_pattern_anomalies("live", "received_at, partition_no, msg_offset")}
"""


def stream_velocity_windows(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Alert on customers with more than ten transactions in ten minutes.

    This detects a burst much earlier than the daily count rule. Event-time windows slide every
    five minutes, and overlapping windows each produce a row.
    """
    return run_monitor(
        scratch_system(spark, data_dir, "clean", limits=limits), monitors.velocity
    )


STREAM_VELOCITY_WINDOWS_SQL = f"""
WITH {sql.LIVE}
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS transaction_count, fsum(amount) AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, txn_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM live)
GROUP BY customer_id, window_start HAVING count(*) > 10
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's streaming transactions into session windows.

    This lets investigators see a burst as one event. A gap of more than 30 minutes in event time ends
    a session, and a late message may extend a session or merge two.
    """
    return run_monitor(scratch_system(spark, data_dir, "clean"), monitors.sessions)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {sql.LIVE},
marked AS (
    SELECT *, txn_time > lag(txn_time) OVER (PARTITION BY customer_id ORDER BY txn_time)
        + INTERVAL 30 MINUTES AS is_start
    FROM live),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY customer_id ORDER BY txn_time) AS spell
    FROM marked)
SELECT customer_id, min(txn_time) AS session_start, max(txn_time) AS session_end,
    count(*) AS transaction_count, fsum(amount) AS total_amount
FROM numbered GROUP BY customer_id, spell
"""


def stream_baseline_deviations(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check streaming transactions against each customer's historical baseline.

    A message raises an alert with its ``z_score`` if its amount is more than three standard deviations
    from the customer's mean. Customers with fewer than ten stored amounts or zero variance are skipped.
    """
    system = scratch_system(spark, data_dir, "clean", limits=limits)
    monitors.store_baselines(system, read_table(spark, data_dir, "bank_transactions"))
    return run_monitor(system, monitors.deviations).drop("batch_id")


STREAM_BASELINE_DEVIATIONS_SQL = f"""
WITH {sql.USABLE}, {sql.LIVE},
usual AS (
    SELECT customer_id, avg(amount) AS usual_mean, stddev_samp(amount) AS usual_sd
    FROM usable GROUP BY ALL HAVING count(*) >= 10 AND min(amount) < max(amount))
SELECT partition_no, msg_offset, transaction_id, customer_id, amount,
    (amount - usual_mean) / usual_sd AS z_score
FROM live JOIN usual USING (customer_id) WHERE abs(amount - usual_mean) > 3 * usual_sd
"""


def _count_alerts_after_runs(
    spark: SparkSession, data_dir: str, runs: int, limits: Limits
) -> AlertStore:
    work_dir = scratch_folder(spark, "count_rule")
    store = FolderAlertStore(work_dir / "alerts")
    messages = read_table(spark, data_dir, "clean_messages")
    drills.stop_and_resume(
        messages, store.sink(HIGH_TRANSACTION_COUNT), work_dir, runs, limits
    )
    return store
