"""Queries that store, audit and monitor the alert log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import alerts
from ledgerwatch.plans import sql
from ledgerwatch.plans.scratch import write_and_read_back
from ledgerwatch.sources.tables import read_table

VOLUMES_FIRST = date(2024, 1, 29)
VOLUMES_LAST = date(2024, 9, 30)


def store_alerts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts sorted by time and rule, so time-range queries can skip most files.

    The files cover non-overlapping ranges. The returned table contains every row of the log.
    """
    return write_and_read_back(
        alerts.sorted_by_time(read_table(spark, data_dir, "alert_log")), "sorted_alerts"
    )


STORE_ALERTS_SORTED_SQL = "SELECT * EXCLUDE (batch_id) FROM alert_log"


def replace_alert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each alert to a table, keeping the log as the audit trail.

    Log rows are deduplicated by rule, customer, transaction and day. The row with the highest
    batch id is kept, and ``version_count`` holds the number of versions.
    """
    return write_and_read_back(
        alerts.latest_versions(read_table(spark, data_dir, "alert_log")),
        "current_alerts",
    )


REPLACE_ALERT_VERSIONS_SQL = """
SELECT * EXCLUDE (batch_id), batch_id, count(*) OVER alert AS version_count
FROM (SELECT *, left(fraud_timestamp, 10) AS alert_day FROM alert_log)
WINDOW alert AS (PARTITION BY fraud_type, customer_id, transaction_id, alert_day)
QUALIFY row_number() OVER (
    alert ORDER BY batch_id DESC, fraud_timestamp DESC, amount DESC, transaction_type DESC,
        currency DESC) = 1
"""


def alert_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and new alerts written per rule and batch.

    An alert is new in the first batch that wrote it, so a replay appears as batches with many writes
    and no new alerts. ``written_so_far`` is the rule's running total.
    """
    return alerts.batch_audit(read_table(spark, data_dir, "alert_log"))


ALERT_BATCH_AUDIT_SQL = """
SELECT fraud_type, batch_id, count(*) AS alerts_written, count(*) FILTER (place = 1) AS new_alerts,
    (sum(count(*)) OVER (PARTITION BY fraud_type ORDER BY batch_id))::BIGINT AS written_so_far
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fraud_type, customer_id, transaction_id, left(fraud_timestamp, 10)
        ORDER BY batch_id) AS place
    FROM alert_log)
GROUP BY fraud_type, batch_id
"""


def alert_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    first: date = VOLUMES_FIRST,
    last: date = VOLUMES_LAST,
) -> DataFrame:
    """Count daily alerts per rule and flag spikes against the trailing four-week average.

    Every day from ``first`` to ``last`` has a row, including days with no alerts. ``baseline`` is the
    daily mean over the previous 28 days, and a spike is a count above twice the baseline.
    """
    return alerts.volume_spikes(read_table(spark, data_dir, "alert_log"), first, last)


ALERT_VOLUME_SPIKES_SQL = f"""
WITH dated AS (
    SELECT fraud_type, {sql.ALERT_DATE} AS day FROM alert_log WHERE day IS NOT NULL),
calendar AS (
    SELECT fraud_type, unnest(
        generate_series(DATE '{VOLUMES_FIRST}', DATE '{VOLUMES_LAST}', INTERVAL 1 DAY))::DATE AS alert_date
    FROM (SELECT DISTINCT fraud_type FROM dated))
SELECT fraud_type, alert_date, count(*) FILTER (day = alert_date) AS daily_count,
    count(*) FILTER (alert_date - day BETWEEN 1 AND 28) / 28 AS baseline,
    daily_count > 2 * baseline AS is_spike
FROM calendar JOIN dated USING (fraud_type) GROUP BY fraud_type, alert_date
"""
