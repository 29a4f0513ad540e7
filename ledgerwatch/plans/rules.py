"""Batch queries that apply the fraud rules to the transaction history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import scratch_folder
from ledgerwatch.jobs.backfill import backfill, store_alerts
from ledgerwatch.operators import alerts, configured, rules
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.plans import sql
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.tables import read_table
from ledgerwatch.vocabulary import ALL_RULES


def backfill_alerts_from_history(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Validate the history, quarantine invalid rows, and backfill alerts for both streaming rules.

    The alerts match those the streams would have raised. Count alerts use the day's latest
    transaction time instead of processing time, so reruns are deterministic.
    """
    history_df = read_table(spark, data_dir, "bank_transactions")
    return backfill(history_df, scratch_folder(spark, "backfill"), limits=limits).drop(
        "total_amount"
    )


BACKFILL_ALERTS_FROM_HISTORY_SQL = f"""
WITH {sql.HISTORY}, clean AS (SELECT * FROM history WHERE {sql.IS_CLEAN})
SELECT transaction_id, customer_id, transaction_type, amount, {sql.ALERT_CURRENCY},
    'HIGH_AMOUNT' AS fraud_type, txn_timestamp AS fraud_timestamp, txn_date,
    1::BIGINT AS transaction_count
FROM clean WHERE amount > 1e8
UNION ALL
SELECT 'DAILY_AGG', customer_id, 'MULTIPLE_TXNS', 0, 'IRR', 'HIGH_TRANSACTION_COUNT',
    max(txn_timestamp), txn_date, count(*)
FROM clean GROUP BY customer_id, txn_date HAVING count(*) > 100
"""


def customer_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-customer daily aggregates used by the daily rules.

    Returns the count, signed total and maximum amount of each day's usable transactions, along with
    the first and last transaction times.
    """
    return rules.daily_stats(
        filter_usable(read_table(spark, data_dir, "bank_transactions"))
    )


CUSTOMER_DAILY_STATS_SQL = f"WITH {sql.CUSTOMER_DAYS} SELECT * FROM days"


def suspicious_daily_amount_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Alert on customers whose daily total exceeds the threshold (100 million by default).

    The total is a signed sum of usable amounts, so several smaller transactions can trigger an alert
    and a same-day reversal can prevent one.
    """
    return rules.suspicious_amount(
        read_table(spark, data_dir, "bank_transactions"), limits
    ).select(
        "customer_id",
        "txn_day",
        "fraud_type",
        "alert_level",
        "transaction_count",
        "total_amount",
        "fraud_timestamp",
    )


SUSPICIOUS_DAILY_AMOUNT_ALERTS_SQL = f"""
WITH {sql.CUSTOMER_DAYS}
SELECT customer_id, txn_day, 'SUSPICIOUS_AMOUNT' AS fraud_type, 'HIGH' AS alert_level,
    transaction_count, total_amount, last_time::VARCHAR AS fraud_timestamp
FROM days WHERE total_amount > 1e8
"""


def pattern_anomaly_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Alert on amounts that are outliers relative to the customer's recent transactions.

    By default, an outlier is more than three standard deviations from the mean of the previous 20
    usable amounts. At least 10 prior amounts are required, and they must not all be equal.
    Timestamp ties are broken by transaction ID, then amount.
    """
    return rules.pattern_anomalies(
        read_table(spark, data_dir, "bank_transactions"), limits
    ).select(
        "transaction_id",
        "customer_id",
        "amount",
        "fraud_type",
        "fraud_timestamp",
        "history_mean",
        "history_sd",
    )


PATTERN_ANOMALY_ALERTS_SQL = f"""
WITH {sql.USABLE}
SELECT transaction_id, customer_id, amount, fraud_type, txn_timestamp AS fraud_timestamp,
    history_mean, history_sd
FROM {sql.select_pattern_anomalies("usable", "txn_time, transaction_id, amount")}
"""


def configured_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules configured in ``fraud_rules``, which can be updated without code changes.

    Each rule sets a threshold on the amount, daily count or daily total of usable transactions,
    optionally filtered by transaction type. Enabled rules that are invalid are logged and skipped.
    """
    return configured.configured_alerts(
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "fraud_rules"),
    )


CONFIGURED_RULE_ALERTS_SQL = f"""
WITH {sql.USABLE},
seen AS (
    SELECT * FROM fraud_rules AS setting JOIN usable
        ON coalesce(setting.transaction_type = usable.transaction_type, true)
    WHERE is_enabled AND isfinite(threshold))
SELECT rule_id, fraud_type, alert_level, customer_id, txn_day, transaction_id, amount AS metric_value
FROM seen WHERE metric_name = 'amount' AND amount > threshold
UNION ALL
SELECT rule_id, fraud_type, alert_level, customer_id, txn_day, 'DAILY_AGG',
    fsum(if(metric_name = 'daily_count', 1, amount)) AS metric_value
FROM seen WHERE metric_name IN ('daily_count', 'daily_total')
GROUP BY rule_id, fraud_type, alert_level, threshold, customer_id, txn_day
HAVING metric_value > threshold
"""


def detect_all_rule_families(
    spark: SparkSession,
    data_dir: str,
    chosen: Collection[str] = ALL_RULES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the ``chosen`` rules' alerts to one table and count alerts and customers per rule.

    All seven rules run by default. Data quality rules apply to every row, the amount and count rules
    to clean rows, and the daily amount and pattern rules to usable rows.
    """
    history_df = read_table(spark, data_dir, "bank_transactions")
    return alerts.rule_totals(
        store_alerts(history_df, scratch_folder(spark, "all_rules"), chosen, limits)
    )


DETECT_ALL_RULE_FAMILIES_SQL = f"""
WITH {sql.CUSTOMER_DAYS},
alerts (fraud_type, alert_level, customer_id) AS (
    SELECT 'MISSING_FIELD', 'MEDIUM', customer_id FROM history WHERE {sql.HAS_BLANK}
    UNION ALL
    SELECT 'INVALID_TYPE', 'MEDIUM', customer_id FROM history WHERE {sql.BAD_AMOUNT} OR {sql.BAD_TIME}
    UNION ALL
    SELECT 'NEGATIVE_AMOUNT', 'MEDIUM', customer_id FROM history WHERE amount < 0
    UNION ALL
    SELECT 'HIGH_AMOUNT', 'HIGH', customer_id FROM history WHERE {sql.IS_CLEAN} AND amount > 1e8
    UNION ALL
    SELECT 'HIGH_TRANSACTION_COUNT', 'HIGH', customer_id FROM history WHERE {sql.IS_CLEAN}
    GROUP BY customer_id, txn_date HAVING count(*) > 100
    UNION ALL
    SELECT 'SUSPICIOUS_AMOUNT', 'HIGH', customer_id FROM days WHERE total_amount > 1e8
    UNION ALL
    SELECT fraud_type, 'MEDIUM', customer_id
    FROM {sql.select_pattern_anomalies("usable", "txn_time, transaction_id, amount")})
SELECT fraud_type, alert_level, count(*) AS alert_count,
    count(DISTINCT customer_id) AS customer_count
FROM alerts GROUP BY ALL
"""
