"""Queries for tuning fraud rule thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import estimates, tuning
from ledgerwatch.plans import sql
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.tables import read_table


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    amounts: Sequence[int] = tuning.AMOUNT_THRESHOLDS,
    counts: Sequence[int] = tuning.COUNT_THRESHOLDS,
) -> DataFrame:
    """Count alerts and flagged customers for each rule at each candidate threshold.

    Evaluates the amount and daily amount rules at each value in ``amounts`` and the count rule at each
    value in ``counts``, so alert volume can be assessed before changing a threshold.
    """
    return tuning.threshold_sweep(
        read_table(spark, data_dir, "bank_transactions"), amounts, counts
    )


RULE_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CUSTOMER_DAYS},
measured (fraud_type, customer_id, figure) AS (
    SELECT 'HIGH_AMOUNT', customer_id, amount FROM usable
    UNION ALL SELECT 'SUSPICIOUS_AMOUNT', customer_id, total_amount FROM days
    UNION ALL SELECT 'HIGH_TRANSACTION_COUNT', customer_id, transaction_count FROM days),
trials AS (
    SELECT fraud_type, unit::BIGINT * unnest([25, 50, 100, 200, 400, 800]) AS threshold
    FROM (VALUES ('HIGH_AMOUNT', 1000000), ('SUSPICIOUS_AMOUNT', 1000000),
        ('HIGH_TRANSACTION_COUNT', 1)) AS units (fraud_type, unit))
SELECT trials.fraud_type, threshold, count(figure) AS alert_count,
    count(DISTINCT customer_id) AS customer_count
FROM trials LEFT JOIN measured ON measured.fraud_type = trials.fraud_type AND figure > threshold
GROUP BY ALL
"""


def rule_precision_recall(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute precision and recall for the three threshold rules against investigator labels.

    Only labelled transaction IDs are evaluated, using the latest label for each. A daily rule flags
    all usable transactions in a customer-day that exceeds its threshold.
    """
    return tuning.precision_recall(
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "fraud_labels"),
        limits,
    )


RULE_PRECISION_RECALL_SQL = f"""
WITH {sql.CUSTOMER_DAYS}, {sql.VERDICTS},
names AS (SELECT ['HIGH_AMOUNT', 'HIGH_TRANSACTION_COUNT', 'SUSPICIOUS_AMOUNT'] AS rule_names),
judged AS (
    SELECT verdict, unnest((FROM names)) AS fraud_type, unnest(
        [max(amount) > 1e8, max(transaction_count) > 100, max(total_amount) > 1e8]) AS flagged
    FROM usable JOIN verdicts USING (transaction_id) JOIN days USING (customer_id, txn_day)
    GROUP BY transaction_id, verdict)
SELECT fraud_type, count(*) FILTER (flagged AND verdict = 1) AS true_positives,
    count(*) FILTER (flagged AND verdict = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND verdict = 1) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM (SELECT unnest(rule_names) AS fraud_type FROM names) LEFT JOIN judged USING (fraud_type)
GROUP BY fraud_type
"""


def rule_overlap(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Measure overlap between the threshold rules to show how much coverage each one adds.

    Customer-days are grouped by the ``fraud_types`` they trigger. An empty list means that no rule
    fired.
    """
    return tuning.rule_overlap(read_table(spark, data_dir, "bank_transactions"), limits)


RULE_OVERLAP_SQL = f"""
WITH {sql.CUSTOMER_DAYS}
SELECT {sql.matching_condition_names({"HIGH_AMOUNT": "max_amount > 1e8", **sql.DAILY_RULES})} AS fraud_types,
    count(*) AS day_count, sum(transaction_count)::BIGINT AS transaction_count
FROM days GROUP BY 1
"""


def weekly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly amount drift per transaction type to detect stale thresholds and models.

    ``stability_index`` is the population stability index (PSI) relative to the previous week. Weeks
    start on Monday. By convention, below 0.1 is stable and above 0.25 indicates significant drift.
    """
    return tuning.amount_drift(read_table(spark, data_dir, "bank_transactions"))


WEEKLY_AMOUNT_DRIFT_SQL = f"""
WITH {sql.USABLE},
bands AS (
    SELECT transaction_type, date_trunc('week', txn_day)::DATE AS week_start,
        if(amount >= 1, round(2 * log10(amount)), -1) AS band, count(*) AS made
    FROM usable GROUP BY ALL),
paired AS (
    SELECT transaction_type, week_start, coalesce(made, 0) AS this_week, coalesce(earlier, 0) AS last_week
    FROM bands FULL JOIN (
        SELECT transaction_type, week_start + 7 AS week_start, band, made AS earlier FROM bands)
    USING (transaction_type, week_start, band)),
shares AS (
    SELECT *, (this_week + 0.5::DOUBLE) / sum(this_week + 0.5) OVER whole AS this_share,
        (last_week + 0.5::DOUBLE) / sum(last_week + 0.5) OVER whole AS last_share
    FROM paired WINDOW whole AS (PARTITION BY transaction_type, week_start))
SELECT transaction_type, week_start, sum(this_week)::BIGINT AS transaction_count,
    if(sum(last_week) > 0, sum((this_share - last_share) * ln(this_share / last_share)), NULL)
        AS stability_index
FROM shares GROUP BY transaction_type, week_start HAVING transaction_count > 0
"""


def repeat_inflated_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find daily alerts caused solely by duplicate transaction deliveries.

    Computes each daily rule's metric before and after deduplication, and returns both values where
    the threshold is exceeded only before deduplication.
    """
    return tuning.duplicate_induced_alerts(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


REPEAT_INFLATED_ALERTS_SQL = f"""
WITH {sql.USABLE},
weighed AS (
    SELECT customer_id, txn_day, is_first,
        unnest(['HIGH_TRANSACTION_COUNT', 'SUSPICIOUS_AMOUNT']) AS fraud_type,
        unnest([1, amount]) AS weight, unnest([100, 1e8]) AS allowed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {sql.CORE_COLUMNS}, amount_text) = 1 AS is_first FROM usable))
SELECT customer_id, txn_day, fraud_type, fsum(weight) AS delivered_value,
    fsum(weight) FILTER (is_first) AS distinct_value
FROM weighed GROUP BY customer_id, txn_day, fraud_type, allowed
HAVING delivered_value > allowed AND distinct_value <= allowed
"""


def high_amount_rate_cube(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute a cube of high-amount rates by transaction type, location and hour.

    Rolled-up dimensions are null in subtotal rows. The ``rollup_level`` grouping bitmask distinguishes
    these from missing locations: 4 for type, 2 for location and 1 for hour.
    """
    return tuning.high_amount_cube(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


HIGH_AMOUNT_RATE_CUBE_SQL = f"""
WITH {sql.USABLE}
SELECT grouping(transaction_type, txn_location, hour_of_day)::INT AS rollup_level,
    transaction_type, txn_location, hour_of_day, count(*) AS transaction_count,
    count(*) FILTER (amount > 1e8) AS high_amount_count,
    high_amount_count / transaction_count AS high_amount_rate
FROM (SELECT *, hour(txn_time)::INT AS hour_of_day FROM usable)
GROUP BY CUBE (transaction_type, txn_location, hour_of_day) HAVING count(*) > 0
"""


def approx_active_customers(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate distinct active and high-amount customers per day and per trailing seven-day window.

    Daily sketches are built in one pass over the usable transactions, then merged for each window.
    Estimates are usually within 2%; transaction counts are exact.
    """
    return estimates.active_customers(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate amount percentiles per transaction type to guide threshold selection.

    Percentiles of usable amounts are estimated with a sketch. The total transaction count and the
    count above the threshold are exact.
    """
    return estimates.amount_quantiles(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find customers and merchants that account for a large share of all transactions.

    These hot keys cause data skew in other jobs. Every key that appears in at least ``min_share`` of
    all rows, including invalid rows, is returned with its row count.
    """
    return estimates.heavy_hitters(
        read_table(spark, data_dir, "bank_transactions"), min_share
    )
