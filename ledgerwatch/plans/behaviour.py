"""Behavioural fraud rules over each customer's transaction history."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import behaviour
from ledgerwatch.plans import sql
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.tables import read_table


def rolling_day_count_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect customers with more than 100 transactions in a rolling 24-hour window.

    The daily rule misses bursts that span midnight. Returns one row per customer and day with a
    breach, containing the first breach time, the peak rolling count and the calendar-day count.
    """
    return behaviour.rolling_day_counts(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


ROLLING_DAY_COUNT_ALERTS_SQL = f"""
WITH {sql.USABLE},
counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY customer_id ORDER BY txn_time
        RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW) AS rolling
    FROM usable)
SELECT customer_id, txn_day, max(rolling) AS peak_count,
    min(txn_time) FILTER (rolling > 100) AS first_breach, count(*) AS day_count
FROM counted GROUP BY ALL HAVING peak_count > 100
"""


def just_under_limit_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect structuring: three or more amounts just under the limit within 72 hours.

    Splitting a payment is a simple way to evade the amount rule. Amounts from 90% to 100% of the limit
    qualify. Returns one row per customer and timestamp that completes such a sequence.
    """
    return behaviour.just_under_limit(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


JUST_UNDER_LIMIT_ALERTS_SQL = f"""
WITH {sql.USABLE}
SELECT DISTINCT ON (customer_id, txn_time) customer_id, txn_time AS alert_time,
    count(*) OVER recent AS transaction_count, fsum(amount) OVER recent AS total_amount,
    min(txn_time) OVER recent AS first_time
FROM usable WHERE amount BETWEEN 9e7 AND 1e8
WINDOW recent AS (
    PARTITION BY customer_id ORDER BY txn_time
    RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND CURRENT ROW)
QUALIFY transaction_count >= 3
"""


def quick_outflow_alerts(
    spark: SparkSession, data_dir: str, min_deposit: float = 10_000_000
) -> DataFrame:
    """Detect large deposits that are withdrawn or transferred within an hour.

    Each withdrawal or transfer is matched to the customer's latest deposit as of that time. An alert
    fires if the deposit is at least ``min_deposit`` and the outflow is 90% to 100% of it.
    """
    return behaviour.quick_outflows(
        read_table(spark, data_dir, "bank_transactions"), min_deposit
    )


QUICK_OUTFLOW_ALERTS_SQL = f"""
WITH {sql.USABLE},
deposits AS (
    SELECT * FROM usable WHERE transaction_type = 'Deposit'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, txn_time ORDER BY amount DESC, transaction_id DESC) = 1),
paired AS MATERIALIZED (
    SELECT outflow.customer_id, outflow.transaction_id, outflow.amount, outflow.txn_time,
        deposits.transaction_id AS deposit_id, deposits.amount AS deposit_amount,
        date_diff('second', deposits.txn_time, outflow.txn_time) AS gap_seconds
    FROM usable AS outflow ASOF JOIN deposits
        ON outflow.customer_id = deposits.customer_id AND outflow.txn_time >= deposits.txn_time
    WHERE outflow.transaction_type IN ('Withdrawal', 'Transfer'))
SELECT * FROM paired
WHERE deposit_amount >= 1e7 AND gap_seconds <= 3600
    AND amount * 10 >= deposit_amount * 9 AND amount <= deposit_amount
"""


def location_change_alerts(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Detect accounts used in two different locations within ten minutes.

    Each usable transaction with a location is compared with the customer's previous one. Locations
    are trimmed and compared case-insensitively.
    """
    return behaviour.location_changes(
        read_table(spark, data_dir, "bank_transactions"), within_seconds
    )


LOCATION_CHANGE_ALERTS_SQL = f"""
WITH {sql.USABLE},
visits AS (
    SELECT customer_id, transaction_id, txn_time, lower(trim(txn_location, ' ')) AS town
    FROM usable WHERE NOT {sql.is_blank("txn_location")})
SELECT *, lag(transaction_id) OVER ordered AS previous_id, lag(town) OVER ordered AS previous_town,
    date_diff('second', lag(txn_time) OVER ordered, txn_time) AS gap_seconds
FROM visits
WINDOW ordered AS (PARTITION BY customer_id ORDER BY txn_time, transaction_id, town)
QUALIFY town <> previous_town AND gap_seconds <= 600
"""


def dormant_account_alerts(
    spark: SparkSession, data_dir: str, idle_days: int = 30
) -> DataFrame:
    """Detect accounts reactivated after 30 days of inactivity and summarize their first 24 hours.

    Returns one row per reactivation with the idle duration and the count and total of usable
    transactions in the next 24 hours. A new customer's first transaction is not a reactivation.
    """
    return behaviour.dormant_accounts(
        read_table(spark, data_dir, "bank_transactions"), idle_days
    )


DORMANT_ACCOUNT_ALERTS_SQL = f"""
WITH {sql.USABLE},
wakings AS (
    SELECT customer_id, txn_time AS woke_at,
        lag(txn_time) OVER (PARTITION BY customer_id ORDER BY txn_time) AS last_seen
    FROM usable QUALIFY woke_at >= last_seen + INTERVAL 30 DAYS)
SELECT customer_id, woke_at, last_seen, date_diff('second', last_seen, woke_at) // 86400 AS idle_days,
    count(*) AS transaction_count, fsum(amount) AS total_amount
FROM wakings JOIN usable USING (customer_id)
WHERE txn_time >= woke_at AND txn_time < woke_at + INTERVAL 1 DAY
GROUP BY ALL
"""
