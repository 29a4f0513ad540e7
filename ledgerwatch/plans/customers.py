"""Customer and merchant analytics: risk profiles, balances, baselines and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import baselines, customers, networks
from ledgerwatch.plans import sql
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.tables import read_table


def customer_risk_profile(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build one risk profile row per customer from transactions, alerts and case outcomes.

    The three sources are full outer joined on customer id, and missing counts and totals default to
    zero. Blank ids are excluded, and only the current version of each case is counted.
    """
    return customers.risk_profiles(
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "alert_log"),
        read_table(spark, data_dir, "case_versions"),
        limits,
    )


CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {sql.USABLE}, {sql.CURRENT_CASES},
spent AS (
    SELECT customer_id, count(*) AS made, fsum(amount) AS total, count(DISTINCT txn_day) AS active,
        count(*) FILTER (amount > 1e8) AS high, max(txn_time) AS last_time
    FROM usable GROUP BY ALL),
alerted AS (SELECT customer_id, count(*) AS alerts FROM alert_log GROUP BY ALL),
examined AS (
    SELECT account_id AS customer_id, count(*) AS opened,
        count(*) FILTER (investigation_status = 'CONFIRMED') AS confirmed
    FROM cases GROUP BY ALL)
SELECT customer_id, coalesce(made, 0) AS transaction_count, coalesce(total, 0) AS total_amount,
    coalesce(active, 0) AS active_days, coalesce(high, 0) AS high_amount_count, last_time,
    coalesce(alerts, 0) AS past_alerts, coalesce(opened, 0) AS case_count,
    coalesce(confirmed, 0) AS confirmed_cases
FROM spent FULL JOIN alerted USING (customer_id) FULL JOIN examined USING (customer_id)
WHERE NOT {sql.is_blank("customer_id")}
"""


def merchant_risk_profile(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build one risk profile row per merchant, with its volume, high-amount count and fraud rate.

    ``fraud_share`` is computed over the ``judged_count`` usable transactions whose id has a fraud
    label, and is null if there are none.
    """
    history = read_table(spark, data_dir, "bank_transactions")
    return customers.merchant_profiles(
        history, read_table(spark, data_dir, "fraud_labels"), limits
    )


MERCHANT_RISK_PROFILE_SQL = f"""
WITH {sql.USABLE}, {sql.VERDICTS}
SELECT merchant, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    fsum(amount) AS total_amount, count(*) FILTER (amount > 1e8) AS high_amount_count,
    count(verdict) AS judged_count, avg(verdict) AS fraud_share
FROM usable LEFT JOIN verdicts USING (transaction_id) WHERE NOT {sql.is_blank("merchant")} GROUP BY merchant
"""


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full transaction history with a running net balance, for compliance.

    Deposits are credits, withdrawals and transfers are debits, and other types have no effect. Balances
    start at zero and are exact to the cent; transactions in the same second share the same balance.
    """
    return customers.running_balances(read_table(spark, data_dir, "bank_transactions"))


CUSTOMER_RUNNING_BALANCE_SQL = f"""
WITH {sql.USABLE},
entries AS (
    SELECT customer_id, transaction_id, txn_time,
        (CASE WHEN transaction_type = 'Deposit' THEN amount
            WHEN transaction_type IN ('Withdrawal', 'Transfer') THEN -amount
            ELSE 0 END)::VARCHAR::DECIMAL(28, 2) AS net_change
    FROM usable WHERE abs(amount) < 1e26)
SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY txn_time) AS balance FROM entries
"""


def trimmed_customer_baselines(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each customer's baseline amount without outliers, so past fraud cannot mask new fraud.

    Customers with at least ten usable amounts get up to ten iterations of sigma clipping. Each one
    drops the amounts more than three standard deviations from the mean of the remaining amounts.
    """
    return baselines.trimmed_baselines(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


_TRIMMING_PASS_SQL = """
kept_{next} AS MATERIALIZED (
    SELECT * FROM kept_{this} WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY min(amount) OVER customer = max(amount) OVER customer
        OR abs(amount - avg(amount) OVER customer) <= 3 * stddev_samp(amount) OVER customer)"""

TRIMMED_CUSTOMER_BASELINES_SQL = f"""
WITH {sql.USABLE},
kept_0 AS (
    SELECT customer_id, amount, count(*) OVER (PARTITION BY customer_id) AS all_count
    FROM usable QUALIFY all_count >= 10),
{sql.chain_ctes(_TRIMMING_PASS_SQL, 10)}
SELECT customer_id, count(*) AS kept_count, all_count - count(*) AS dropped_count,
    avg(amount) AS usual_mean, stddev_samp(amount) AS usual_sd
FROM kept_10 GROUP BY customer_id, all_count
"""


def linked_customer_groups(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect fraud rings: customers linked by high amounts at the same merchant in the same hour.

    Each group is a connected component of these links, identified by its lowest customer id.
    Customers without a link are excluded.
    """
    return networks.linked_groups(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


LINKED_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE {sql.USABLE},
visits AS (
    SELECT DISTINCT merchant, date_trunc('hour', txn_time) AS visited_at, customer_id
    FROM usable WHERE amount > 1e8 AND NOT {sql.is_blank("merchant")}),
links AS MATERIALIZED (
    SELECT DISTINCT one.customer_id, other.customer_id AS peer
    FROM visits AS one JOIN visits AS other USING (merchant, visited_at)
    WHERE one.customer_id <> other.customer_id),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT peer, origin FROM reached JOIN links USING (customer_id) WHERE origin < peer)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from customers with confirmed fraud to others who use the same merchants.

    Scores from 0 to 1 propagate over the customer-merchant graph for ten iterations. Each iteration
    weights the mean score of a customer's merchants at 85% and their own fraud label at 15%.
    """
    return networks.propagate_risk(
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "case_versions"),
    )


_SPREADING_STEP_SQL = """
scores_{next} AS MATERIALIZED (
    SELECT customer_id, base, 0.15 * base + 0.85 * avg(exposure) AS risk_score
    FROM (
        SELECT *, avg(risk_score) OVER (PARTITION BY merchant) AS exposure
        FROM links JOIN scores_{this} USING (customer_id))
    GROUP BY customer_id, base)"""

FRAUD_RISK_PROPAGATION_SQL = f"""
WITH {sql.USABLE}, {sql.CURRENT_CASES},
links AS MATERIALIZED (
    SELECT DISTINCT customer_id, merchant FROM usable WHERE NOT {sql.is_blank("merchant")}),
scores_0 AS (
    SELECT *, base AS risk_score FROM (
        SELECT DISTINCT customer_id, (EXISTS (
            FROM cases WHERE account_id = customer_id AND investigation_status = 'CONFIRMED'
        ))::DOUBLE AS base
        FROM links)),
{sql.chain_ctes(_SPREADING_STEP_SQL, 10)}
SELECT customer_id, base = 1 AS is_confirmed, risk_score FROM scores_10
"""
