"""Customer and merchant risk profiles, and customer account statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import is_blank
from ledgerwatch.operators import rules
from ledgerwatch.operators.cases import STATUS, current_cases
from ledgerwatch.operators.frames import union_all
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import SUM, Timeline
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.operators.tuning import latest_verdicts
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.vocabulary import CONFIRMED, DEPOSIT, OUTFLOW_TYPES

# Statement amounts have two decimal places and up to 26 integer digits.
MONEY = "decimal(28,2)"
MONEY_BOUND = 1e26


def risk_profiles(
    records: DataFrame,
    alerts: DataFrame,
    case_versions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate transactions, past alerts and cases into one row per customer.

    The three sources are unioned and then aggregated, so join fan-out cannot inflate the totals.
    """
    high_amount_count = F.count_if(rules.is_high_amount(limits))
    daily_stats = rules.daily_stats(
        filter_usable(records), high_amount_count=high_amount_count
    )
    cases = current_cases(case_versions, "account_id", STATUS)
    facts = union_all(
        [
            daily_stats,
            alerts.select("customer_id", F.lit(True).alias("is_alert")),
            cases.withColumnRenamed("account_id", "customer_id"),
        ]
    )
    return (
        facts.where(~is_blank("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
            F.zeroifnull(money_sum("total_amount")).alias("total_amount"),
            F.count("txn_day").alias("active_days"),
            F.zeroifnull(F.sum("high_amount_count")).alias("high_amount_count"),
            F.max("last_time").alias("last_time"),
            F.count("is_alert").alias("past_alerts"),
            F.count("case_id").alias("case_count"),
            F.count_if(F.col(STATUS) == CONFIRMED).alias("confirmed_cases"),
        )
    )


def merchant_profiles(
    records: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate usable transactions and their latest verdicts into one row per merchant."""
    merchant_records = records.where(~is_blank("merchant"))
    return (
        filter_usable(
            LookupTable(latest_verdicts(labels), "transaction_id").attach(
                merchant_records, "left"
            )
        )
        .groupBy("merchant")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum("amount").alias("total_amount"),
            F.count_if(rules.is_high_amount(limits)).alias("high_amount_count"),
            F.count("verdict").alias("judged_count"),
            F.avg("verdict").alias("fraud_share"),
        )
    )


def running_balances(records: DataFrame) -> DataFrame:
    """Return each usable transaction with the customer's exact balance as of the end of that second."""
    amount = F.col("amount")
    txn_type = F.col("transaction_type")
    signed_amount = (
        F.when(txn_type == DEPOSIT, amount)
        .when(txn_type.isin(*OUTFLOW_TYPES), -amount)
        .otherwise(0.0)
    )
    net_change = signed_amount.cast(MONEY).alias("net_change")

    def to_ledger_entries(df: DataFrame) -> DataFrame:
        in_range = filter_usable(df).where(F.abs(amount) < MONEY_BOUND)
        return in_range.select("customer_id", "transaction_id", "txn_time", net_change)

    timeline = Timeline.plan(
        to_ledger_entries(sample_for_skew(records)), ["customer_id"], ["txn_time"]
    )
    return timeline.running(
        to_ledger_entries(records), "balance", SUM, F.col("net_change")
    )
