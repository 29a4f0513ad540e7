"""The seven standard alert reports. Sorts use tie-breakers to keep results deterministic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import distinct_estimate, distinct_sketch
from ledgerwatch.functions.fields import parse_leading_date
from ledgerwatch.vocabulary import HIGH_AMOUNT, HIGH_TRANSACTION_COUNT


def type_share(alerts: DataFrame) -> DataFrame:
    """Return each rule's alert count and percentage of all alerts, highest count first."""
    counts = alerts.groupBy("fraud_type").agg(F.count("*").alias("alert_count"))
    # There is only one row per rule, so a single task can sum and sort them.
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("alert_count"), *counts.columns))
    )
    rules = counts.coalesce(1).agg(
        ranked.alias("rules"), F.sum("alert_count").alias("total")
    )
    percentage = F.bround(F.col("alert_count") * 100 / F.col("total"), 2).alias(
        "percentage"
    )
    return rules.select(F.inline("rules"), "total").select(*counts.columns, percentage)


def top_customers(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most alerts, each with the rules that they broke."""
    customers = alerts.groupBy("customer_id").agg(
        F.count("*").alias("alert_count"),
        F.sort_array(F.collect_set("fraud_type")).alias("fraud_types"),
    )
    return customers.orderBy(F.desc("alert_count"), "customer_id").limit(k)


def amount_histogram(alerts: DataFrame, k: int = 15) -> DataFrame:
    """Count high-amount alerts by nearest million (half to even) and return the ``k`` highest buckets."""
    amount_bucket = F.rint(F.col("amount") / 1_000_000).alias("amount_million")
    high_amount_alerts = alerts.where(F.col("fraud_type") == HIGH_AMOUNT)
    counts = high_amount_alerts.groupBy(amount_bucket).agg(
        F.count("*").alias("alert_count")
    )
    return counts.orderBy(F.desc("amount_million")).limit(k)


def type_breakdown(alerts: DataFrame) -> DataFrame:
    """Return the alert count and mean amount by transaction type and rule, highest count first."""
    groups = alerts.groupBy("transaction_type", "fraud_type").agg(
        F.count("*").alias("alert_count"), F.avg("amount").alias("avg_amount")
    )
    return groups.orderBy(F.desc("alert_count"), "transaction_type", "fraud_type")


def multi_rule_customers(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by alert count who triggered both the amount and count rules."""
    customers = alerts.groupBy("customer_id").agg(
        F.count_if(F.col("fraud_type") == HIGH_AMOUNT).alias("high_amount_count"),
        F.count_if(F.col("fraud_type") == HIGH_TRANSACTION_COUNT).alias(
            "high_count_count"
        ),
        F.count("*").alias("total_alerts"),
    )
    flagged_by_both = customers.where(
        (F.col("high_amount_count") > 0) & (F.col("high_count_count") > 0)
    )
    return flagged_by_both.orderBy(F.desc("total_alerts"), "customer_id").limit(k)


def summary(alerts: DataFrame, exact: bool = False) -> DataFrame:
    """Summarize all alerts in one row. The mean includes the zero amounts of daily alerts.

    The distinct customer count is estimated from a sketch unless ``exact`` is set, which shuffles all ids.
    """
    customer_id = F.col("customer_id")
    customer_count = (
        F.count_distinct(customer_id)
        if exact
        else distinct_estimate(distinct_sketch(customer_id))
    )
    return alerts.agg(
        customer_count.alias("unique_customers"),
        F.count("*").alias("total_alerts"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def daily_trend(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent alert counts by day and rule. Unparseable dates sort last."""
    timestamped = alerts.where(F.col("fraud_timestamp") != "")
    grouped = timestamped.groupBy(
        parse_leading_date("fraud_timestamp").alias("alert_date"), "fraud_type"
    )
    counts = grouped.agg(F.count("*").alias("daily_count"))
    return counts.orderBy(
        F.desc("alert_date"), F.desc("daily_count"), "fraud_type"
    ).limit(k)


STANDING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "alert_type_share": type_share,
    "top_alerted_customers": top_customers,
    "high_amount_histogram": amount_histogram,
    "alert_type_breakdown": type_breakdown,
    "multi_rule_customers": multi_rule_customers,
    "alert_summary": summary,
    "daily_alert_trend": daily_trend,
}
