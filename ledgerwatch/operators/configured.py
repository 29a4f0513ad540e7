"""Evaluate threshold rules defined in a settings table (``schemas.RULE_SETTING``)."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import is_finite
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.vocabulary import DAILY_TRANSACTION_ID

log = logging.getLogger(__name__)

ROW_METRIC = "amount"
DAILY_METRICS = ("daily_count", "daily_total")

_ALL_TYPES = "all"


def configured_alerts(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one alert per enabled rule and transaction or customer-day that exceeds its threshold.

    Rules are joined as data rather than compiled into the plan, so any number of rules takes two scans.
    Enabled rules that are invalid are skipped with a warning.
    """
    for rule in invalid_rules(settings).toLocalIterator():
        log.warning(
            "rule %d (%s) is skipped: %s", rule.rule_id, rule.fraud_type, rule.problem
        )
    valid_rules = settings.where(
        F.col("is_enabled") & _rule_validation_error().isNull()
    ).select(
        "rule_id",
        "fraud_type",
        "alert_level",
        "metric_name",
        "threshold",
        _transaction_type_join_key().alias("scope"),
    )
    rules = LookupTable(valid_rules, "metric_name", "scope")
    daily_scopes = (
        valid_rules.where(F.col("metric_name") != ROW_METRIC).select("scope").distinct()
    )
    scoped = filter_usable(records).withColumn(
        "scope", F.explode(F.array(F.lit(_ALL_TYPES), _transaction_type_join_key()))
    )
    row_metrics = scoped.withColumns(
        {"metric_name": F.lit(ROW_METRIC), "metric_value": F.col("amount")}
    )
    daily_metrics = (
        LookupTable(daily_scopes, "scope")
        .attach(scoped)
        .groupBy("customer_id", "txn_day", "scope")
        .agg(
            F.count("*").alias("daily_count"), money_sum("amount").alias("daily_total")
        )
        .unpivot(
            ["customer_id", "txn_day", "scope"],
            DAILY_METRICS,
            "metric_name",
            "metric_value",
        )
        .withColumn("transaction_id", F.lit(DAILY_TRANSACTION_ID))
    )
    return _filter_above_thresholds(row_metrics, rules).unionByName(
        _filter_above_thresholds(daily_metrics, rules)
    )


def invalid_rules(settings: DataFrame) -> DataFrame:
    """Return enabled rules that fail validation, with the reason in ``problem``."""
    enabled_rules = settings.where("is_enabled").withColumn(
        "problem", _rule_validation_error()
    )
    return enabled_rules.where(F.col("problem").isNotNull()).select(
        "rule_id", "fraud_type", "problem"
    )


def _rule_validation_error() -> Column:
    is_known_metric = (
        F.col("metric_name").isin(ROW_METRIC, *DAILY_METRICS).eqNullSafe(True)
    )
    return F.when(~is_known_metric, "unknown metric").when(
        ~is_finite("threshold"), "no finite threshold"
    )


def _transaction_type_join_key() -> Column:
    """Build a join key from the transaction type, mapping null to the wildcard key for all types."""
    return F.coalesce(F.concat(F.lit("="), "transaction_type"), F.lit(_ALL_TYPES))


def _filter_above_thresholds(metrics: DataFrame, rules: LookupTable) -> DataFrame:
    matched = rules.attach(metrics)
    return matched.where(F.col("metric_value") > F.col("threshold")).select(
        "rule_id",
        "fraud_type",
        "alert_level",
        "customer_id",
        "txn_day",
        "transaction_id",
        "metric_value",
    )
