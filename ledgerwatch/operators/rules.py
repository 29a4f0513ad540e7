"""Fraud detection and data quality rules.

Every rule returns its input columns plus those of ``schemas.ALERT_DETAIL`` and ``alert_level``.
All rules except the pattern rule support both batch and streaming DataFrames.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch import vocabulary as words
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.conditions import any_of, matching_condition_names
from ledgerwatch.functions.fields import is_blank, is_finite, parse_time
from ledgerwatch.operators.frames import (
    explode_matching_conditions,
    sorted_aggregate,
    union_all,
)
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import Timeline
from ledgerwatch.operators.transactions import (
    has_null,
    normalize,
    split,
    filter_usable,
    with_txn_time,
)
from ledgerwatch.schemas import ALERT_DETAIL, CORE_FIELDS
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

CUSTOMER_DAY_KEY = ("customer_id", "txn_date")


def alert_level() -> Column:
    """Return HIGH for amount and count rules, and MEDIUM for pattern and data quality rules."""
    return F.when(F.col("fraud_type").isin(*words.HIGH_LEVEL_RULES), "HIGH").otherwise(
        "MEDIUM"
    )


def detect_fraud(
    records: DataFrame,
    rules: Collection[str] = words.ALL_RULES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return alerts for the selected rules, keeping duplicates. Rules of the same kind share one scan."""
    if not rules or set(rules) - set(words.ALL_RULES):
        raise ValueError(f"choose one or more rules from {', '.join(words.ALL_RULES)}")
    row_rules = [
        rule for rule in (words.HIGH_AMOUNT, *words.QUALITY_RULES) if rule in rules
    ]
    daily_rules = [rule for rule in words.DAILY_RULES if rule in rules]
    alerts = []
    if row_rules:
        alerts.append(row_alerts(records, row_rules, limits))
    if daily_rules:
        alerts.append(daily_rule_alerts(records, daily_rules, limits))
    if words.PATTERN_ANOMALY in rules:
        alerts.append(pattern_anomalies(records, limits))
    return union_all(df.select(*ALERT_DETAIL.names, "alert_level") for df in alerts)


def row_alerts(
    records: DataFrame, rules: Sequence[str], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one alert per record and violated row-level rule (high amount or data quality)."""
    condition_builders = {
        words.HIGH_AMOUNT: lambda: ~has_null() & is_high_amount(limits),
        words.MISSING_FIELD: lambda: any_of(missing_fields().values()),
        words.INVALID_TYPE: lambda: any_of(mistyped_fields().values()),
        words.NEGATIVE_AMOUNT: is_negative_amount,
    }
    conditions = {rule: condition_builders[rule]() for rule in rules}
    return _with_transaction_alert_fields(
        explode_matching_conditions(normalize(records), "fraud_type", conditions)
    )


def is_high_amount(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the amount exceeds the limit. Always true for NaN."""
    return F.col("amount") > limits.amount


def is_negative_amount() -> Column:
    return F.col("amount") < 0


def missing_fields() -> dict[str, Column]:
    """Map each core field to a condition that is true when the field is blank."""
    return {
        name: is_blank("amount_text" if name == "amount" else name)
        for name in CORE_FIELDS
    }


def mistyped_fields() -> dict[str, Column]:
    """Return per-field conditions for a non-finite amount or invalid timestamp, ignoring blanks."""
    return {
        "amount": ~is_blank("amount_text") & ~is_finite("amount"),
        "txn_timestamp": ~is_blank("txn_timestamp")
        & parse_time("txn_timestamp").isNull(),
    }


def missing_field_alerts(records: DataFrame) -> DataFrame:
    """Alert on each record with blank core fields, listing them in ``missing_fields``."""
    annotated = normalize(records).withColumn(
        "missing_fields", matching_condition_names(missing_fields())
    )
    return row_alerts(annotated, [words.MISSING_FIELD])


def invalid_type_alerts(records: DataFrame) -> DataFrame:
    """Alert on each record with a malformed amount or timestamp, listing the fields in ``bad_fields``."""
    annotated = normalize(records).withColumn(
        "bad_fields", matching_condition_names(mistyped_fields())
    )
    return row_alerts(annotated, [words.INVALID_TYPE])


def high_amount(clean: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Alert on each transaction above the amount limit. Expects validated input."""
    over_limit = clean.where(is_high_amount(limits))
    return _with_transaction_alert_fields(
        over_limit.withColumn("fraud_type", F.lit(words.HIGH_AMOUNT))
    )


def high_count_alerts(
    clean: DataFrame, limits: Limits = DEFAULT_LIMITS, clock: Column | None = None
) -> DataFrame:
    """Alert on each customer and date above the transaction count limit. Expects validated input.

    The alert timestamp is ``clock`` if given, or else the day's latest transaction time for reproducibility.
    """
    keyed = clean.where(
        F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull()
    )
    alert_timestamp = F.max("txn_timestamp") if clock is None else clock.cast("string")
    stats = keyed.groupBy(*CUSTOMER_DAY_KEY).agg(
        F.count("*").alias("transaction_count"),
        money_sum(F.when(is_finite("amount"), F.col("amount"))).alias("total_amount"),
        alert_timestamp.alias("fraud_timestamp"),
    )
    over_limit = stats.where(F.col("transaction_count") > limits.daily_count)
    return with_daily_alert_fields(
        over_limit.withColumn("fraud_type", F.lit(words.HIGH_TRANSACTION_COUNT))
    )


def daily_stats(
    transactions: DataFrame,
    extra_keys: Sequence[Column] = (),
    **extra_aggregates: Column,
) -> DataFrame:
    """Aggregate usable ``transactions`` by customer and day, as input for the daily rules.

    Pass an event-time window in ``extra_keys`` so that a streaming query can evict state for old days.
    ``extra_aggregates`` adds named aggregate columns.
    """
    return transactions.groupBy("customer_id", "txn_day", *extra_keys).agg(
        F.count("*").alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
        *[value.alias(name) for name, value in extra_aggregates.items()],
    )


def daily_rule_conditions(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Map each daily rule to its violation condition on a `daily_stats` row."""
    return {
        words.HIGH_TRANSACTION_COUNT: F.col("transaction_count") > limits.daily_count,
        words.SUSPICIOUS_AMOUNT: F.col("total_amount") > limits.daily_total,
    }


def alerted_days(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return customer-days whose usable records violate daily rules, listed in ``fraud_types``."""
    conditions = daily_rule_conditions(limits)
    violations = daily_stats(filter_usable(records)).where(any_of(conditions.values()))
    return violations.select(
        "customer_id",
        "txn_day",
        matching_condition_names(conditions).alias("fraud_types"),
    )


def alerts_from_daily_stats(
    stats: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one alert per `daily_stats` row and matching rule condition."""
    alerts = explode_matching_conditions(stats, "fraud_type", conditions)
    time_columns = {"txn_date": F.col("txn_day"), "fraud_timestamp": F.col("last_time")}
    return with_daily_alert_fields(
        alerts.withColumns({name: c.cast("string") for name, c in time_columns.items()})
    )


def suspicious_amount(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Alert on each customer and day whose signed total exceeds the daily limit."""
    rule = words.SUSPICIOUS_AMOUNT
    return alerts_from_daily_stats(
        daily_stats(filter_usable(records)), {rule: daily_rule_conditions(limits)[rule]}
    )


def daily_rule_alerts(
    records: DataFrame, rules: Sequence[str], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the results of `high_count_alerts` and `suspicious_amount` in a single scan.

    The count rule covers all clean transactions of a date, the amount rule only the usable ones. Each alert
    takes the maximum timestamp string of those transactions. A string max forces a sort-based aggregate,
    so it is deferred until only the violating days and the invalid timestamps remain.
    """
    is_daily_total = F.col("invalid_time").isNull()
    is_violation = any_of(
        (F.col("fraud_type") == rule) & condition
        for rule, condition in daily_rule_conditions(limits).items()
    )
    stats = sorted_aggregate(
        _daily_rule_metrics(records, rules).where(
            F.when(is_daily_total, is_violation).otherwise(
                F.col("transaction_count") > 0
            )
        ),
        [*CUSTOMER_DAY_KEY, "fraud_type"],
        *[
            F.max(F.when(is_daily_total, F.col(name))).alias(name)
            for name in ("transaction_count", "total_amount")
        ],
        F.max(F.coalesce("invalid_time", F.col("last_time").cast("string"))).alias(
            "fraud_timestamp"
        ),
    )
    return with_daily_alert_fields(stats.where(is_violation))


def pattern_anomalies(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Alert on each amount that is an outlier against the customer's preceding amounts in time order."""
    order = ["txn_time", "transaction_id", "amount"]
    timeline = Timeline.plan(
        filter_usable(sample_for_skew(records)), ["customer_id"], order
    )
    return _with_transaction_alert_fields(
        deviations(filter_usable(records), timeline, limits)
    )


def deviations(amounts: DataFrame, timeline: Timeline, limits: Limits) -> DataFrame:
    """Return pattern rule violations over ``timeline``, with their rolling mean and standard deviation."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        history_window = window.rowsBetween(-limits.history, -1)
        return {
            "has_history": F.lag("amount", limits.min_history).over(window).isNotNull(),
            "history_mean": F.avg("amount").over(history_window),
            "history_sd": F.stddev_samp("amount").over(history_window),
        }

    stddev = F.col("history_sd")
    is_outlier = (
        F.abs(F.col("amount") - F.col("history_mean")) > limits.deviations * stddev
    )
    with_stats = timeline.look_back(amounts, limits.history, build_rolling_stats)
    outliers = with_stats.where(F.col("has_history") & (stddev > 0) & is_outlier).drop(
        "has_history"
    )
    return outliers.withColumn("fraud_type", F.lit(words.PATTERN_ANOMALY))


def with_daily_alert_fields(daily_alerts: DataFrame) -> DataFrame:
    """Add the alert level and placeholder transaction fields to customer-day alerts."""
    return daily_alerts.withColumns(
        {
            "transaction_id": F.lit(words.DAILY_TRANSACTION_ID),
            "transaction_type": F.lit(words.DAILY_TRANSACTION_TYPE),
            "amount": F.lit(0.0),
            "currency": F.lit(words.DEFAULT_CURRENCY),
            "alert_level": alert_level(),
        }
    )


def _daily_rule_metrics(records: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Compute each daily rule's metrics per customer-day, plus a subtotal for each ``invalid_time``."""
    has_valid_time = F.col("txn_time").isNotNull()
    rule_filters = {
        words.HIGH_TRANSACTION_COUNT: F.lit(True),
        words.SUSPICIOUS_AMOUNT: is_finite("amount") & has_valid_time,
    }

    def build_metrics(rule: str) -> Column:
        is_included = rule_filters[rule]
        return F.struct(
            F.lit(rule).alias("fraud_type"),
            F.count_if(is_included).alias("transaction_count"),
            money_sum(F.when(is_included & is_finite("amount"), F.col("amount"))).alias(
                "total_amount"
            ),
            F.max(F.when(is_included, F.col("txn_time"))).alias("last_time"),
        )

    clean, _ = split(records)
    groups = F.when(has_valid_time, F.array(F.lit(None))).otherwise(
        F.array(F.lit(None), "txn_timestamp")
    )
    grouped = (
        with_txn_time(clean)
        .withColumn("invalid_time", F.explode(groups))
        .groupBy(*CUSTOMER_DAY_KEY, "invalid_time")
    )
    by_rule = grouped.agg(F.array(*map(build_metrics, rules)).alias("by_rule"))
    return by_rule.select(*CUSTOMER_DAY_KEY, "invalid_time", F.inline("by_rule"))


def _with_transaction_alert_fields(transactions: DataFrame) -> DataFrame:
    """Add the fields of a transaction-level alert, filling in a missing amount or currency with defaults."""
    currency = F.col("currency")
    return transactions.withColumns(
        {
            "amount": F.coalesce("amount", F.lit(0.0)),
            "currency": F.when(currency != "", currency).otherwise(
                words.DEFAULT_CURRENCY
            ),
            "fraud_timestamp": F.col("txn_timestamp"),
            "transaction_count": F.lit(1).cast("bigint"),
            "total_amount": F.col("amount"),
            "alert_level": alert_level(),
        }
    )
