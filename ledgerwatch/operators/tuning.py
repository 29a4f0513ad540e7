"""Fraud rule evaluation: threshold sweeps, precision and recall, drift and alert distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import vocabulary as words
from ledgerwatch.functions.aggregates import money_sum, sum_where
from ledgerwatch.functions.conditions import matching_condition_names
from ledgerwatch.operators import rules
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.quality import distinct_records
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

COUNT_THRESHOLDS = (25, 50, 100, 200, 400, 800)
AMOUNT_THRESHOLDS = tuple(
    millions * 1_000_000 for millions in (25, 50, 100, 200, 400, 800)
)


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest decided ``verdict`` per transaction id (1 = fraud, 0 = genuine); ties resolve to fraud."""
    last_fraud_at, last_genuine_at = (
        F.max(F.when(F.col("is_fraud") == value, F.col("labelled_at")))
        for value in (1, 0)
    )
    is_fraud = F.coalesce(last_fraud_at >= last_genuine_at, last_fraud_at.isNotNull())
    decided_df = labels.where(F.col("is_fraud").isin(0, 1))
    return decided_df.groupBy("transaction_id").agg(
        is_fraud.cast("int").alias("verdict")
    )


def threshold_sweep(
    records: DataFrame,
    amounts: Sequence[int] = AMOUNT_THRESHOLDS,
    counts: Sequence[int] = COUNT_THRESHOLDS,
) -> DataFrame:
    """Count alerts and alerted customers for the three threshold rules at each candidate threshold.

    Each candidate is a column in the same aggregation, so adding candidates does not multiply rows.
    """
    amount_aggs = {
        f"above_{i}": F.count_if(F.col("amount") > limit)
        for i, limit in enumerate(amounts)
    }
    day_total = F.col("total_amount")
    day_count = F.col("transaction_count")
    candidates = [
        *[
            (words.HIGH_AMOUNT, limit, F.sum(name))
            for name, limit in zip(amount_aggs, amounts)
        ],
        *[
            (words.SUSPICIOUS_AMOUNT, limit, F.count_if(day_total > limit))
            for limit in amounts
        ],
        *[
            (words.HIGH_TRANSACTION_COUNT, limit, F.count_if(day_count > limit))
            for limit in counts
        ],
    ]
    customer_alerts_df = (
        rules.daily_stats(filter_usable(records), **amount_aggs)
        .groupBy("customer_id")
        .agg(
            *[
                alert_count.alias(f"trial_{i}")
                for i, (_, _, alert_count) in enumerate(candidates)
            ]
        )
    )
    candidate_metrics = [
        F.struct(
            F.lit(rule).alias("fraud_type"),
            F.lit(limit).cast("bigint").alias("threshold"),
            F.zeroifnull(F.sum(f"trial_{i}")).alias("alert_count"),
            F.count_if(F.col(f"trial_{i}") > 0).alias("customer_count"),
        )
        for i, (rule, limit, _) in enumerate(candidates)
    ]
    return customer_alerts_df.agg(F.array(*candidate_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def precision_recall(
    records: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute precision and recall of the three threshold rules against the verdicts, counting transaction ids."""
    rule_flags = {
        rule: F.array_contains("fraud_types", rule) for rule in words.DAILY_RULES
    }
    rule_flags[words.HIGH_AMOUNT] = rules.is_high_amount(limits)
    labelled_df = filter_usable(
        LookupTable(latest_verdicts(labels), "transaction_id").attach(records)
    )
    predictions_df = (
        LookupTable(rules.alerted_days(records, limits), "customer_id", "txn_day")
        .attach(labelled_df, "left", probed=filter_usable(sample_for_skew(records)))
        .groupBy("transaction_id", "verdict")
        .agg(*[(F.count_if(flag) > 0).alias(rule) for rule, flag in rule_flags.items()])
    )

    def build_rule_metrics(rule: str) -> Column:
        is_flagged = F.col(rule)
        is_fraud = F.col("verdict") == 1
        true_positives = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(rule).alias("fraud_type"),
            true_positives.alias("true_positives"),
            (F.count_if(is_flagged) - true_positives).alias("false_positives"),
            (F.count_if(is_fraud) - true_positives).alias("false_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "rule_precision"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("rule_recall"),
        )

    rule_metrics = F.array(*map(build_rule_metrics, words.HIGH_LEVEL_RULES))
    return predictions_df.agg(rule_metrics.alias("by_rule")).select(F.inline("by_rule"))


def rule_overlap(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count customer-days and their transactions by the combination of threshold rules they trigger."""
    conditions = {
        words.HIGH_AMOUNT: F.col("max_amount") > limits.amount,
        **rules.daily_rule_conditions(limits),
    }
    return (
        rules.daily_stats(filter_usable(records))
        .groupBy(matching_condition_names(conditions).alias("fraud_types"))
        .agg(
            F.count("*").alias("day_count"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def amount_drift(records: DataFrame) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of amounts per transaction type.

    Amounts are bucketed in steps of 0.5 on a log10 scale, with a single bucket for all values below 1.
    The PSI is null when the previous week has no data.
    """
    amount_bucket = F.when(F.col("amount") >= 1, F.rint(2 * F.log10("amount"))).alias(
        "band"
    )
    is_current_week = F.col("week") == F.col("week_start")
    bucket_counts_df = (
        filter_usable(records)
        .groupBy(
            "transaction_type", F.trunc("txn_day", "week").alias("week"), amount_bucket
        )
        .count()
        .withColumn("week_start", F.explode(F.array("week", F.date_add("week", 7))))
        .groupBy("transaction_type", "week_start", "band")
        .agg(
            sum_where(is_current_week, "count").alias("now"),
            sum_where(~is_current_week, "count").alias("before"),
        )
    )
    window = Window.partitionBy("transaction_type", "week_start")
    # Additive smoothing: add 0.5 to each bucket count so an empty bucket cannot make the PSI infinite.
    actual, expected = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(window)
        for name in ("now", "before")
    )
    return (
        bucket_counts_df.withColumn(
            "shift", (actual - expected) * F.log(actual / expected)
        )
        .groupBy("transaction_type", "week_start")
        .agg(
            F.sum("now").alias("transaction_count"),
            F.when(F.sum("before") > 0, F.sum("shift")).alias("stability_index"),
        )
        .where(F.col("transaction_count") > 0)
    )


def duplicate_induced_alerts(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the daily alerts that would not fire if the transactions were deduplicated."""

    def build_comparison(
        rule: str, limit: float, delivered_value: Column, distinct_value: Column
    ) -> Column:
        return F.struct(
            F.lit(rule).alias("fraud_type"),
            delivered_value.cast("double").alias("delivered_value"),
            distinct_value.cast("double").alias("distinct_value"),
            ((delivered_value > limit) & (distinct_value <= limit)).alias(
                "is_inflated"
            ),
        )

    delivered_total = money_sum(F.col("amount") * F.col("copies"))
    comparisons = F.array(
        build_comparison(
            words.HIGH_TRANSACTION_COUNT,
            limits.daily_count,
            F.sum("copies"),
            F.count("*"),
        ),
        build_comparison(
            words.SUSPICIOUS_AMOUNT,
            limits.daily_total,
            delivered_total,
            money_sum("amount"),
        ),
    )
    return (
        filter_usable(distinct_records(records))
        .groupBy("customer_id", "txn_day")
        .agg(comparisons.alias("by_rule"))
        .select("customer_id", "txn_day", F.inline("by_rule"))
        .where("is_inflated")
        .drop("is_inflated")
    )


def high_amount_cube(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute the high-amount rate by transaction type, location and hour, with all subtotals."""
    dimensions = ("transaction_type", "txn_location", "hour_of_day")
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    pre_aggregated_df = (
        filter_usable(records)
        .withColumn("hour_of_day", F.hour("txn_time"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(rules.is_high_amount(limits)).alias("high"),
        )
    )
    cube_df = pre_aggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("rows").alias("transaction_count"),
        F.sum("high").alias("high_amount_count"),
    )
    rate = (F.col("high_amount_count") / F.col("transaction_count")).alias(
        "high_amount_rate"
    )
    return cube_df.select(
        "rollup_level", *dimensions, "transaction_count", "high_amount_count", rate
    )
