"""Alert log operations: latest versions, the audit trail and volumes over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.functions.fields import date_text, parse_leading_date
from ledgerwatch.operators.frames import (
    with_columns_evaluated_once,
    greatest_per_key,
    union_all,
)
from ledgerwatch.operators.rules import alert_level
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import SUM, Timeline
from ledgerwatch.schemas import ALERT

ALERT_IDENTITY = ("fraud_type", "customer_id", "transaction_id", "alert_day")
VERSION_ORDER = (
    "batch_id",
    "fraud_timestamp",
    "amount",
    "transaction_type",
    "currency",
)


def latest_versions(alert_log: DataFrame) -> DataFrame:
    """Deduplicate the log to the latest version of each alert, with its row count as ``version_count``."""
    versions = _with_alert_day(alert_log).select(*ALERT.names, "alert_day", "batch_id")
    return greatest_per_key(
        versions, ALERT_IDENTITY, VERSION_ORDER, version_count=F.count("*")
    )


def batch_audit(alert_log: DataFrame) -> DataFrame:
    """Count written and new alerts per rule and batch, with each rule's running total of written alerts."""
    written_alerts = alert_log.select(
        "fraud_type", "batch_id", F.lit(True).alias("is_written")
    )
    first_batches = (
        _with_alert_day(alert_log)
        .groupBy(*ALERT_IDENTITY)
        .agg(F.min("batch_id").alias("batch_id"))
    )
    new_alerts = first_batches.select(
        "fraud_type", "batch_id", F.lit(True).alias("is_new")
    )
    batch_counts = checkpointed(
        union_all([written_alerts, new_alerts])
        .groupBy("fraud_type", "batch_id")
        .agg(
            F.count("is_written").alias("alerts_written"),
            F.count("is_new").alias("new_alerts"),
        )
    )
    timeline = Timeline.plan(
        sample_for_skew(batch_counts), ["fraud_type"], ["batch_id"]
    )
    return timeline.running(
        batch_counts, "written_so_far", SUM, F.col("alerts_written")
    )


def sorted_by_time(alerts: DataFrame) -> DataFrame:
    """Range-partition and sort alerts by time and rule, so that readers can skip files."""
    # Salt the sort key, or all alerts with the same or a null timestamp would land in one task.
    salt = F.xxhash64("transaction_id", "customer_id", F.spark_partition_id())
    salted = alerts.drop("batch_id").withColumn("spread", salt)
    return salted.orderBy("fraud_timestamp", "fraud_type", "spread").drop("spread")


def rule_totals(alerts: DataFrame) -> DataFrame:
    """Return the alert level, alert count and distinct customer count for each rule that fired."""
    return alerts.groupBy("fraud_type").agg(
        alert_level().alias("alert_level"),
        F.count("*").alias("alert_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def daily_volumes(alerts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return a zero-filled ``daily_count`` over the date range for every rule that has any dated alert."""
    dated = with_columns_evaluated_once(
        alerts, day=parse_leading_date("fraud_timestamp")
    ).dropna(subset="day")
    day_in_range = F.when(
        F.col("day").between(start_date, end_date), F.col("day")
    ).alias("day")
    counts = dated.groupBy("fraud_type", day_in_range).count()
    # Each rule's map has at most one entry per day in the date range.
    entries = F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "count")))
    counts_by_rule = counts.groupBy("fraud_type").agg(
        F.map_from_entries(entries).alias("counts")
    )
    date_spine = counts_by_rule.withColumn(
        "alert_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    daily_count = F.coalesce(F.col("counts")[F.col("alert_date")], F.lit(0))
    return date_spine.select(
        "fraud_type", "alert_date", daily_count.alias("daily_count")
    )


def volume_spikes(
    alerts: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 28,
    factor: float = 2.0,
) -> DataFrame:
    """Return each rule's daily volume, flagging days above ``factor`` times the preceding days' mean."""
    volumes = daily_volumes(
        alerts, start_date - timedelta(days=baseline_days), end_date
    )
    rule_window = Window.partitionBy("fraud_type").orderBy("alert_date")
    trailing_sum = F.sum("daily_count").over(
        rule_window.rowsBetween(-baseline_days, -1)
    )
    return (
        volumes.withColumn("baseline", trailing_sum / baseline_days)
        .withColumn("is_spike", F.col("daily_count") > factor * F.col("baseline"))
        .where(F.col("alert_date") >= start_date)
    )


def _with_alert_day(alert_log: DataFrame) -> DataFrame:
    return alert_log.withColumn("alert_day", date_text("fraud_timestamp"))
