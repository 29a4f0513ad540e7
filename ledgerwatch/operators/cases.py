"""Create investigation cases and query their version history (``schemas.CASE_VERSION``).

Case versions are ordered only by ``version_no``; they may be late, duplicated or missing.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch import vocabulary as words
from ledgerwatch.functions.times import (
    HOUR,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from ledgerwatch.operators import rules
from ledgerwatch.operators.frames import greatest_per_key
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import SUM, Timeline
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

CASE_FACTS = (
    "account_id",
    "fraud_type",
    "transaction_count",
    "total_amount",
    "alert_timestamp",
)
STATUS = "investigation_status"


def open_cases(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Open a case for each high-amount, negative-amount or daily rule alert on usable transactions."""
    transactions = filter_usable(records)
    row_alerts = rules.row_alerts(
        transactions, [words.HIGH_AMOUNT, words.NEGATIVE_AMOUNT], limits
    )
    daily_alerts = rules.alerts_from_daily_stats(
        rules.daily_stats(transactions), rules.daily_rule_conditions(limits)
    )
    return as_cases(row_alerts).unionByName(as_cases(daily_alerts))


def as_cases(alerts: DataFrame, *leading_columns: Column) -> DataFrame:
    """Convert alerts from any rule to new cases, prepending ``leading_columns`` such as an ID."""
    return alerts.select(
        *leading_columns,
        F.col("customer_id").alias("account_id"),
        "fraud_type",
        "transaction_count",
        "total_amount",
        F.col("fraud_timestamp").try_cast("timestamp_ntz").alias("alert_timestamp"),
        F.lit(words.OPEN).alias(STATUS),
        rules.alert_level().alias("alert_level"),
    )


def daily_evidence(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return usable transactions for customer-days that trigger a daily rule, with their ``fraud_types``."""
    alerted_days = LookupTable(
        rules.alerted_days(records, limits), "customer_id", "txn_day"
    )
    return alerted_days.attach(
        filter_usable(records), probed=filter_usable(sample_for_skew(records))
    ).select(
        "customer_id",
        "txn_day",
        "fraud_types",
        "transaction_id",
        "txn_time",
        "transaction_type",
        "amount",
        "merchant",
        "txn_location",
    )


def current_cases(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each case, with the given ``columns`` (all by default)."""
    selected = (
        versions.select("case_id", "version_no", *columns) if columns else versions
    )
    return greatest_per_key(selected, ["case_id"], ["version_no"])


def latest_cases(versions: DataFrame, k: int = 10) -> DataFrame:
    """Return the current state of the ``k`` most recently alerted cases."""
    cases = current_cases(versions, *CASE_FACTS, STATUS).drop("version_no")
    return cases.orderBy(F.desc("alert_timestamp"), "case_id").limit(k)


def recent_cases(versions: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return cases alerted since midnight ``days`` days before ``as_of``, by descending total amount."""
    return filter_alerted_since(
        current_cases(versions, *CASE_FACTS).drop("version_no"), as_of, days
    )


def latest_alerted_cases(cases: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recently alerted cases, breaking ties on case fields first as IDs are unordered."""
    tiebreakers = map(
        F.asc_nulls_last,
        ("account_id", "fraud_type", "total_amount", "transaction_count", "case_id"),
    )
    return cases.orderBy(F.desc("alert_timestamp"), *tiebreakers).limit(k)


def filter_alerted_since(cases: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Apply the `recent_cases` filter and sort to cases already reduced to their current state."""
    recent = cases.where(
        F.col("alert_timestamp") >= _midnight(as_of - timedelta(days=days))
    )
    return recent.orderBy(F.desc("total_amount"), "case_id")


def confirmed_customers(versions: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` values of cases currently confirmed as fraud."""
    confirmed = current_cases(versions, "account_id", STATUS).where(
        F.col(STATUS) == words.CONFIRMED
    )
    return confirmed.select(F.col("account_id").alias("customer_id")).distinct()


def rule_outcomes(versions: DataFrame) -> DataFrame:
    """Compute case counts by status, confirmation rate and time to verdict for each rule."""
    status = F.col(STATUS)
    is_decided = status.isin(words.CONFIRMED, words.DISMISSED)
    confirmed_count = F.count_if(status == words.CONFIRMED)
    hours_to_verdict = F.when(
        is_decided,
        whole_seconds_between(F.col("alert_timestamp"), F.col("updated_at")) / HOUR,
    )
    return (
        current_cases(versions, "fraud_type", "alert_timestamp", STATUS, "updated_at")
        .groupBy("fraud_type")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(status.isin(words.OPEN, words.IN_REVIEW)).alias("waiting_cases"),
            F.count_if(is_decided).alias("decided_cases"),
            F.try_divide(confirmed_count, F.count_if(is_decided)).alias(
                "confirmed_share"
            ),
            F.avg(hours_to_verdict).alias("mean_hours_to_verdict"),
            F.max(hours_to_verdict).alias("max_hours_to_verdict"),
        )
    )


def status_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive case versions with the same status into validity periods (SCD Type 2)."""
    status_updates = versions.select(
        "case_id", "version_no", STATUS, "updated_at"
    ).dropna(subset=STATUS)

    def flag_status_change(window: WindowSpec) -> dict[str, Column]:
        return {"is_change": ~F.lag(STATUS).over(window).eqNullSafe(F.col(STATUS))}

    timeline = Timeline.plan(
        sample_for_skew(status_updates), ["case_id"], ["version_no"]
    )
    flagged = timeline.look_back(status_updates.distinct(), 1, flag_status_change)
    numbered = timeline.running(flagged, "run_no", SUM, F.col("is_change").cast("int"))
    # The first version of each period also supplies valid_to for the previous period.
    run_no = F.col("run_no")
    is_change = F.col("is_change")
    affected_periods = F.when(
        is_change & (run_no > 1), F.array(run_no, run_no - 1)
    ).otherwise(F.array(run_no))
    is_in_period = F.col("period_no") == run_no
    return (
        numbered.withColumn("period_no", F.explode(affected_periods))
        .groupBy("case_id", "period_no")
        .agg(
            F.max(F.when(is_in_period, F.col(STATUS))).alias(STATUS),
            F.max(F.when(is_in_period & is_change, F.col("updated_at"))).alias(
                "valid_from"
            ),
            F.max(F.when(~is_in_period, F.col("updated_at"))).alias("valid_to"),
            F.count_if(is_in_period).alias("version_count"),
        )
    )


def daily_backlog(versions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute end-of-day pending case counts and the oldest pending case's age per day and rule."""
    intervals = _daily_status_intervals(versions, start_date, end_date)
    pending = intervals.where(F.col(STATUS).isin(words.OPEN, words.IN_REVIEW))
    # Aggregate identical intervals before exploding them into days to bound the row count.
    interval_counts = pending.groupBy("fraud_type", "from_day", "to_day").agg(
        F.count_if(F.col(STATUS) == words.OPEN).alias("open_cases"),
        F.count_if(F.col(STATUS) == words.IN_REVIEW).alias("in_review_cases"),
        F.min("opened_on").alias("opened_on"),
    )
    return (
        interval_counts.withColumn(
            "report_day", F.explode(F.sequence("from_day", "to_day"))
        )
        .groupBy("report_day", "fraud_type")
        .agg(
            F.sum("open_cases").alias("open_cases"),
            F.sum("in_review_cases").alias("in_review_cases"),
            F.date_diff("report_day", F.min("opened_on"))
            .cast("bigint")
            .alias("oldest_days"),
        )
    )


def _daily_status_intervals(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Split the date range into intervals of constant case state, with at most one row per case and day."""
    known_versions = versions.where(
        F.col("updated_at") < _midnight(end_date + timedelta(days=1))
    )
    updated_on = F.col("updated_at").cast("date")
    daily_states = known_versions.groupBy(
        "case_id", F.greatest(updated_on, F.lit(start_date)).alias("from_day")
    ).agg(
        F.max(F.struct("version_no", "fraud_type", STATUS)).alias("state"),
        F.min(updated_on).alias("opened_on"),
    )
    case_window = Window.partitionBy("case_id").orderBy("from_day")
    intervals = daily_states.select(
        "from_day",
        F.coalesce(
            F.date_sub(F.lead("from_day").over(case_window), 1), F.lit(end_date)
        ).alias("to_day"),
        F.min("opened_on").over(case_window).alias("opened_on"),
        F.max("state").over(case_window).alias("state"),
    )
    return intervals.select(
        "from_day", "to_day", "opened_on", "state.fraud_type", f"state.{STATUS}"
    )


def _midnight(day: date) -> Column:
    return timestamp_ntz_literal(datetime.combine(day, time.min))
