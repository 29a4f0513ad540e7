"""Behavioural rules over each customer's transaction history, which catch patterns that simple thresholds miss."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import date_text, is_blank, parse_leading_date
from ledgerwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    to_utc,
    whole_seconds_between,
)
from ledgerwatch.operators.lookup import KeyBloomFilter, LookupTable
from ledgerwatch.operators.rules import CUSTOMER_DAY_KEY
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.timeline import MAX, MIN, SUM, Timeline, trailing
from ledgerwatch.operators.transactions import filter_usable, with_event_watermark
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.vocabulary import DEPOSIT, OUTFLOW_TYPES


def rolling_day_counts(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return customer-days on which the rolling 24-hour transaction count exceeded the daily limit."""
    # A 24-hour window spans at most two dates, so a breach needs over half the limit on one of them.
    per_second = _aggregate_per_second(
        filter_usable(_records_around_busy_days(records, limits.daily_count / 2))
    )
    rolling_counts = trailing(
        per_second, "customer_id", "txn_time", DAY, rolling=(SUM, "rows")
    )
    breach_time = F.when(F.col("rolling") > limits.daily_count, F.col("txn_time"))
    daily_df = rolling_counts.groupBy(
        "customer_id", F.col("txn_time").cast("date").alias("txn_day")
    ).agg(
        F.max("rolling").alias("peak_count"),
        F.min(breach_time).alias("first_breach"),
        F.sum("rows").alias("day_count"),
    )
    return daily_df.where(F.col("first_breach").isNotNull())


def just_under_limit(
    records: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    near_percent: int = 90,
    hours: int = 72,
    min_count: int = 3,
) -> DataFrame:
    """Detect structuring: times when a customer had at least ``min_count`` near-limit amounts within ``hours``."""
    is_near_limit = F.col("amount").between(
        limits.amount * near_percent / 100, limits.amount
    )
    rolling_totals = trailing(
        _aggregate_per_second(filter_usable(records).where(is_near_limit)),
        "customer_id",
        "txn_time",
        hours * HOUR + 1,
        transaction_count=(SUM, "rows"),
        total_amount=(SUM, "moved"),
        first_time=(MIN, "txn_time"),
    )
    return rolling_totals.where(F.col("transaction_count") >= min_count).select(
        "customer_id",
        F.col("txn_time").alias("alert_time"),
        "transaction_count",
        "total_amount",
        "first_time",
    )


def quick_outflows(
    records: DataFrame,
    min_deposit: float = 10_000_000,
    min_percent: int = 90,
    within_seconds: int = HOUR,
) -> DataFrame:
    """Return outflows that quickly move out most of the customer's latest deposit, if that deposit was large."""
    amount = F.col("amount")
    txn_type = F.col("transaction_type")
    is_deposit = txn_type == DEPOSIT
    is_candidate = txn_type.isin(*OUTFLOW_TYPES) & (
        amount >= min_deposit * min_percent / 100
    )

    def filter_movements(df: DataFrame) -> DataFrame:
        return filter_usable(df).where(is_deposit | is_candidate)

    timeline = Timeline.plan(
        filter_movements(sample_for_skew(records)), ["customer_id"], ["txn_time"]
    )
    deposit_struct = F.when(
        is_deposit, F.struct("txn_time", "amount", "transaction_id")
    )
    outflows = timeline.running(
        filter_movements(records), "deposit", MAX, deposit_struct
    ).where(~is_deposit)
    paired = outflows.select(
        "customer_id",
        "transaction_id",
        "amount",
        "txn_time",
        F.col("deposit.transaction_id").alias("deposit_id"),
        F.col("deposit.amount").alias("deposit_amount"),
        whole_seconds_between(F.col("deposit.txn_time"), F.col("txn_time")).alias(
            "gap_seconds"
        ),
    )
    deposit_amount = F.col("deposit_amount")
    return paired.where(
        (deposit_amount >= min_deposit)
        & (F.col("gap_seconds") <= within_seconds)
        & amount.between(deposit_amount * min_percent / 100, deposit_amount)
    )


def location_changes(
    records: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return transactions made in a different town at most ``within_seconds`` after the customer's previous one."""
    order_cols = ["txn_time", "transaction_id", "town"]

    def select_locations(df: DataFrame) -> DataFrame:
        with_location = filter_usable(df).where(~is_blank("txn_location"))
        town = F.lower(F.trim("txn_location")).alias("town")
        return with_location.select("customer_id", "transaction_id", "txn_time", town)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        previous_time = F.lag("txn_time").over(window)
        return {
            "previous_id": F.lag("transaction_id").over(window),
            "previous_town": F.lag("town").over(window),
            "gap_seconds": whole_seconds_between(previous_time, F.col("txn_time")),
        }

    timeline = Timeline.plan(
        select_locations(sample_for_skew(records)), ["customer_id"], order_cols
    )
    return timeline.look_back(select_locations(records), 1, build_lag_columns).where(
        (F.col("town") != F.col("previous_town"))
        & (F.col("gap_seconds") <= within_seconds)
    )


def dormant_accounts(records: DataFrame, idle_days: int = 30) -> DataFrame:
    """Return customer reactivations after at least ``idle_days`` of inactivity, with totals for the next 24 hours."""
    if idle_days < 1:
        raise ValueError("idle_days must be at least 1")
    transactions = filter_usable(records)
    # A gap this long always crosses a date boundary, so the window needs only one row per active day.
    active_days = transactions.groupBy("customer_id", "txn_day").agg(
        F.min("txn_time").alias("woke_at"), F.max("txn_time").alias("last_time")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("txn_day")
    idle_seconds = whole_seconds_between(F.col("last_seen"), F.col("woke_at"))
    reactivations = (
        active_days.withColumn("last_seen", F.lag("last_time").over(customer_window))
        .withColumn("idle_days", F.floor(idle_seconds / DAY))
        .where(F.col("idle_days") >= idle_days)
        .withColumn("txn_day", F.explode(F.array("txn_day", F.date_add("txn_day", 1))))
    )
    return (
        LookupTable(reactivations, "customer_id", "txn_day")
        .attach(transactions, probed=filter_usable(sample_for_skew(records)))
        .where(whole_seconds_between(F.col("woke_at"), F.col("txn_time")) < DAY)
        .groupBy("customer_id", "woke_at", "last_seen", "idle_days")
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
        )
    )


def sessions(transactions: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionise each customer's usable ``transactions``, splitting on gaps longer than ``gap_seconds``."""
    single_txn_sessions = transactions.select(
        "customer_id",
        F.col("txn_time").alias("session_start"),
        F.col("txn_time").alias("session_end"),
        F.lit(1).alias("transaction_count"),
        F.col("amount").alias("total_amount"),
    )
    return merge_sessions(single_txn_sessions, gap_seconds)


def merge_sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_seconds`` apart.

    Partial sessions that start in the same ``gap_seconds`` time bucket always merge. Pre-aggregating
    them limits the window to one row per bucket, regardless of the customer's transaction volume.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("total_amount").alias("total_amount"),
    ]
    time_bucket = F.floor(epoch_seconds("session_start") / gap_seconds).alias("slot")
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.groupBy("customer_id", time_bucket)
        .agg(*session_aggs)
        .withColumn(
            "pause", whole_seconds_between(previous_end, F.col("session_start"))
        )
        .withColumn(
            "session_no", F.count_if(F.col("pause") > gap_seconds).over(customer_window)
        )
        .groupBy("customer_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def velocity_windows(
    transactions: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    lateness_days: float | None = None,
) -> DataFrame:
    """Return ten-minute windows, sliding every five minutes, in which a customer exceeds the count limit."""
    windows = (
        with_event_watermark(transactions, lateness_days, limits)
        .groupBy("customer_id", F.window("event_time", "10 minutes", "5 minutes"))
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
        )
    )
    return windows.where(F.col("transaction_count") > limits.ten_minute_count).select(
        "customer_id",
        to_utc(F.col("window.start")).alias("window_start"),
        to_utc(F.col("window.end")).alias("window_end"),
        "transaction_count",
        "total_amount",
    )


def _records_around_busy_days(records: DataFrame, count_threshold: float) -> DataFrame:
    """Filter to customer-days with more than ``count_threshold`` records, plus the day before and after.

    The Bloom filter's size is bounded, so a few other customer-days pass in full as false positives.
    """
    dated = records.withColumn("txn_date", date_text("txn_timestamp"))
    busy_days = (
        dated.groupBy(*CUSTOMER_DAY_KEY).count().where(F.col("count") > count_threshold)
    )
    dates = F.array(
        *[
            F.date_add(parse_leading_date("txn_date"), offset).cast("string")
            for offset in (-1, 0, 1)
        ]
    )
    candidate_keys = checkpointed(
        busy_days.select("customer_id", F.explode(dates).alias("txn_date"))
    )
    candidates, _ = KeyBloomFilter(candidate_keys, *CUSTOMER_DAY_KEY).split(dated)
    return candidates


def _aggregate_per_second(transactions: DataFrame) -> DataFrame:
    grouped = transactions.groupBy("customer_id", "txn_time")
    return grouped.agg(F.count("*").alias("rows"), money_sum("amount").alias("moved"))
