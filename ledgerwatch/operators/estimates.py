"""Approximate metrics using mergeable sketches, which shuffle a few kilobytes instead of individual rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import (
    distinct_estimate,
    distinct_sketch,
    percentiles,
)
from ledgerwatch.functions.fields import is_blank
from ledgerwatch.operators.rules import is_high_amount
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

PARTY_COLUMNS = {"customer": "customer_id", "merchant": "merchant"}


def active_customers(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Estimate distinct active customers for each day and its trailing seven-day window."""
    customer_id = F.col("customer_id")
    daily_sketches = (
        filter_usable(records)
        .groupBy(F.col("txn_day").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(customer_id).alias("active"),
            distinct_sketch(F.when(is_high_amount(limits), customer_id)).alias("high"),
        )
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("txn_day"), value))

    windowed_sketches = daily_sketches.withColumn(
        "txn_day", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    return (
        windowed_sketches.groupBy("txn_day")
        .agg(
            get_current_day_value(F.col("rows")).alias("transaction_count"),
            get_current_day_value(distinct_estimate(F.col("active"))).alias(
                "day_customers"
            ),
            distinct_estimate(F.hll_union_agg("active")).alias("week_customers"),
            distinct_estimate(F.hll_union_agg("high")).alias("week_high_customers"),
        )
        .dropna(subset="transaction_count")
    )


def amount_quantiles(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate amount percentiles and the over-limit count per transaction type."""
    return (
        filter_usable(records)
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_high_amount(limits)).alias("over_limit_count"),
            *percentiles("amount", [50, 90, 97, 99], accuracy),
        )
    )


def heavy_hitters(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the customers and merchants that appear in at least ``min_share`` of all rows.

    A frequent-items sketch yields a small candidate set with no false negatives. Only those
    candidates are counted, so the long tail of parties is never shuffled.
    """
    parties = records.select(
        *[F.col(name).alias(kind) for kind, name in PARTY_COLUMNS.items()]
    )
    # A single task merges the sketches, so coalesce to scale their count with cluster size, not data size.
    coalesced = parties.coalesce(get_shuffle_partitions(records.sparkSession))
    sketch = coalesced.freqItems(list(PARTY_COLUMNS), support=min_share / 2).toDF(
        *PARTY_COLUMNS
    )
    candidates = _unpivot_parties(sketch).withColumn(
        "party_name", F.explode("party_name")
    )
    # Safe to broadcast: the sketch holds at most 2 / min_share values per party kind.
    candidate_rows = _unpivot_parties(parties).join(
        F.broadcast(candidates), ["party_kind", "party_name"], "semi"
    )
    return (
        candidate_rows.groupBy("party_kind", "party_name")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", records.agg(F.count("*")).scalar())
        .where(
            ~is_blank("party_name")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )


def _unpivot_parties(parties: DataFrame) -> DataFrame:
    return parties.unpivot([], list(PARTY_COLUMNS), "party_kind", "party_name")
