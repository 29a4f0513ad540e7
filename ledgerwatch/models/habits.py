"""Per-customer baselines for transaction amount, frequency and location, computed without labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.fields import is_blank
from ledgerwatch.operators.rules import daily_stats, is_high_amount
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import Limits

NIGHT_ENDS_AT = 6


def log_magnitude(col_name: str) -> Column:
    """Return ``log1p`` of the column's absolute value."""
    return F.log1p(F.abs(col_name))


def is_night(col_name: str) -> Column:
    return F.hour(col_name) < NIGHT_ENDS_AT


def town_key() -> Column:
    """Hash the trimmed, lowercased transaction location. Blank locations yield null."""
    return F.when(
        ~is_blank("txn_location"), F.xxhash64(F.lower(F.trim("txn_location")))
    )


def excess_over_baseline(log_amount: Column) -> Column:
    """Return how far a `log_magnitude` exceeds the customer's ``usual_size``, floored at zero."""
    return F.greatest(log_amount - F.col("usual_size"), F.lit(0.0))


def is_away_from_home(location_key: Column) -> Column:
    """Check whether a `town_key` differs from the customer's ``home``. False if either is null."""
    return (location_key != F.col("home")).eqNullSafe(True)


def home_towns(records: DataFrame) -> DataFrame:
    """Return each customer's ``home``: the most frequent `town_key` in their usable transactions."""
    town_counts = (
        filter_usable(records)
        .groupBy("customer_id", town_key().alias("town"))
        .count()
        .dropna(subset="town")
    )
    return town_counts.groupBy("customer_id").agg(
        F.max(F.struct("count", "town"))["town"].alias("home")
    )


def daily_behaviour_features(
    transactions: DataFrame, homes: DataFrame, limits: Limits, **extra_aggs: Column
) -> DataFrame:
    """Compute `daily_stats` and ``extra_aggs`` for usable ``transactions``, and add customer baselines.

    ``usual_size`` is the mean `log_magnitude` of the customer's amounts within the limit. ``burst`` is
    how far the day's log transaction count exceeds the customer's mean log count. Each window
    partition holds one row per active day.
    """
    is_within_limit = ~is_high_amount(limits)
    daily_df = daily_stats(
        transactions,
        ordinary_rows=F.count_if(is_within_limit),
        ordinary_size=F.sum(F.when(is_within_limit, log_magnitude("amount"))),
        **extra_aggs,
    )
    customer_window = Window.partitionBy("customer_id")
    log_count = F.log("transaction_count")
    log_amount_sum, row_count = (
        F.sum(name).over(customer_window) for name in ("ordinary_size", "ordinary_rows")
    )
    features = {
        "usual_size": F.try_divide(log_amount_sum, row_count),
        "burst": F.greatest(
            log_count - F.avg(log_count).over(customer_window), F.lit(0.0)
        ),
    }
    return daily_df.withColumns(features).join(homes, "customer_id", "left")
