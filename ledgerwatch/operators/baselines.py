"""Per-customer amount baselines and outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.operators.skew import HotKeys, sample_for_skew
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import DEFAULT_LIMITS, Limits


def compute_baselines(records: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute ``usual_mean`` and ``usual_sd`` for customers with enough history and non-zero variance."""
    summaries = _summarise_amounts(filter_usable(records))
    eligible = summaries.where(
        (F.col("kept_count") >= limits.min_history) & (F.col("usual_sd") > 0)
    )
    return eligible.select("customer_id", "usual_mean", "usual_sd")


def baseline_deviations(
    transactions: DataFrame, baselines: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return transactions that are outliers against their customer's baseline, with their ``z_score``."""
    joined = HotKeys.find(sample_for_skew(transactions), "customer_id").join(
        transactions, baselines
    )
    z_score = (F.col("amount") - F.col("usual_mean")) / F.col("usual_sd")
    return joined.where(_is_outlier(limits)).withColumn("z_score", z_score)


def trimmed_baselines(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS, max_passes: int = 10
) -> DataFrame:
    """Compute each customer's baseline after iteratively removing outliers (sigma clipping).

    Non-skewed customers need a single shuffle for all passes. Hot customers are too large for one
    task, so their rows are never shuffled by key and are instead aggregated once per pass.
    """
    amounts = filter_usable(records).select("customer_id", "amount")
    hot_keys = HotKeys.find(sample_for_skew(records), "customer_id")
    trimmed = _trim_in_windows(amounts.where(~hot_keys.is_hot), limits, max_passes)
    if hot_keys.parts:
        hot_trimmed = _trim_by_aggregates(
            amounts.where(hot_keys.is_hot), limits, max_passes
        )
        trimmed = trimmed.unionByName(hot_trimmed)
    return trimmed.where(F.col("all_count") >= limits.min_history).select(
        "customer_id",
        "kept_count",
        (F.col("all_count") - F.col("kept_count")).alias("dropped_count"),
        "usual_mean",
        "usual_sd",
    )


def _trim_in_windows(amounts: DataFrame, limits: Limits, max_passes: int) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    baseline_cols = {
        "usual_mean": F.avg("amount").over(customer_window),
        "usual_sd": F.stddev_samp("amount").over(customer_window),
    }
    is_inlier = ~_is_outlier(limits)
    inliers = amounts.withColumn("all_count", F.count("*").over(customer_window))
    for _ in range(max_passes):
        inliers = inliers.withColumns(baseline_cols).where(is_inlier)
    return _summarise_amounts(inliers, "all_count")


def _trim_by_aggregates(
    amounts: DataFrame, limits: Limits, max_passes: int
) -> DataFrame:
    amounts = checkpointed(amounts)
    summaries = checkpointed(
        _summarise_amounts(amounts).withColumn("all_count", F.col("kept_count"))
    )
    # The rows retained by earlier passes are exactly those between the min and max retained amounts.
    is_inlier = F.col("amount").between(
        F.col("lowest"), F.col("highest")
    ) & ~_is_outlier(limits)
    for _ in range(max_passes):
        extremes = summaries.withColumn(
            "amount", F.explode(F.array("lowest", "highest"))
        )
        if extremes.where(_is_outlier(limits)).isEmpty():
            break
        # Safe to broadcast: one row per hot customer, so at most `skew.MAX_SLICES` rows.
        joined = amounts.join(F.broadcast(summaries), "customer_id")
        summaries = checkpointed(
            _summarise_amounts(joined.where(is_inlier), "all_count")
        )
    return summaries


def _summarise_amounts(amounts: DataFrame, *passthrough_cols: str) -> DataFrame:
    # Floating-point error from merging partial aggregates can give identical amounts a non-zero stddev.
    has_variance = F.min("amount") < F.max("amount")
    return amounts.groupBy("customer_id", *passthrough_cols).agg(
        F.count("*").alias("kept_count"),
        F.avg("amount").alias("usual_mean"),
        F.when(has_variance, F.stddev_samp("amount")).otherwise(0.0).alias("usual_sd"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )


def _is_outlier(limits: Limits) -> Column:
    stddev = F.zeroifnull("usual_sd")
    return (stddev > 0) & (
        F.abs(F.col("amount") - F.col("usual_mean")) > limits.deviations * stddev
    )
