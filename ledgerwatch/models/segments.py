"""Cluster customers by behaviour for peer-group comparison."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.models.habits import log_magnitude
from ledgerwatch.operators.rules import is_high_amount
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.session import run_concurrently
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.vocabulary import DEPOSIT

FEATURES = ("log_count", "mean_log_amount", "high_share", "deposit_share")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def customer_segments(
    records: DataFrame,
    num_segments: int = 5,
    num_runs: int = 3,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the ``FEATURES`` and ``segment_no`` of each customer with enough transactions.

    Runs k-means ``num_runs`` times on the standardised features and keeps the lowest-cost model.
    """
    customers = checkpointed(_build_customer_features(records, limits))
    stat_exprs = [F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    feature_stats = zip(FEATURES, customers.agg(*stat_exprs).first())
    scaled_cols = [
        (F.col(name) - mean) / sd
        for name, (mean, sd) in feature_stats
        if sd and sd > _EPSILON
    ]
    if not scaled_cols:
        return customers.withColumn("segment_no", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    fit_tasks = [
        partial(
            KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment_no").fit,
            features_df,
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(records.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _build_customer_features(records: DataFrame, limits: Limits) -> DataFrame:
    return (
        filter_usable(records)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            F.log(F.count("*")).alias("log_count"),
            F.avg(log_magnitude("amount")).alias("mean_log_amount"),
            F.avg(is_high_amount(limits).cast("double")).alias("high_share"),
            F.avg((F.col("transaction_type") == DEPOSIT).cast("double")).alias(
                "deposit_share"
            ),
        )
        .where(F.col("rows") >= limits.min_history)
        .drop("rows")
    )
