"""Unsupervised anomaly scoring for customer-days.

A day's score is the sum of each feature's surprisal, ``-log P(X >= x)``, under the distribution
of all days. This uses empirical tail probabilities as in ECOD (Li et al., 2022).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.models import habits
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.operators.tuning import latest_verdicts
from ledgerwatch.settings import DEFAULT_LIMITS, Limits

BINS = 64


def score_daily_anomalies(
    records: DataFrame, labels: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each customer-day's ``anomaly_score``, with its most severe verdict for evaluation."""
    daily_features = habits.daily_behaviour_features(
        LookupTable(latest_verdicts(labels), "transaction_id").attach(
            filter_usable(records), "left", probed=sample_for_skew(records)
        ),
        habits.home_towns(records),
        limits,
        largest_size=F.max(habits.log_magnitude("amount")),
        night_share=F.avg(habits.is_night("txn_time").cast("double")),
        # Min and max both equal the home town only if the whole day was there, which avoids a row-level join.
        one_town=F.min(habits.town_key()),
        other_town=F.max(habits.town_key()),
        day_verdict=F.max("verdict"),
    )
    away_count = sum(
        habits.is_away_from_home(F.col(name)).cast("int")
        for name in ("one_town", "other_town")
    )
    features = {
        "excess_bin": _bin_index(
            habits.excess_over_baseline(F.col("largest_size")), top=8.0
        ),
        "burst_bin": _bin_index(F.col("burst"), top=8.0),
        "night_bin": _bin_index(F.col("night_share"), top=1.0),
        "away_bin": _bin_index(away_count, top=2.0),
    }
    summary_cols = ["customer_id", "txn_day", "transaction_count", "total_amount"]
    binned = checkpointed(
        daily_features.withColumns(features).select(
            *summary_cols, *features, "day_verdict"
        )
    )
    surprisals = _fit_bin_surprisals(binned, list(features))
    score = sum(
        (F.lit(values)[F.col(name)] for name, values in surprisals.items()), F.lit(0.0)
    )
    return binned.select(*summary_cols, score.alias("anomaly_score"), "day_verdict")


def _bin_index(value: Column, top: float) -> Column:
    """Map a non-negative value to one of ``BINS`` equal-width bins from 0 to ``top``, capped at the last bin."""
    return F.least(F.floor(value / top * BINS), F.lit(BINS - 1)).cast("int")


def _fit_bin_surprisals(
    binned: DataFrame, feature_cols: list[str]
) -> dict[str, np.ndarray]:
    """Compute the tail surprisal of each feature's bins. Collects at most ``BINS`` rows per feature."""
    counts = {name: np.zeros(BINS) for name in feature_cols}
    histograms = (
        binned.unpivot([], feature_cols, "feature", "bin")
        .groupBy("feature", "bin")
        .count()
    )
    for feature, bin_index, count in histograms.collect():
        counts[feature][bin_index] = count
    tail_counts = {
        name: np.cumsum(histogram[::-1])[::-1] + 1 for name, histogram in counts.items()
    }
    return {name: np.log(tail[0] / tail) for name, tail in tail_counts.items()}
