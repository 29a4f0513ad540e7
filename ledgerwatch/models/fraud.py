"""Score transactions for fraud with a model trained on earlier labelled transactions."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.models import classifier, habits
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.rules import is_high_amount
from ledgerwatch.operators.skew import HotKeys, sample_for_skew
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.operators.tuning import latest_verdicts
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.stores import VersionedFolders
from ledgerwatch.vocabulary import TRANSFER, WITHDRAWAL


def train_and_score(
    records: DataFrame,
    labels: DataFrame,
    since: date,
    model_dir: Folder,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train a model and return a ``fraud_score`` for each transaction ID with a row on or after ``since``.

    Labels for the scored IDs are excluded from training. The model is saved under ``model_dir``.
    """
    recent_ids = _usable_since(records, since).select("transaction_id").distinct()
    train_labels = latest_verdicts(labels).join(recent_ids, "transaction_id", "anti")
    labelled = LookupTable(train_labels, "transaction_id").attach(
        filter_usable(records), "left", probed=sample_for_skew(records)
    )
    is_training = F.col("verdict").isNotNull()
    is_recent = F.col("txn_day") >= since
    features_df = checkpointed(
        _build_features(labelled.where(is_training | is_recent), records, limits)
    )
    input_cols = list(_features(limits))
    train_df = features_df.where(is_training).withColumnRenamed("verdict", "label")
    model = classifier.fit(
        train_df,
        input_cols,
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    )
    with VersionedFolders(model_dir).draft() as draft:
        model.save(draft.path)
    return _scores(model, features_df.where(is_recent))


def score(
    records: DataFrame, since: date, model_dir: Folder, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Score transactions on or after ``since`` with the latest saved model, without retraining."""
    model = PipelineModel.load(VersionedFolders(model_dir).current().path)
    return _scores(
        model, _build_features(_usable_since(records, since), records, limits)
    )


def _usable_since(records: DataFrame, since: date) -> DataFrame:
    # Valid timestamps sort lexicographically, and filtering on the raw string allows predicate pushdown.
    return filter_usable(records.where(F.col("txn_timestamp") >= str(since)))


def _features(limits: Limits) -> dict[str, Column]:
    amount = F.col("amount")
    txn_type = F.col("transaction_type")
    excess = habits.excess_over_baseline(habits.log_magnitude("amount"))
    return {
        "moderate_excess": F.least(excess, F.lit(3.0)),
        "far_above_usual": excess > 2,
        "above_limit": is_high_amount(limits),
        "just_under_limit": amount.between(0.9 * limits.amount, limits.amount),
        "whole_figure": amount % 100_000 == 0,
        "transfer": txn_type == TRANSFER,
        "withdrawal": txn_type == WITHDRAWAL,
        "at_night": habits.is_night("txn_time"),
        "away_from_home": habits.is_away_from_home(habits.town_key()),
        "in_burst": F.col("burst") > 2,
    }


def _build_features(
    transactions: DataFrame, records: DataFrame, limits: Limits
) -> DataFrame:
    """Build features for usable ``transactions`` against baselines from ``records``, which must include them."""
    daily_features = habits.daily_behaviour_features(
        filter_usable(records), habits.home_towns(records), limits
    )
    hot_keys = HotKeys.find(
        filter_usable(sample_for_skew(records)), "customer_id", "txn_day"
    )
    features = [
        value.cast("double").alias(name) for name, value in _features(limits).items()
    ]
    passthrough_cols = [
        name
        for name in ("transaction_id", "txn_day", "verdict")
        if name in transactions.columns
    ]
    return hot_keys.join(transactions, daily_features).select(
        *passthrough_cols, *features
    )


def _scores(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    scored = classifier.with_probability(model, features_df, "fraud_score")
    return scored.groupBy("transaction_id").agg(
        F.max("fraud_score").alias("fraud_score")
    )
