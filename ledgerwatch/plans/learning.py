"""Scoring, segmentation and forecasting with machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import scratch_folder
from ledgerwatch.models import live_scores
from ledgerwatch.models.case_priority import case_priorities
from ledgerwatch.models.forecast import forecast_volumes
from ledgerwatch.models.fraud import train_and_score
from ledgerwatch.models.segments import customer_segments
from ledgerwatch.models.unusual_days import score_daily_anomalies
from ledgerwatch.settings import DEFAULT_LIMITS, AVAILABLE_NOW, Limits
from ledgerwatch.sources.stores import BatchLog
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.replay import replay
from ledgerwatch.streaming.runner import run_streams

SCORE_TRANSACTIONS_SINCE = date(2024, 12, 1)
SCORE_CASES_SINCE = datetime(2024, 9, 1)
FORECAST_FROM_FIRST = date(2024, 1, 1)
FORECAST_FROM_LAST = date(2024, 9, 2)


def learn_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    since: date = SCORE_TRANSACTIONS_SINCE,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train and save a fraud model on earlier labelled transactions, and score later ones.

    Each transaction id seen on or after ``since`` gets a probability from a logistic regression on its
    deviation from the customer's baseline. Labels for those ids are excluded from training.
    """
    history = read_table(spark, data_dir, "bank_transactions")
    labels = read_table(spark, data_dir, "fraud_labels")
    return train_and_score(
        history, labels, since, scratch_folder(spark, "fraud_model"), limits
    )


def learn_unusual_customer_days(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit an unsupervised anomaly model and score each customer-day.

    Large amounts, bursts, night-time activity and unusual locations raise ``anomaly_score`` according
    to their rarity. Labels do not affect the score; ``day_verdict`` is included only for evaluation.
    """
    return score_daily_anomalies(
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "fraud_labels"),
        limits,
    )


def learn_customer_segments(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Cluster customers into five behavioural segments.

    Segments allow peer-group comparison. Customers with at least ten usable transactions
    are clustered by activity, typical amount, and their shares of high amounts and deposits.
    """
    return customer_segments(
        read_table(spark, data_dir, "bank_transactions"), limits=limits
    )


def learn_case_priority(
    spark: SparkSession, data_dir: str, since: datetime = SCORE_CASES_SINCE
) -> DataFrame:
    """Train on closed cases to predict which new cases will be confirmed, so they can be prioritized.

    Each case alerted at or after ``since`` gets a probability based only on its first version. The
    model is trained on the outcomes of cases alerted before ``since``.
    """
    return case_priorities(read_table(spark, data_dir, "case_versions"), since)


def forecast_alert_volume(
    spark: SparkSession,
    data_dir: str,
    first: date = FORECAST_FROM_FIRST,
    last: date = FORECAST_FROM_LAST,
) -> DataFrame:
    """Forecast each rule's daily alert volume for four weeks, to plan the investigators' workload.

    Trend and weekly seasonality are fitted only on the days from ``first`` to ``last``, then
    extrapolated over the following 28 days.
    """
    return forecast_volumes(read_table(spark, data_dir, "alert_log"), first, last)


def score_live_transactions(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict the fraud probability of each usable message in the clean topic with a saved model.

    The model is first trained on the labelled history. The stream only loads it, and is stopped and
    resumed once during the run.
    """
    work_dir = scratch_folder(spark, "live_scores")
    history, labels = (
        read_table(spark, data_dir, name)
        for name in ("bank_transactions", "fraud_labels")
    )
    live_scores.train(history, labels, work_dir / "models", limits)
    topic = FolderTopic(work_dir / "feed")
    scores = BatchLog(work_dir / "scores", live_scores.SCORED_MESSAGE)
    for _ in replay(
        read_table(spark, data_dir, "clean_messages"), "received_at", topic.folder, 2
    ):
        run_streams(
            live_scores.scoring_stream(
                topic,
                work_dir / "models",
                scores,
                work_dir / "checkpoint",
                AVAILABLE_NOW,
                limits,
            )
        )
    return scores.read().drop("batch_id")
