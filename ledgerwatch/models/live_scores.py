"""Streaming fraud scoring for the clean topic, using only the message and its customer's amount baseline."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder
from ledgerwatch.models import classifier, habits
from ledgerwatch.operators.frames import cached
from ledgerwatch.operators.lookup import LookupTable, semi_join_on_keys
from ledgerwatch.operators.rules import is_high_amount
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.transactions import decode_routed, filter_usable
from ledgerwatch.operators.tuning import latest_verdicts
from ledgerwatch.schemas import DOUBLE, LONG, TEXT, record
from ledgerwatch.settings import DEFAULT_LIMITS, LIVE_TRIGGERS, Limits, TriggerConfig
from ledgerwatch.sources.parquet import append_parquet, read_parquet
from ledgerwatch.sources.stores import BatchSink, VersionedFolders
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe
from ledgerwatch.vocabulary import TRANSFER, WITHDRAWAL

SCORED_MESSAGE = record(
    partition_no=LONG,
    msg_offset=LONG,
    transaction_id=TEXT,
    customer_id=TEXT,
    fraud_score=DOUBLE,
)

_BASELINE_SCHEMA = record(customer_id=TEXT, usual_size=DOUBLE)
_HOURS_PER_SHIFT = 6


def train(
    records: DataFrame,
    labels: DataFrame,
    model_dir: Folder,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Train on labelled ``records`` and save the model and customer baselines as one version."""
    by_customer = (
        filter_usable(records).where(~is_high_amount(limits)).groupBy("customer_id")
    )
    baselines = LookupTable(
        by_customer.agg(F.avg(habits.log_magnitude("amount")).alias("usual_size")),
        "customer_id",
    )
    labelled = LookupTable(latest_verdicts(labels), "transaction_id").attach(
        filter_usable(records), probed=sample_for_skew(records)
    )
    features = _features(limits)
    train_df = (
        baselines.attach(labelled, "left")
        .withColumns(features)
        .withColumnRenamed("verdict", "label")
    )
    model = classifier.fit(
        train_df,
        list(features),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    )
    with VersionedFolders(model_dir).draft() as draft:
        model.save((draft / "model").path)
        append_parquet(baselines.table, draft / "usual_sizes")


def scoring_stream(
    clean_topic: Topic,
    model_dir: Folder,
    sink: BatchSink,
    checkpoint: Folder,
    trigger: TriggerConfig = LIVE_TRIGGERS.amount_rule,
    limits: Limits = DEFAULT_LIMITS,
) -> Stream:
    """Build a stream that writes a ``SCORED_MESSAGE`` per usable message, using the latest model at startup.

    Scoring is stateless, so identical payloads get identical scores.
    """
    version = VersionedFolders(model_dir).current()
    model = PipelineModel.load((version / "model").path)
    baselines = read_parquet(version / "usual_sizes", _BASELINE_SCHEMA)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            joined = LookupTable(
                semi_join_on_keys(baselines, batch, "customer_id"), "customer_id"
            ).attach(batch, "left")
            features_df = joined.withColumns(_features(limits))
            sink.write(
                classifier.with_probability(model, features_df, "fraud_score"), batch_id
            )

    writer = filter_usable(
        decode_routed(subscribe(clean_topic, trigger))
    ).writeStream.foreachBatch(score_batch)
    return Stream("scores", writer, checkpoint, trigger, clean_topic)


def _features(limits: Limits) -> dict[str, Column]:
    """Build the feature expressions. Customers without a baseline get zero ``excess``."""
    hour_bucket = F.floor(F.hour("txn_time") / _HOURS_PER_SHIFT)
    is_high = is_high_amount(limits)
    features = {
        f"{amount_band}_in_shift_{bucket}": condition & (hour_bucket == bucket)
        for amount_band, condition in (("high", is_high), ("ordinary", ~is_high))
        for bucket in range(24 // _HOURS_PER_SHIFT)
    }
    features |= {
        "excess": F.when(is_high, 0).otherwise(
            F.least(
                habits.excess_over_baseline(habits.log_magnitude("amount")), F.lit(3.0)
            )
        ),
        "just_under_limit": F.col("amount").between(0.9 * limits.amount, limits.amount),
        "transfer": F.col("transaction_type") == TRANSFER,
        "withdrawal": F.col("transaction_type") == WITHDRAWAL,
    }
    return {name: value.cast("double") for name, value in features.items()}
