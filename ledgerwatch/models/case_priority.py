"""Rank new cases by their probability of being confirmed."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.functions.fields import is_finite
from ledgerwatch.functions.times import timestamp_ntz_literal
from ledgerwatch.models import classifier
from ledgerwatch.models.habits import is_night, log_magnitude
from ledgerwatch.operators.cases import CASE_FACTS, STATUS
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.vocabulary import CONFIRMED, DISMISSED

# Feature hashing needs no vocabulary of rule names, so new rules can be scored immediately.
_HASHED_FEATURES = 1024


def case_priorities(versions: DataFrame, since: datetime) -> DataFrame:
    """Compute ``priority_score`` for cases alerted at or after ``since``, using only their first version.

    The model is trained on the outcomes of cases alerted before ``since``.
    """
    cases = checkpointed(_case_features_and_labels(versions))
    is_new = F.col("alert_timestamp") >= timestamp_ntz_literal(since)
    is_training = ~is_new & F.col("label").isNotNull()
    # Amounts vary widely between rules, so centre each case on its own rule's mean.
    rule_means = (
        cases.where(is_training)
        .groupBy("fraud_type")
        .agg(F.avg("size").alias("typical_size"))
    )
    numeric_features = {
        "relative_size": F.col("size") - F.col("typical_size"),
        "log_count": F.log1p(F.greatest("transaction_count", F.lit(0))),
        "at_night": is_night("alert_timestamp"),
        "lacks_total": F.col("size").isNull(),
        "lacks_account": F.col("account_id").isNull(),
    }
    joined = LookupTable(rule_means, "fraud_type").attach(cases, "left")
    features_df = joined.withColumns(
        {
            name: F.zeroifnull(value.cast("double"))
            for name, value in numeric_features.items()
        }
    )
    input_cols = ["fraud_type", *numeric_features]
    encoder = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = classifier.fit(features_df.where(is_training), input_cols, encoder)
    scored = classifier.with_probability(
        model, features_df.where(is_new), "priority_score"
    )
    return scored.select("case_id", "fraud_type", "priority_score")


def _case_features_and_labels(versions: DataFrame) -> DataFrame:
    outcome = F.when(F.col(STATUS) == CONFIRMED, 1).when(F.col(STATUS) == DISMISSED, 0)
    cases = versions.groupBy("case_id").agg(
        F.min_by(F.struct(*CASE_FACTS), "version_no").alias("opening"),
        F.max_by(outcome, "version_no").alias("label"),
    )
    log_amount = F.when(is_finite("total_amount"), log_magnitude("total_amount"))
    return cases.select("case_id", "opening.*", "label").withColumn("size", log_amount)
