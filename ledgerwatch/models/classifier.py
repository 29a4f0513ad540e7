"""Logistic regression classifier shared by transaction and case scoring."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.operators.frames import union_all

# Regularisation strength as an equivalent sample size, so its effect shrinks as labels accumulate.
PRIOR_EXAMPLES = 10.0
_ANCHOR_WEIGHT = 0.01


def fit(
    train_df: DataFrame, input_cols: Sequence[str], encoder: Transformer
) -> PipelineModel:
    """Fit a classifier for ``label`` (0 or 1) on the ``features`` that ``encoder`` builds from ``input_cols``."""
    train_df = checkpointed(
        train_df.select(*input_cols, "label", F.lit(1.0).alias("weight"))
    )
    # Add one low-weight synthetic row per class so training works before both labels have been observed.
    synthetic_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("int").alias("label"), F.lit(_ANCHOR_WEIGHT).alias("weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_EXAMPLES / (train_df.count() + 1),
        maxIter=50,
        tol=1e-4,
    )
    encoded = encoder.transform(union_all([train_df, synthetic_df]).fillna(0.0))
    return PipelineModel([encoder, regression.fit(encoded)])


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability of label 1 as column ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
