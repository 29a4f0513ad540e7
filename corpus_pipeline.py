"""Preprocess raw documents into token IDs for language model training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Any column may be null, extra columns pass through regardless of name, identical rows are kept or
dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.folders import scratch_folder
from ledgerwatch.llm.decontamination import drop_contaminated
from ledgerwatch.llm.jaccard import drop_near_duplicates
from ledgerwatch.llm.lines import drop_similar_lines
from ledgerwatch.llm.pieces import encode_texts, load_tokenizer
from ledgerwatch.llm.quality import drop_low_quality
from ledgerwatch.llm.queries import train_quality_classifier, read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, and those rejected by a classifier trained on ``labels``."""
    return drop_low_quality(docs, train_quality_classifier(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words.

    Recomputes ``n_chars`` if the column is present.
    """
    deduped_df = drop_similar_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and a flag for whether the tokens decode to the original text."""
    return encode_texts(docs, load_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output under the shared checkpoint directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs
