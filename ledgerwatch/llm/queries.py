"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.by_document import DocumentLookup
from ledgerwatch.llm.convnet import Network
from ledgerwatch.llm.cross_entropy import cross_entropy_difference
from ledgerwatch.llm.decontamination import find_benchmark_passages
from ledgerwatch.llm.jaccard import jaccard_join
from ledgerwatch.llm.language import fit_languages, identify_language
from ledgerwatch.llm.lines import remove_similar_lines
from ledgerwatch.llm.neighbours import nearest_neighbours
from ledgerwatch.llm.pieces import encode_texts, load_tokenizer
from ledgerwatch.llm.quality import fit_quality, score_quality
from ledgerwatch.llm.sharding import assign_shards, build_balanced_tree, shard_placement
from ledgerwatch.llm.tasks import utf8
from ledgerwatch.llm.toxicity import fit_toxicity, score_toxicity
from ledgerwatch.llm.training import is_held_out
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.sources.tables import table_folder

_RECORD_HEADER_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_folder(spark, data_dir, table_name).path)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    return fit_quality(
        _load_training_examples(spark, data_dir, "quality", is_held_out(4, 2))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    model = fit_languages(
        docs.where(~held_out).select("text", F.col("lang").alias("label"))
    )
    return identify_language(_texts(spark, data_dir, held_out=held_out), model).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (Jaccard >= 0.85 on 4-word shingles)."""
    return jaccard_join(_texts(spark, data_dir), shingle_words=4, similarity=0.85)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other_id, common = a.n AND common = b.n AS is_equal
    FROM pairs JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       count(other_id) AS n_links, least(doc_id, min(other_id) FILTER (is_equal)) AS representative_id
FROM sizes LEFT JOIN links USING (doc_id) GROUP BY sizes.doc_id, n
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    matches = find_benchmark_passages(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
                            FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot by id, and the shard it would get with ``num_shards + 1``."""
    records = _texts(spark, data_dir).select(
        "doc_id",
        (
            F.zeroifnull(F.octet_length("text")).cast("long") + _RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = shard_placement(
        F.col("doc_id"), build_balanced_tree(num_shards + 1)
    )["shard"].alias("grown_shard")
    sharded_df = assign_shards(records, build_balanced_tree(num_shards))
    return sharded_df.select(
        *records.columns, "shard", "slot", scaled_out_shard, "region", "rack"
    )


def target_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using those labelled high quality as the target."""
    target_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id", "quality")
    )
    docs = DocumentLookup(target_labels.distinct()).attach(
        _texts(spark, data_dir), "left"
    )
    return cross_entropy_difference(docs, is_target=F.col("quality").isNotNull())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the labels are held out from training."""
    held_out = is_held_out(3, 1)
    model = fit_toxicity(_load_training_examples(spark, data_dir, "toxic", held_out))
    return score_toxicity(_texts(spark, data_dir, held_out=held_out), model).drop(
        "text"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_texts(_texts(spark, data_dir), load_tokenizer(model_path)).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-quality probability. A quarter of the labels are held out from training."""
    docs = _texts(spark, data_dir, held_out=is_held_out(4, 2))
    return score_quality(docs, train_quality_classifier(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def _texts(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .withColumns(columns)
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return LookupTable(labels.where(~held_out).distinct(), "doc_id").attach(
        _texts(spark, data_dir)
    )
