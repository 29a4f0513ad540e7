"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, using the document with the smallest id as the representative.
2. Shuffle the representatives' PartEnum signatures and drop those that occur only once.
3. Prune as many of each document's most frequent signatures as is safe. This eliminates most
   candidates that share only boilerplate. The remaining signatures are the document's buckets.
4. Verify the pairs that share a bucket (see `links`) and compute connected components from the links.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm import partenum
from ledgerwatch.llm.arrays import mix64, group_runs, hash_to_bucket, is_run_start
from ledgerwatch.llm.by_document import DocumentLookup
from ledgerwatch.llm.links import components, verified_links
from ledgerwatch.llm.tasks import (
    PACKED_SHARD_SCHEMA,
    apply_arrow_udf,
    pack_by_shard,
    shard_count,
    text_slices,
    unpack_entries,
    utf8,
    with_struct_fields,
)
from ledgerwatch.llm.words import as_bytes, exact_threshold, shingle_sets
from ledgerwatch.operators.lookup import LookupTable

DEFAULT_SHINGLE_WORDS = 5
DEFAULT_SIMILARITY = 0.8


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Words are split on ASCII whitespace, A to Z are lower-cased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words forms a single shingle. Output columns:

    - ``doc_id`` and ``n_shingles``: the document id and the size of its shingle set.
    - ``component_id``: the smallest id in its connected component, including its own.
    - ``n_links``: the number of other documents it is linked to.
    - ``representative_id``: the smallest id with an identical shingle set.

    Rows with a null text, no words or a null id are never linked. Rows that share an id are assumed
    to be duplicates.
    """
    threshold = exact_threshold(similarity)
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    texts = docs.select(F.col("doc_id").cast("long"), utf8())
    members = checkpointed(_group_identical_sets(texts, shingle_words))
    is_representative = F.col("doc_id") == F.col("representative_id")
    duplicate_ids = DocumentLookup(
        members.where(~is_representative).select("doc_id").distinct()
    )
    representatives = duplicate_ids.attach(
        texts.where(F.col("doc_id").isNotNull()), "left_anti"
    )
    n_shingles = (
        members.where(is_representative)
        .agg(F.zeroifnull(F.sum("n_shingles")))
        .first()[0]
    )
    n_shards = shard_count(
        docs.sparkSession, int(n_shingles * partenum.signatures_per_feature(threshold))
    )
    shared_postings = checkpointed(
        _shared_signatures(representatives, shingle_words, threshold, n_shards)
    )
    copy_counts = (
        members.where(is_representative & (F.col("copies") > 1))
        .select("doc_id", "copies")
        .distinct()
    )
    bucketed = (
        _buckets(shared_postings)
        .join(copy_counts, "doc_id", "left")
        .fillna(1, "copies")
    )
    candidates = DocumentLookup(bucketed).attach(texts).dropDuplicates(["doc_id"])
    shingled = with_struct_fields(candidates, _shingle_hashes(shingle_words)).drop(
        "text"
    )
    linked = components(verified_links(shingled, threshold)).withColumnRenamed(
        "doc_id", "representative_id"
    )
    return (
        LookupTable(linked, "representative_id")
        .attach(members, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "representative_id").alias("component_id"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            "representative_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Return the document with the smallest id in each `jaccard_join` component, unchanged."""
    duplicate_ids = (
        jaccard_join(docs, shingle_words, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return DocumentLookup(duplicate_ids).attach(docs, "left_anti").to(docs.schema)


def _shingle_hashes(shingle_words: int) -> Column:
    def hash_shingles(texts: pa.Array):
        shingles = shingle_sets(as_bytes(texts), shingle_words)
        return [shingles.holding(shingles.values.view(np.int64)).to_arrow()]

    return apply_arrow_udf(F.col("text"), hash_shingles, "shingles array<long>")


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``n_shingles`` with the ``representative_id`` and number of ``copies`` of its shingle set."""

    def compute_digests(batch: pa.Array):
        shingles = shingle_sets(as_bytes(batch), shingle_words)
        halves = (shingles.reduce(), shingles.holding(mix64(shingles.values)).reduce())
        return shingles.sizes, *(half.view(np.int64) for half in halves)

    digests = with_struct_fields(
        texts,
        apply_arrow_udf(
            F.col("text"), compute_digests, "n_shingles long, low long, high long"
        ),
    )
    digests = checkpointed(digests.drop("text"))
    groups = (
        digests.where("n_shingles > 0")
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("first_id"), F.count("doc_id").alias("copies"))
    )
    has_duplicates = F.col("doc_id").isNotNull() & F.col("copies").isNotNull()
    return (
        LookupTable(groups.where("copies > 1"), "low", "high")
        .attach(digests, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(has_duplicates, F.col("first_id"))
            .otherwise(F.col("doc_id"))
            .alias("representative_id"),
            F.when(has_duplicates, F.col("copies")).otherwise(1).alias("copies"),
        )
    )


def _shared_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction, n_shards: int
) -> DataFrame:
    """Return the postings of all signatures that occur more than once."""

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_shared = np.zeros(0, np.uint64)
        for batch in text_slices(batches):
            shingles = shingle_sets(as_bytes(batch["text"]), shingle_words)
            postings = partenum.build_postings(
                shingles, batch["doc_id"].to_numpy(), threshold
            )
            postings = _mark_shared_signatures(postings)
            signatures = postings["signature"].copy()
            # A signature's shard needs only one posting from this task. The rest are already marked as
            # shared and can go to any shard, so partition them by doc_id to avoid skew from hot signatures.
            is_known = np.isin(signatures, known_shared)
            postings["is_shared"] |= is_known
            shard_keys = np.where(
                is_run_start(signatures) & ~is_known,
                signatures,
                mix64(postings["doc_id"]),
            )
            known_shared = np.unique(signatures[postings["is_shared"]])
            yield pack_by_shard(postings, hash_to_bucket(shard_keys, n_shards))

    def filter_shared(shard: pa.Table) -> pa.Table:
        postings = _mark_shared_signatures(
            unpack_entries(shard, partenum.POSTING).values
        )
        shared_postings = postings.compress(postings["is_shared"])
        other_columns = {
            name: shared_postings[name].copy()
            for name in ("doc_id", "spare", "in_own_band")
        }
        return pa.table(
            {
                "signature": shared_postings["signature"].astype(np.int64),
                **other_columns,
            }
        )

    by_shard = (
        texts.select("doc_id", "text")
        .mapInArrow(shard_postings, PACKED_SHARD_SCHEMA)
        .groupBy("shard")
    )
    return by_shard.applyInArrow(
        filter_shared, "signature long, doc_id long, spare int, in_own_band boolean"
    )


def _mark_shared_signatures(postings: np.ndarray) -> np.ndarray:
    sorted_postings = postings.take(np.argsort(postings["signature"]))
    runs = group_runs(sorted_postings["signature"])
    sorted_postings["is_shared"] |= runs.spread(runs.sizes > 1)
    return sorted_postings


def _buckets(shared_postings: DataFrame) -> DataFrame:
    """Return the candidate documents with their ``buckets``, ``home`` and ``centrality``.

    Prefix filtering uses one global signature order, so two similar documents both retain their rarest
    common signature. Signatures that occur in the same set of documents are merged into one bucket.
    """
    signature_stats = shared_postings.groupBy("signature").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
    )

    def select_rarest(in_band: Column) -> Column:
        signatures = F.collect_set(
            F.when(in_band, F.struct("size", "signature", "first_id", "bucket"))
        )
        prefix_length = F.greatest(
            F.size(signatures) - F.max(F.when(in_band, F.col("spare"))), F.lit(0)
        )
        return F.slice(F.sort_array(signatures), 1, prefix_length)

    def home_sort_key(signature: Column) -> Column:
        return F.struct(
            (-F.floor(F.log(4.0, signature["size"]))).alias("rank"),
            signature["first_id"].alias("id"),
        )

    prefixes = (
        LookupTable(signature_stats, "signature")
        .attach(shared_postings)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.concat(
                select_rarest(F.col("in_own_band")),
                select_rarest(~F.col("in_own_band")),
            ).alias("kept"),
            F.sum("size").alias("centrality"),
        )
    )
    return prefixes.where(F.size("kept") > 0).select(
        "doc_id",
        F.array_distinct("kept.bucket").alias("buckets"),
        F.array_min(F.transform("kept", home_sort_key))["id"].alias("home"),
        "centrality",
    )
