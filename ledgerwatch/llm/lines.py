"""Corpus-wide removal of lines that are near-duplicates of an earlier line.

Exact duplicates are found with an aggregation. The remaining lines go through the exact similarity
join in `prefix_filter`. One earlier match is enough to remove a line, so each line is first verified
against its best candidate only, and just the few left unresolved are verified against all candidates.
A cluster of near-duplicates therefore costs about one comparison per line.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm import prefix_filter
from ledgerwatch.llm.arrays import hash_to_bucket
from ledgerwatch.llm.by_document import DocumentLookup
from ledgerwatch.llm.tasks import (
    PACKED_SHARD_SCHEMA,
    pack_by_shard,
    shard_count,
    text_slices,
    unpack_entries,
    unique_column_name,
    utf8,
)
from ledgerwatch.llm.words import (
    WHITE_SPACE,
    Words,
    are_similar,
    as_bytes,
    exact_threshold,
    split_words,
)
from ledgerwatch.operators.frames import with_columns_evaluated_once
from ledgerwatch.operators.lookup import LookupTable

DEFAULT_SIMILARITY = 0.8

_COUNTER = np.dtype("<i8")
_COUNTER_RANGES = 64


def remove_similar_lines(
    docs: DataFrame, similarity: float = DEFAULT_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines``.

    ``n_lines`` is the original line count, and ``removed_lines`` holds the zero-based numbers of the
    lines matched by `find_near_duplicate_lines`. Every row is returned, with empty text if all its lines
    are removed. Null text has no lines and stays null. Rows with the same id are treated as one
    document, so the same line numbers are removed from each.
    """
    removed_col = unique_column_name(docs, "removed")
    with_line_counts = docs.withColumn(
        "n_lines", F.zeroifnull(F.array_size(_split_lines()))
    )
    deduplicated = _remove_matched_lines(with_line_counts, similarity, removed_col)
    return deduplicated.withColumn(
        "removed_lines", F.coalesce(removed_col, F.array())
    ).drop(removed_col)


def drop_similar_lines(
    docs: DataFrame, similarity: float = DEFAULT_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines, and drop documents that lose all their words as a result."""
    removed_col = unique_column_name(docs, "removed")
    deduplicated = _remove_matched_lines(docs, similarity, removed_col)
    return deduplicated.where(F.col(removed_col).isNull() | _has_word()).to(docs.schema)


def find_near_duplicate_lines(
    docs: DataFrame, similarity: float = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the ``doc_id`` and ``line`` number of each line that is similar to an earlier line.

    The earlier line may itself be a duplicate. Lines are split on line feeds and ordered by ``doc_id``,
    then by position. Two lines are similar if their word sets have a Jaccard similarity of at least
    ``similarity``. Words are split on ASCII whitespace, and only A to Z are lowercased. Lines without
    words and rows with a null id are ignored.
    """
    threshold = exact_threshold(similarity)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    duplicate_lookup = DocumentLookup(
        _collect_line_numbers(_find_exact_duplicate_lines(texts), "copies")
    )
    postings = checkpointed(_candidate_postings(texts, duplicate_lookup, threshold))
    exact_duplicates = duplicate_lookup.table.select(
        "doc_id", F.explode("copies").alias("line")
    )
    return exact_duplicates.unionByName(
        _verify_matches(postings, checkpointed(_line_texts(texts, postings)), threshold)
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_word() -> Column:
    return F.btrim("text", F.lit(WHITE_SPACE.decode())) != ""


def _remove_matched_lines(
    docs: DataFrame, similarity: float, removed_col: str
) -> DataFrame:
    """Remove near-duplicate lines and record their numbers in ``removed_col`` (null if there are none)."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    annotated = DocumentLookup(
        _collect_line_numbers(find_near_duplicate_lines(docs, similarity), removed_col)
    ).attach(docs, "left")
    text = F.when(
        F.col(removed_col).isNotNull(),
        F.transform(F.array(_split_lines()), join_remaining_lines)[0],
    )
    new_text_col = unique_column_name(annotated, "new_text")
    annotated = with_columns_evaluated_once(annotated, **{new_text_col: text})
    return annotated.withColumn("text", F.coalesce(new_text_col, "text")).drop(
        new_text_col
    )


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    return lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.col("line").cast("int"))).alias(output_col)
    )


def _find_exact_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Return the lines that exactly duplicate an earlier line, compared by 128-bit hash."""
    lines = texts.select("doc_id", F.posexplode(_split_lines()).alias("line", "text"))
    hashed = lines.where(_has_word()).select(
        F.xxhash64("text").alias("low"),
        F.xxhash64(F.lit(1), "text").alias("high"),
        F.struct("doc_id", "line").alias("place"),
    )
    hashed = checkpointed(hashed)
    groups = hashed.groupBy("low", "high").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicate_hashes = LookupTable(
        groups.where("copies > 1").drop("copies"), "low", "high"
    )
    return duplicate_hashes.attach(hashed).where("place > first").select("place.*")


def _word_counts(texts: DataFrame) -> np.ndarray:
    """Count word occurrences per frequency bucket across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(prefix_filter.RARITY_CELLS, _COUNTER)
        for batch in text_slices(batches):
            word_hashes = Words(as_bytes(batch["text"]), WHITE_SPACE).hashes()
            np.add.at(counts, prefix_filter.frequency_buckets(word_hashes.values), 1)
        if counts.any():
            ranges = [chunk.tobytes() for chunk in np.split(counts, _COUNTER_RANGES)]
            yield pa.record_batch(
                {"range": np.arange(_COUNTER_RANGES), "counts": ranges}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(counts.as_buffer(), _COUNTER)
                for counts in batch["counts"]
            )
        yield pa.record_batch(
            {"range": batch["range"][:1], "counts": [total.tobytes()]}
        )

    schema = "range long, counts binary"
    totals = (
        texts.select(utf8())
        .mapInArrow(count_partition, schema)
        .groupBy("range")
        .applyInArrow(merge_counts, schema)
    )
    bucket_counts = np.zeros(prefix_filter.RARITY_CELLS, _COUNTER).reshape(
        _COUNTER_RANGES, -1
    )
    for range_id, counts in totals.collect():
        bucket_counts[range_id] = np.frombuffer(counts, _COUNTER)
    return bucket_counts.ravel()


def _candidate_postings(
    texts: DataFrame, duplicate_lookup: DocumentLookup, threshold: Fraction
) -> DataFrame:
    counts = _word_counts(texts)
    frequency_levels = (np.log2(counts + 1) * prefix_filter.LEVELS_PER_DOUBLING).astype(
        np.uint8
    )
    # The word count is an upper bound on the number of postings; long lines produce far fewer.
    num_shards = shard_count(texts.sparkSession, int(counts.sum()))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            deduplicated = list(
                map(_blank_lines, as_bytes(batch["text"]), batch["copies"].to_pylist())
            )
            postings, shard_keys = prefix_filter.prefix_postings(
                deduplicated, batch["doc_id"].to_numpy(), frequency_levels, threshold
            )
            yield pack_by_shard(postings, hash_to_bucket(shard_keys, num_shards))

    def filter_shard(shard: pa.Table) -> pa.Table:
        return prefix_filter.filter_postings(
            unpack_entries(shard, prefix_filter.POSTING).values, threshold
        )

    packed_postings = (
        duplicate_lookup.attach(texts, "left")
        .select("doc_id", utf8(), "copies")
        .mapInArrow(emit_postings, PACKED_SHARD_SCHEMA)
    )
    return packed_postings.groupBy("shard").applyInArrow(
        filter_shard, prefix_filter.SURVIVORS
    )


def _blank_lines(text: bytes, numbers: list[int] | None) -> bytes:
    if not numbers:
        return text
    numbers_to_blank = set(numbers)
    return b"\n".join(
        b"" if number in numbers_to_blank else line
        for number, line in enumerate(text.split(b"\n"))
    )


def _line_texts(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``line`` and ``text`` of every line referenced in ``postings``."""
    line_lookup = DocumentLookup(
        _collect_line_numbers(postings.select("doc_id", "line").distinct(), "numbers")
    )
    with_lines = with_columns_evaluated_once(
        line_lookup.attach(texts), lines=_split_lines()
    )
    selected_lines = F.transform(
        "numbers", lambda n: F.struct(n.cast("long"), F.get("lines", n))
    )
    return with_lines.select(
        "doc_id", F.inline(selected_lines).alias("line", "text")
    ).distinct()


def _join_pair_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each pair's ``text`` and ``earlier_text``.

    Both joins use ``lines`` without renaming any columns, so that Spark can reuse a single shuffle.
    """

    def join_text(df: DataFrame, location_col: str) -> DataFrame:
        return (
            df.select("*", f"{location_col}.*")
            .join(lines, ["doc_id", "line"])
            .drop("doc_id", "line")
        )

    return join_text(
        join_text(pairs, "earlier").withColumnRenamed("text", "earlier_text"), "place"
    )


def _verify_matches(
    candidates: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lines with a verified earlier match, trying the best candidate, then unresolved lines, then all."""
    postings = candidates.select(
        "word",
        "is_open",
        "distance",
        F.struct("doc_id", "line").alias("place"),
        F.struct(
            F.col("guess_doc_id").alias("doc_id"), F.col("guess_line").alias("line")
        ).alias("earlier"),
        F.struct("size", "rest", "low", "high").alias("traits"),
    )

    def verify_pairs(pairs: DataFrame) -> LookupTable:
        word_sets = (
            F.array_distinct(split_words(text_col, WHITE_SPACE))
            for text_col in ("text", "earlier_text")
        )
        tokenized = with_columns_evaluated_once(
            _join_pair_texts(pairs, lines),
            **dict(zip(("words", "earlier_words"), word_sets)),
        )
        return LookupTable(
            tokenized.where(are_similar("words", "earlier_words", threshold)).select(
                "place"
            ),
            "place",
        )

    first_pass_matches = verify_pairs(
        _nearest_candidates(postings.where(F.col("distance").isNotNull()))
    )
    unresolved = checkpointed(
        first_pass_matches.attach(postings.where("is_open"), "left_anti")
    )
    # Each partition of a split posting list leaves its first line unresolved. These mostly match each other.
    second_pass_matches = verify_pairs(
        _nearest_candidates(_candidate_pairs(unresolved, unresolved, threshold))
    )
    remaining_pairs = _candidate_pairs(
        second_pass_matches.attach(unresolved, "left_anti"), postings, threshold
    )
    final_pass_matches = verify_pairs(
        remaining_pairs.select("place", "earlier").distinct()
    )
    return (
        first_pass_matches.table.union(second_pass_matches.table)
        .union(final_pass_matches.table.distinct())
        .select("place.*")
    )


def _candidate_pairs(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join probes to earlier postings on ``word`` and return the pairs that pass the candidate filters."""
    candidates = postings.select(
        "word", F.col("place").alias("earlier"), F.col("traits").alias("other")
    )
    pairs = (
        LookupTable(probes.select("word", "place", "traits"), "word")
        .attach(candidates)
        .where("earlier < place")
    )
    probe_stats = F.col("traits")
    candidate_stats = F.col("other")
    filtered_pairs = pairs.where(
        prefix_filter.pass_filters(probe_stats, candidate_stats, threshold)
    )
    return filtered_pairs.select(
        "place",
        "earlier",
        prefix_filter.sketch_distance(probe_stats, candidate_stats).alias("distance"),
    )


def _nearest_candidates(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("place").agg(
        F.min(F.struct("distance", "earlier"))["earlier"].alias("earlier")
    )
