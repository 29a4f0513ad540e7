"""Benchmark decontamination: detect evaluation passages in documents to keep them out of training data."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.llm.tasks import (
    MEGABYTE,
    apply_arrow_udf,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from ledgerwatch.llm.words import NOT_ALPHANUMERIC, as_bytes, split_words
from ledgerwatch.llm.wu_manber import WindowSearch
from ledgerwatch.operators.frames import with_columns_evaluated_once, union_all
from ledgerwatch.operators.lookup import LookupTable

DEFAULT_WINDOW_WORDS = 10
DEFAULT_PASS_BYTES = 4 * MEGABYTE

_WINDOWS_PER_CHUNK = 1000
_ARRAY_FIELDS = ("hit_words", "item_ids")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    pass_bytes: int = DEFAULT_PASS_BYTES,
) -> DataFrame:
    """Search each document's full text for any ``window_words`` consecutive words of a ``benchmark`` item.

    Each item has an ``item_id`` and a ``text``. Items shorter than the window are matched in full, and
    items with no words are ignored. A word is a run of ASCII letters, digits or non-ASCII characters,
    with A to Z lower-cased. Adds these columns:

    - ``n_words``: the word count, or 0 for a null text.
    - ``hit_words``: the 0-based positions of the words covered by a match.
    - ``item_ids``: the distinct non-null ids of the matched items, sorted as strings.

    Each task holds search tables for about ``pass_bytes`` of benchmark text, and documents are not
    shuffled. A larger benchmark takes several passes over the documents, with the same result.
    """
    annotated, matches_col = _with_benchmark_matches(
        docs, benchmark, window_words, pass_bytes
    )
    return with_struct_fields(annotated, F.col(matches_col)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    pass_bytes: int = DEFAULT_PASS_BYTES,
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_passages` and return the rest unchanged."""
    annotated, matches_col = _with_benchmark_matches(
        docs, benchmark, window_words, pass_bytes
    )
    return annotated.where(F.size(F.col(matches_col)["hit_words"]) == 0).drop(
        matches_col
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, pass_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of benchmark matches, and the name of that column."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    chunks = _chunk_benchmark(benchmark, window_words)
    n_passes = math.ceil(
        (chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / pass_bytes
    )
    pass_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    matches_col, extra_col, digest_col = (
        unique_column_name(docs, name) for name in ("found", "earlier", "digest")
    )

    annotated = with_columns_evaluated_once(
        docs, **{matches_col: _search(chunks.where(pass_id == 0), window_words)}
    )
    arrays = {name: F.col(matches_col)[name] for name in _ARRAY_FIELDS}
    if n_passes > 1:
        texts = docs.select("text", F.sha2(utf8(), 256).alias(digest_col))
        extra_passes = (
            with_struct_fields(texts, _search(chunks.where(pass_id == i), window_words))
            for i in range(1, n_passes)
        )
        hits = union_all(
            checkpointed(df.where(F.size("hit_words") > 0).drop("text"))
            for df in extra_passes
        )
        merged = F.struct(
            *[F.flatten(F.collect_set(name)).alias(name) for name in _ARRAY_FIELDS]
        )
        hits_by_digest = LookupTable(
            hits.groupBy(digest_col).agg(merged.alias(extra_col)), digest_col
        )
        annotated = hits_by_digest.attach(
            annotated.withColumn(digest_col, F.sha2(utf8(), 256)), "left"
        )
        arrays = {
            name: F.coalesce(F.concat(array, F.col(extra_col)[name]), array)
            for name, array in arrays.items()
        }
    deduplicated = [
        F.sort_array(F.array_distinct(F.array_compact(arrays[name]))).alias(name)
        for name in _ARRAY_FIELDS
    ]
    result = F.struct(F.col(matches_col)["n_words"].alias("n_words"), *deduplicated)
    return (
        annotated.withColumn(matches_col, result).drop(extra_col, digest_col),
        matches_col,
    )


def _chunk_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into overlapping chunks that preserve every window, so a large item can span several passes."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = with_columns_evaluated_once(
        items, words=split_words("text", NOT_ALPHANUMERIC)
    ).where(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    chunks = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_CHUNK)),
        lambda start: F.array_join(
            F.slice("words", start, _WINDOWS_PER_CHUNK + window_words - 1), " "
        ),
    )
    return items.select("item_id", F.explode(chunks).alias("text")).distinct()


def _search(chunks: DataFrame, window_words: int) -> Column:
    chunk_table = chunks.toArrow()
    item_ids = chunk_table["item_id"].combine_chunks()
    matcher = WindowSearch(as_bytes(chunk_table["text"]), window_words)

    def search_batch(texts: pa.Array):
        n_words, hits, items = matcher.search(as_bytes(texts))
        hits = hits.holding(hits.values.astype(np.int32))
        items = items.holding(item_ids.take(items.values))
        return n_words, hits.to_arrow(), items.to_arrow()

    return apply_arrow_udf(
        utf8(),
        search_batch,
        "n_words long, hit_words array<int>, item_ids array<string>",
        2 * MEGABYTE,
    )
