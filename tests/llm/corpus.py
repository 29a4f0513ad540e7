"""Synthetic texts and edge-case rows for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ta",
    "ren",
    "mo",
    "sil",
    "ka",
    "dur",
    "ve",
    "lon",
    "pi",
    "gar",
    "nu",
    "es",
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "result",
    "score",
    "predicted",
    "label",
    "copies",
    "removed",
    "new_text",
    "lines",
    "found",
    "earlier",
    "digest",
    "place",
    "part",
    "first",
    "count",
    "shard",
    "slot",
    "n_words",
    "n_tokens",
    "block",
    "_salt",
)


def generate_words(
    seed: int, count: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: Iterable[str] = SYLLABLES) -> str:
    return " ".join(generate_words(seed, count, syllables))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for new_word in generate_words(seed, n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = (
            rng.choice([[new_word], [], [words[pos], new_word]])
            if len(words) > 1
            else [new_word]
        )
    return " ".join(words)


LONG_TEXT = generate_text(99, 200_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "12 + 3",
    "x",
    "a\x00b",
    "Ünï ünï 梦 🙂",
    "y" * 5000,
    LONG_TEXT,
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_labelled_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int32"
) -> DataFrame:
    schema = pa.schema({"text": pa.string(), "label": label_type})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return one row per edge-case text, a row with a null id, and a pair of duplicate rows."""
    duplicate_row = (first_id - 1, "a row that was delivered twice")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, "a row that has no id"),
        duplicate_row,
        duplicate_row,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def assert_other_columns_preserved(rows: list, *overwritten: str) -> None:
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten
    } == {"mine"}
    assert len(set(rows[0].__fields__)) == len(rows[0])


def split_words(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").encode().lower().decode())
