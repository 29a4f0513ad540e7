"""Test that bitmap-filtered joins match plain joins and avoid shuffling unmatched documents."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import by_document
from ledgerwatch.llm.by_document import DocumentLookup
from tests.compare import assert_rows_equal
from tests.llm import corpus

EDGE_CASE_IDS = [
    None,
    -(2**63),
    -1,
    0,
    63,
    63,
    64,
    by_document.BITMAP_BITS + 63,
    2**63 - 1,
]


def create_findings_df(spark, doc_ids):
    return corpus.create_documents_df(
        spark, [(doc_id, f"note {doc_id}") for doc_id in doc_ids]
    ).toDF("doc_id", "note")


@pytest.mark.parametrize("bits", [67, by_document.BITMAP_BITS])
def test_each_join_type_matches_plain_join_despite_bitmap_collisions(
    spark, as_if_huge, monkeypatch, bits
):
    monkeypatch.setattr(by_document, "BITMAP_BITS", bits)
    docs = corpus.create_documents_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in [*EDGE_CASE_IDS, *range(100, 300)]],
    )
    docs = docs.withColumns(dict.fromkeys(("word", "BITS", "a.b"), F.lit("mine")))
    findings = create_findings_df(spark, [None, -(2**63), 63, 200, 200, 999, 2**63 - 1])
    lookup = DocumentLookup(findings)
    for how in ("inner", "left", "left_anti"):
        assert_rows_equal(lookup.attach(docs, how), docs.join(findings, "doc_id", how))


def test_left_join_with_empty_lookup_keeps_all_documents(spark, as_if_huge):
    docs = corpus.create_documents_df(spark, [(1, "a"), (None, None)])
    assert_rows_equal(
        DocumentLookup(create_findings_df(spark, [])).attach(docs, "left"),
        [(1, "a", None), (None, None, None)],
    )


def test_only_matching_documents_reach_shuffle_join(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(
        by_document.LookupTable, "attach", lambda lookup, df, how, probed: df
    )
    docs = corpus.create_documents_df(
        spark, [(doc_id, "text") for doc_id in range(1000)]
    )
    assert_rows_equal(
        DocumentLookup(create_findings_df(spark, [63, 700])).attach(docs),
        [(63, "text"), (700, "text")],
    )
