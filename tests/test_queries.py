"""Tests that compare catalog queries with their reference SQL, run in DuckDB."""

import pytest

from ledgerwatch.plans.catalog import named_queries
from tests.compare import assert_matches_sql

QUERIES = named_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if query.sql]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_on_bank_tables(spark, bank, name):
    row_count = assert_matches_sql(
        QUERIES[name].run(spark, bank), bank, QUERIES[name].sql
    )
    assert row_count > 0


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_on_edge_cases_with_skew_handling(
    spark, odd_bank, as_if_huge, name
):
    row_count = assert_matches_sql(
        QUERIES[name].run(spark, odd_bank), odd_bank, QUERIES[name].sql
    )
    assert row_count > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_bank, name):
    result_df = QUERIES[name].run(spark, empty_bank)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, empty_bank, QUERIES[name].sql)
    else:
        expected_row_counts = {"alert_summary": 1, "stream_health_metrics": 5}
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)


def test_every_query_documents_its_purpose():
    assert [name for name, query in QUERIES.items() if not query.purpose] == []
