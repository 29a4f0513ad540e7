"""Tests for report ordering, tie-breaking, rounding and publishing."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerwatch.jobs.reporting import publish_reports, read_report
from ledgerwatch.operators import reports
from ledgerwatch.plans.catalog import named_queries
from ledgerwatch.schemas import ALERT
from ledgerwatch.sources.tables import read_table
from tests.compare import assert_rows_equal, run_sql
from tests.rows import alert, collect_column, create_df

ORDERED_REPORTS = [
    *(name for name in reports.STANDING_REPORTS if name != "alert_summary"),
    "latest_cases",
]


@pytest.mark.parametrize("name", [*ORDERED_REPORTS, "recent_case_report"])
def test_row_order_matches_reference_sql(spark, odd_bank, name):
    query = named_queries()[name]
    _, expected_rows = run_sql(odd_bank, query.sql)
    for actual_row, expected_row in zip(
        query.run(spark, odd_bank).collect(), expected_rows, strict=True
    ):
        assert_rows_equal([actual_row], [expected_row])


def test_amount_histogram_rounds_millions_half_to_even(spark):
    alerts_df = create_df(
        spark,
        [alert(amount=100.5e6), alert(amount=101.5e6), alert(amount=102.5e6)],
        ALERT,
    )
    assert_rows_equal(reports.amount_histogram(alerts_df), [(102.0, 2), (100.0, 1)])


def test_type_share_rounds_percentages_half_to_even(spark):
    alerts_df = create_df(
        spark, [alert(rule="A")] + [alert(rule="B")] * 3 + [alert(rule="C")] * 28, ALERT
    )
    assert collect_column(reports.type_share(alerts_df), "percentage") == [
        87.5,
        9.38,
        3.12,
    ]


def test_top_customers_breaks_ties_by_lowest_id(spark):
    alerts_df = create_df(spark, map(alert, "ddcba"), ALERT)
    assert collect_column(reports.top_customers(alerts_df, k=2), "customer_id") == [
        "d",
        "a",
    ]


def test_republishing_overwrites_all_reports(spark, odd_bank, folder):
    publish_reports(create_df(spark, [alert()], ALERT), folder)
    alerts_df = read_table(spark, odd_bank, "alert_log")
    publish_reports(alerts_df, folder)
    for name, build_report in reports.STANDING_REPORTS.items():
        assert_rows_equal(read_report(folder, name), build_report(alerts_df))


def test_single_report_failure_preserves_previous_snapshot(spark, folder, monkeypatch):
    publish_reports(create_df(spark, [alert("earlier")], ALERT), folder)
    with pytest.raises(PySparkException, match="out of paper"):
        failing_col = F.raise_error("out of paper").cast("int").alias("figure")
        monkeypatch.setitem(
            reports.STANDING_REPORTS,
            "alert_summary",
            lambda alerts_df: alerts_df.select(failing_col),
        )
        publish_reports(create_df(spark, [alert("later")], ALERT), folder)
    assert collect_column(
        read_report(folder, "top_alerted_customers"), "customer_id"
    ) == ["earlier"]
