"""Tests for physical plan properties (scans, shuffles and joins) that hold at any data size."""

import re

import pytest

from ledgerwatch.jobs.backfill import LIVE_RULES
from ledgerwatch.operators.exports import export_records
from ledgerwatch.operators.rules import detect_fraud
from ledgerwatch.operators.transactions import decode_raw, filter_usable
from ledgerwatch.plans.catalog import named_queries
from ledgerwatch.schemas import HISTORY
from ledgerwatch.session import preferring
from ledgerwatch.sources.tables import read_table, recorded_exports
from tests.compare import get_physical_plan
from tests.rows import append_parquet_file, time_after_start, txn

# Maximum (scans, shuffles) allowed per query when hot keys are split to handle skew.
PLAN_BUDGETS = {
    "validate_history": (1, 0),
    "missing_field_alerts": (1, 0),
    "invalid_type_alerts": (1, 0),
    "customer_daily_stats": (1, 1),
    "suspicious_daily_amount_alerts": (1, 1),
    "top_alerted_customers": (1, 1),
    "alert_summary": (1, 1),
    "latest_cases": (1, 1),
    "quarantine_reasons": (1, 1),
    "rule_case_outcomes": (1, 2),
    "rule_overlap": (1, 2),
    "weekly_amount_drift": (1, 3),
    "approx_amount_quantiles": (1, 1),
    "approx_active_customers": (1, 2),
    "high_amount_rate_cube": (1, 2),
    "daily_quality_scorecard": (1, 2),
    "dedupe_transactions": (1, 2),
    "trimmed_customer_baselines": (1, 1),
    "rule_threshold_sweep": (1, 3),
    "rolling_day_count_alerts": (1, 3),
    "pattern_anomaly_alerts": (3, 3),
    "location_change_alerts": (3, 3),
    "alert_type_share": (1, 1),
    "customer_running_balance": (2, 3),
    "customer_risk_profile": (3, 3),
}


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (Scan \w+|\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_query_stays_within_plan_budget_and_runs_in_jvm(
    spark, odd_bank, as_if_huge, name
):
    operators = extract_operators(
        get_physical_plan(named_queries()[name].run(spark, odd_bank))
    )
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert (
        1 <= operators.count("Scan parquet") <= max_scans
        and operators.count("Exchange") <= max_shuffles
    )
    assert [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ] == []


def test_payload_amount_and_timestamp_are_each_parsed_once(spark, bank):
    plan = get_physical_plan(
        filter_usable(decode_raw(read_table(spark, bank, "raw_messages")))
    )
    assert [
        plan.count(expr)
        for expr in ("json_tuple(", " as double)", " as timestamp_ntz)")
    ] == [1, 1, 1]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, bank):
    plan = get_physical_plan(named_queries()["high_amount_histogram"].run(spark, bank))
    assert "EqualTo(fraud_type,HIGH_AMOUNT)" in plan and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<amount:double,fraud_type:string>" in plan


def test_export_lines_join_headers_without_shuffle(spark, bank):
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(export_records(recorded_exports(spark, bank).read()))
    assert "Exchange" not in extract_operators(plan)


def test_header_scan_pushes_down_line_number_filter(spark, bank):
    assert "LessThanOrEqual(line_no,1)" in get_physical_plan(
        recorded_exports(spark, bank).read().headers
    )


def test_peek_applies_partial_window_limit_before_shuffle(spark, bank):
    plan = get_physical_plan(named_queries()["peek_topic_messages"].run(spark, bank))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(("copies", "scans"), [(0, 4), (400, 5)])
def test_fraud_rules_add_scan_only_for_heavily_duplicated_rows(
    spark, tmp_path, as_if_huge, copies, scans
):
    append_parquet_file(
        tmp_path,
        [txn(i, time_after_start(minutes=i)) for i in range(400)] + [txn()] * copies,
        HISTORY,
    )
    assert (
        extract_operators(
            get_physical_plan(detect_fraud(spark.read.parquet(str(tmp_path))))
        ).count("Scan parquet")
        == scans
    )


def test_backfill_aggregates_and_filters_before_sorting(spark, bank):
    operators = extract_operators(
        get_physical_plan(
            detect_fraud(read_table(spark, bank, "bank_transactions"), LIVE_RULES)
        )
    )
    pre_sort_ops = operators[: operators.index("Sort")]
    reduce_ops = [
        op for op in pre_sort_ops if op in ("HashAggregate", "Exchange", "Filter")
    ]
    assert reduce_ops[reduce_ops.index("HashAggregate") :][:4] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Filter",
    ]
    assert pre_sort_ops.count("Scan parquet") == operators.count("Scan parquet") == 2
