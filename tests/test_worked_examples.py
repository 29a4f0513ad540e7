"""Tests for the named queries, using small boundary-case inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerwatch.plans.catalog import named_queries
from ledgerwatch.schemas import CORE_FIELDS, RAW_PAYLOAD
from ledgerwatch.sources.tables import TABLE_SCHEMAS
from tests.compare import assert_rows_equal
from tests.rows import (
    START_TIME,
    append_parquet_file,
    time_after_start,
    alert,
    routed_payload,
    txn,
)

DAY = START_TIME.date()


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a named query. Omitted tables are empty."""

    def run_query(query_name: str, *query_args, **tables):
        for table, schema in TABLE_SCHEMAS.items():
            append_parquet_file(
                tmp_path / f"{table}.parquet", tables.get(table, []), schema
            )
        return named_queries()[query_name].run(spark, str(tmp_path), *query_args)

    return run_query


def make_message(
    offset: int, payload: bytes | None = None, hour: int = 0, partition: int = 0
) -> dict:
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "received_at": time_after_start(hours=hour),
        "payload": payload,
    }


def make_case_version(
    version_no: int, status: str | None, hour: int, case_id: int = 1
) -> dict:
    state = {
        "investigation_status": status,
        "updated_at": time_after_start(hours=hour),
        "alert_timestamp": START_TIME,
    }
    return {
        "case_id": case_id,
        "version_no": version_no,
        "fraud_type": "HIGH_AMOUNT",
        **state,
    }


def test_offset_gaps_are_detected_per_partition(result):
    raw_messages = [
        make_message(5),
        make_message(6, hour=1),
        make_message(9, hour=2),
        make_message(7, partition=1),
    ]
    gap = (
        "raw_messages",
        0,
        7,
        8,
        2,
        time_after_start(hours=1),
        time_after_start(hours=2),
    )
    assert_rows_equal(
        result(
            "topic_offset_gaps",
            raw_messages=raw_messages,
            clean_messages=[make_message(8)],
        ),
        [gap],
    )


def test_key_drift_reports_top_level_key_frequency_over_all_daily_messages(result):
    payloads = [
        b'{"amount": null, "body": {"currency": 1}}',
        b'{"amount": 1, "Amount": 2}',
        b"{}",
        b"[1]",
    ]
    key_stats = [
        ("amount", 2, 0.5, True),
        ("Amount", 1, 0.25, False),
        ("body", 1, 0.25, False),
        (None, 1, 0.25, False),
    ]
    drift_df = result(
        "payload_key_drift",
        raw_messages=[make_message(*args) for args in enumerate(payloads)],
    )
    assert_rows_equal(drift_df, [(DAY, *stats) for stats in key_stats])


def test_correction_is_first_clean_message_at_or_after_invalid_message(result):
    def make_payload(txn_id: str, amount=None) -> bytes:
        return routed_payload(txn(amount, transaction_id=txn_id))

    invalid = [
        make_message(0, make_payload("a"), 1),
        make_message(1, make_payload("a"), 2),
        make_message(2, make_payload(" ")),
    ]
    clean = [
        make_message(0, make_payload("a", 1), 0),
        make_message(2, make_payload("a", 3), 1),
        make_message(1, make_payload("a", 2), 1),
    ]
    assert_rows_equal(
        result(
            "resolve_quarantined_messages",
            invalid_messages=invalid,
            clean_messages=clean,
        ).drop("partition_no"),
        [
            (0, "a", "corrected", time_after_start(hours=1), 2.0),
            (1, "a", "open", None, None),
            (2, " ", "no_id", None, None),
        ],
    )


def test_deduplication_compares_core_fields_as_strings(result):
    history = [
        txn("5"),
        txn("5", merchant="other"),
        txn("5.0"),
        *[txn(amount, transaction_id="") for amount in (None, "")],
    ]
    actual_df = result("dedupe_transactions", bank_transactions=history).select(
        "amount", "copies", "id_conflict"
    )
    assert_rows_equal(
        actual_df, [("5", 2, True), ("5.0", 1, True), (None, 1, False), ("", 1, False)]
    )


def test_export_reconciliation_compares_values_and_ignores_duplicates(result):
    def make_txn(txn_id: str, amount: str = "5") -> dict:
        return txn(amount, "2024-12-23 23:59:59", transaction_id=txn_id)

    history = [
        make_txn("same"),
        make_txn("same"),
        make_txn("changed"),
        make_txn("lost"),
        txn(time="2024-12-24 00:00:00"),
    ]
    csv_rows = [
        RAW_PAYLOAD.names,
        *[
            row.values()
            for row in (make_txn("same"), make_txn("changed", "5.0"), make_txn("new"))
        ],
    ]
    lines = [
        {"file_name": "a", "line_no": n, "line_text": ",".join(fields)}
        for n, fields in enumerate(csv_rows, 1)
    ]
    assert_rows_equal(
        result(
            "reconcile_exports_with_history", bank_transactions=history, csv_lines=lines
        ),
        [
            ("changed", "changed", 1, 1),
            ("lost", "only_history", 1, 0),
            ("new", "only_export", 0, 1),
        ],
    )


def test_alert_counts_as_new_only_in_its_first_batch(result):
    alerts = [
        alert(),
        alert(),
        alert(batch_id=4),
        alert("c2", batch_id=4),
        alert("c2", batch_id=7),
    ]
    batches = [(0, 2, 1, 2), (4, 2, 1, 4), (7, 1, 0, 5)]
    assert_rows_equal(
        result("alert_batch_audit", alert_log=alerts),
        [("HIGH_AMOUNT", *batch) for batch in batches],
    )


def test_latest_alert_version_is_selected_by_batch_id_then_timestamp(result):
    versions = [(9.0, 0, 23), (8.0, 1, 1), (7.0, 1, 2), (6.0, 0, 24)]
    alerts = [
        alert(
            amount=amount,
            batch_id=batch_id,
            fraud_timestamp=str(time_after_start(hours=h)),
        )
        for amount, batch_id, h in versions
    ]
    actual_df = result("replace_alert_versions", alert_log=alerts).select(
        "alert_day", "amount", "version_count"
    )
    assert_rows_equal(actual_df, [("2024-12-01", 7.0, 3), ("2024-12-02", 6.0, 1)])


def test_cases_open_only_when_threshold_is_exceeded(result):
    history = [
        txn(1e8, customer="at"),
        txn(1e8 + 1),
        txn(-1),
        *[txn(0, customer="full")] * 100,
    ]
    history += [
        txn(1, time_after_start(seconds=second), "busy") for second in range(101)
    ]
    assert_rows_equal(
        result("open_cases_from_alerts", bank_transactions=history),
        [
            ("c1", "HIGH_AMOUNT", 1, 1e8 + 1, START_TIME, "OPEN", "HIGH"),
            ("c1", "NEGATIVE_AMOUNT", 1, -1.0, START_TIME, "OPEN", "MEDIUM"),
            (
                "busy",
                "HIGH_TRANSACTION_COUNT",
                101,
                101.0,
                time_after_start(seconds=100),
                "OPEN",
                "HIGH",
            ),
        ],
    )


def test_status_periods_skip_null_statuses_and_duplicate_versions(result):
    versions = [
        make_case_version(1, "OPEN", 0),
        make_case_version(2, None, 1),
        *[make_case_version(4, "OPEN", 2)] * 2,
    ]
    versions += [make_case_version(5, "DISMISSED", 3), make_case_version(6, "OPEN", 3)]
    changed_at = time_after_start(hours=3)
    assert_rows_equal(
        result("case_status_periods", case_versions=versions),
        [
            (1, 1, "OPEN", START_TIME, changed_at, 2),
            (1, 2, "DISMISSED", changed_at, changed_at, 1),
            (1, 3, "OPEN", changed_at, None, 1),
        ],
    )


def test_daily_backlog_uses_end_of_day_case_status(result):
    versions = [
        make_case_version(1, "OPEN", 0),
        make_case_version(2, "DISMISSED", 24),
        make_case_version(3, "IN_REVIEW", 71),
    ]
    assert_rows_equal(
        result(
            "daily_case_backlog",
            date(2024, 11, 30),
            date(2024, 12, 3),
            case_versions=versions,
        ),
        [(DAY, "HIGH_AMOUNT", 1, 0, 0), (date(2024, 12, 3), "HIGH_AMOUNT", 0, 1, 2)],
    )


def test_case_outcomes_use_latest_version(result):
    versions = [
        make_case_version(1, "OPEN", 0),
        make_case_version(2, "CONFIRMED", 2),
        make_case_version(1, "DISMISSED", 6, case_id=2),
    ]
    versions += [
        make_case_version(1, "CONFIRMED", 1, case_id=3),
        make_case_version(2, "IN_REVIEW", 9, case_id=3),
    ]
    assert_rows_equal(
        result("rule_case_outcomes", case_versions=versions),
        [("HIGH_AMOUNT", 3, 1, 2, 0.5, 4.0, 6.0)],
    )


def test_transactions_with_same_timestamp_share_running_balance(result):
    history = [
        txn(10.125, transaction_type="Deposit"),
        txn(3),
        txn(-1, time_after_start(seconds=1)),
    ]
    history.append(txn(50, time_after_start(seconds=2), transaction_type="Fee"))
    actual_df = result("customer_running_balance", bank_transactions=history).select(
        "net_change", "balance"
    )
    expected = [
        ("10.13", "7.13"),
        ("-3.00", "7.13"),
        ("1.00", "8.13"),
        ("0.00", "8.13"),
    ]
    assert_rows_equal(actual_df, [map(Decimal, row) for row in expected])


def test_alert_is_inflated_if_within_threshold_after_deduplication(result):
    history = [
        txn(1e8),
        txn(1e8),
        *[txn(1e8 + 1, customer="anyway")] * 2,
        *[txn(1, customer="echo")] * 101,
    ]
    assert_rows_equal(
        result("repeat_inflated_alerts", bank_transactions=history),
        [
            ("c1", DAY, "SUSPICIOUS_AMOUNT", 2e8, 1e8),
            ("echo", DAY, "HIGH_TRANSACTION_COUNT", 101.0, 1.0),
        ],
    )


def test_precision_and_recall_use_latest_label_per_transaction_id(result):
    history = [
        txn(2e8, transaction_id="a"),
        txn(transaction_id="b"),
        txn(customer="c2", transaction_id="c"),
    ]
    label_values = [
        ("a", 0, 0),
        ("a", 1, 0),
        ("b", 1, 0),
        ("b", 0, 1),
        ("c", 1, 0),
        ("c", None, 1),
    ]
    labels = [
        {
            "transaction_id": txn_id,
            "is_fraud": is_fraud,
            "labelled_at": time_after_start(days=day),
        }
        for txn_id, is_fraud, day in label_values
    ]
    assert_rows_equal(
        result("rule_precision_recall", bank_transactions=history, fraud_labels=labels),
        [
            ("HIGH_AMOUNT", 1, 0, 1, 1.0, 0.5),
            ("SUSPICIOUS_AMOUNT", 1, 1, 1, 0.5, 0.5),
            ("HIGH_TRANSACTION_COUNT", 0, 0, 2, None, 0.0),
        ],
    )


def test_quality_scorecard_counts_every_defect_per_row(result):
    history = [
        txn(5),
        txn(5, merchant="other"),
        txn(" "),
        txn("n/a"),
        txn("-Infinity"),
        txn("-0.0"),
    ]
    history += [
        txn(transaction_type="transfer"),
        txn(transaction_type=" "),
        txn(time="2024-02-30 00:00:00"),
    ]
    history += [txn(time=None)] * 3
    assert_rows_equal(
        result("daily_quality_scorecard", bank_transactions=history),
        [(DAY, 8, 2, 0.25, 2, 2, 1, 1, 1), (None, 4, 3, 0.75, 3, 0, 0, 0, 2)],
    )


def test_customer_risk_profile_avoids_join_fan_out(result):
    history = [
        txn(1e8),
        txn(1e8 + 1, time_after_start(days=1)),
        txn(-1, time_after_start(days=1)),
        txn("NaN"),
        txn(customer=" "),
    ]
    versions = [
        make_case_version(1, "CONFIRMED", 0),
        make_case_version(2, "OPEN", 1),
        *[make_case_version(1, "CONFIRMED", 0, case_id=2)] * 2,
    ]
    tables = {
        "alert_log": [alert(), alert(), alert("C1"), alert("")],
        "case_versions": [version | {"account_id": "c1"} for version in versions],
    }
    assert_rows_equal(
        result("customer_risk_profile", bank_transactions=history, **tables),
        [
            ("c1", 3, 2e8, 2, 1, time_after_start(days=1), 2, 2, 1),
            ("C1", 0, 0.0, 0, 0, None, 1, 0, 0),
        ],
    )


def test_sweep_uses_exclusive_thresholds_and_includes_those_without_alerts(result):
    history = [
        txn(5e7),
        txn(5e7),
        txn(5e7 + 1, time_after_start(days=1)),
        txn(-3e7, time_after_start(days=1)),
    ]
    history += [txn(1, customer="at")] * 25 + [txn(1e6, customer="above")] * 26
    sweep_rows = result("rule_threshold_sweep", bank_transactions=history).collect()
    assert len(sweep_rows) == 18
    assert_rows_equal(
        [row for row in sweep_rows if row[2:] != (0, 0)],
        [
            ("HIGH_AMOUNT", 25_000_000, 3, 1),
            ("HIGH_AMOUNT", 50_000_000, 1, 1),
            ("SUSPICIOUS_AMOUNT", 25_000_000, 2, 2),
            ("SUSPICIOUS_AMOUNT", 50_000_000, 1, 1),
            ("HIGH_TRANSACTION_COUNT", 25, 1, 1),
        ],
    )


def test_cube_distinguishes_null_location_from_subtotal(result):
    history = [
        txn(1e8, time_after_start(hours=23)),
        txn(1e8 + 1, time_after_start(hours=23), txn_location="Town"),
        txn("Infinity"),
    ]
    location_groups = [
        (0, None, 1, 0, 0.0),
        (0, "Town", 1, 1, 1.0),
        (2, None, 2, 1, 0.5),
    ]
    type_hour_groups = [
        (0, "Transfer", 23),
        (1, "Transfer", None),
        (4, None, 23),
        (5, None, None),
    ]
    assert_rows_equal(
        result("high_amount_rate_cube", bank_transactions=history),
        [
            (location_bit + type_hour_bits, txn_type, location, hour, *metrics)
            for location_bit, location, *metrics in location_groups
            for type_hour_bits, txn_type, hour in type_hour_groups
        ],
    )


def test_quarantine_reasons_list_unparseable_amount_or_all_fields_if_undecodable(
    result,
):
    # The last payload is deliberately truncated.
    payloads = [
        routed_payload(txn(None)),
        routed_payload(txn("n/a")),
        routed_payload(txn(None)),
        b'{"amount": 1',
    ]
    invalid = [
        make_message(hour, payload, hour)
        for hour, payload in zip((0, 23, 24, 25), payloads)
    ]
    assert_rows_equal(
        result("quarantine_reasons", invalid_messages=invalid),
        [
            (DAY, ["amount"], 2, START_TIME, time_after_start(hours=23)),
            (
                date(2024, 12, 2),
                ["amount"],
                1,
                time_after_start(hours=24),
                time_after_start(hours=24),
            ),
            (
                date(2024, 12, 2),
                list(CORE_FIELDS),
                1,
                time_after_start(hours=25),
                time_after_start(hours=25),
            ),
        ],
    )


def test_evidence_includes_all_usable_transactions_for_alerted_day(result):
    history = [
        txn(6e7),
        txn(6e7),
        txn(-1),
        txn("NaN"),
        txn(5, time_after_start(days=1)),
        txn(1e8, customer="at"),
    ]
    actual_df = result("daily_alert_evidence", bank_transactions=history)
    assert_rows_equal(
        actual_df.select("customer_id", "txn_day", "fraud_types", "amount"),
        [("c1", DAY, ["SUSPICIOUS_AMOUNT"], amount) for amount in (6e7, 6e7, -1.0)],
    )


def test_merchant_fraud_rate_uses_only_labelled_transactions(result):
    sales = [
        ("a", 1e8 + 1, "c1", "Shop"),
        ("b", 1e8, "c1", "Shop"),
        ("c", -1, "c2", "Shop"),
        ("d", 5, "c1", "Stall"),
    ]
    history = [
        txn(amount, START_TIME, customer, transaction_id=txn_id, merchant=merchant)
        for txn_id, amount, customer, merchant in sales
    ]
    label_values = [("a", 1, 0), ("a", 1, 0), ("b", 1, 0), ("b", 0, 1), ("c", None, 0)]
    labels = [
        {
            "transaction_id": txn_id,
            "is_fraud": is_fraud,
            "labelled_at": time_after_start(days=day),
        }
        for txn_id, is_fraud, day in label_values
    ]
    assert_rows_equal(
        result(
            "merchant_risk_profile",
            bank_transactions=[*history, txn(merchant=" ")],
            fraud_labels=labels,
        ),
        [("Shop", 3, 2, 2e8, 1, 2, 0.5), ("Stall", 1, 1, 5.0, 0, 0, None)],
    )


def test_rule_overlap_groups_customer_days_by_exact_set_of_triggered_rules(result):
    daily_amounts = {
        "at": [1e8],
        "both": [1e8 + 1],
        "reversed": [2e8, -2e8],
        "summed": [6e7, 6e7],
        "busy": [1] * 101,
    }
    history = [
        txn(amount, customer=customer)
        for customer, amounts in daily_amounts.items()
        for amount in amounts
    ]
    assert_rows_equal(
        result(
            "rule_overlap",
            bank_transactions=[
                *history,
                *[txn(1, time_after_start(days=1), "busy")] * 100,
            ],
        ),
        [
            ([], 2, 101),
            (["HIGH_AMOUNT", "SUSPICIOUS_AMOUNT"], 1, 1),
            (["HIGH_AMOUNT"], 1, 2),
            (["SUSPICIOUS_AMOUNT"], 1, 2),
            (["HIGH_TRANSACTION_COUNT"], 1, 101),
        ],
    )
