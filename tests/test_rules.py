"""Boundary tests for each fraud rule's threshold."""

from statistics import stdev

import pytest

from ledgerwatch import vocabulary as words
from ledgerwatch.operators import configured, rules
from ledgerwatch.operators.transactions import normalize
from ledgerwatch.schemas import ALERT, RULE_SETTING, TRANSACTION
from ledgerwatch.settings import Limits
from tests.compare import assert_rows_equal
from tests.rows import MILLION, time_after_start, collect_column, create_df, txn


def detect_alerts(spark, records, *rule_names, limits=Limits()):
    return rules.detect_fraud(
        create_df(spark, records), rule_names or words.ALL_RULES, limits
    )


def get_alerted_customer_ids(spark, records, *rule_names, limits=Limits()) -> list[str]:
    return sorted(
        collect_column(
            detect_alerts(spark, records, *rule_names, limits=limits), "customer_id"
        )
    )


def make_sequential_transactions(customer_id: str, amounts: list[float]) -> list[dict]:
    return [
        txn(amount, time_after_start(minutes=minute), customer_id)
        for minute, amount in enumerate(amounts)
    ]


def test_high_amount_threshold_is_exclusive(spark):
    records = [
        txn("100000000.0", customer="on"),
        *[txn("100000000.01", customer="above")] * 2,
        txn("NaN", customer="nan"),
        txn(2e8, customer="invalid", currency=None),
    ]
    assert get_alerted_customer_ids(spark, records, words.HIGH_AMOUNT) == [
        "above",
        "above",
        "nan",
    ]


def test_transaction_count_threshold_is_exclusive_and_applies_per_day(spark):
    cross_midnight_records = [
        txn(time=time_after_start(seconds=-1), customer="split"),
        txn(customer="split"),
    ] * 60
    records = (
        [txn(customer="on")] * 100
        + make_sequential_transactions("above", [1.0] * 101)
        + cross_midnight_records
    )
    rule = words.HIGH_TRANSACTION_COUNT
    assert_rows_equal(
        detect_alerts(spark, records, rule).select(*ALERT.names),
        [
            (
                "DAILY_AGG",
                "above",
                "MULTIPLE_TXNS",
                0.0,
                "IRR",
                rule,
                "2024-12-01 01:40:00",
            )
        ],
    )


def test_daily_alert_uses_lexicographic_max_timestamp_of_rule_input(spark):
    times_by_customer = {
        "valid last": ["09:00:00", "08:61:00"],
        "invalid last": ["09:00:00", "25:00"],
        "no valid": ["a", "b"],
    }
    records = [
        txn(2e8, f"2024-12-01 {time}", customer_id)
        for customer_id, times in times_by_customer.items()
        for time in times
    ]
    records.append(txn(2e8, "no time", "only once"))
    alerts_df = detect_alerts(
        spark, records, *words.DAILY_RULES, limits=Limits(daily_count=1)
    )
    assert_rows_equal(
        alerts_df.select(
            "customer_id",
            "fraud_type",
            "transaction_count",
            "total_amount",
            "fraud_timestamp",
        ),
        [
            ("valid last", words.HIGH_TRANSACTION_COUNT, 2, 4e8, "2024-12-01 09:00:00"),
            ("invalid last", words.HIGH_TRANSACTION_COUNT, 2, 4e8, "2024-12-01 25:00"),
            ("no valid", words.HIGH_TRANSACTION_COUNT, 2, 4e8, "2024-12-01 b"),
            ("valid last", words.SUSPICIOUS_AMOUNT, 1, 2e8, "2024-12-01 09:00:00"),
            ("invalid last", words.SUSPICIOUS_AMOUNT, 1, 2e8, "2024-12-01 09:00:00"),
        ],
    )


def test_daily_total_sums_signed_amounts(spark):
    records = [
        *make_sequential_transactions("twice", [60 * MILLION] * 2),
        *make_sequential_transactions("reversed", [200 * MILLION, -200 * MILLION]),
        *make_sequential_transactions("on", [50 * MILLION] * 2),
    ]
    assert get_alerted_customer_ids(spark, records, words.SUSPICIOUS_AMOUNT) == [
        "twice"
    ]


def test_each_validation_failure_raises_separate_quality_alert(spark):
    records = [
        txn("", customer="blank"),
        txn("n/a", customer="word"),
        txn(time="2024-02-30 00:00:00", customer="no such day"),
        txn("-Infinity", customer="all three", currency=" "),
        txn("-0.0", customer="fine"),
    ]
    assert_rows_equal(
        detect_alerts(spark, records).select(
            "customer_id", "fraud_type", "alert_level"
        ),
        [
            ("blank", words.MISSING_FIELD, "MEDIUM"),
            ("word", words.INVALID_TYPE, "MEDIUM"),
            ("no such day", words.INVALID_TYPE, "MEDIUM"),
            *[("all three", rule, "MEDIUM") for rule in words.QUALITY_RULES],
        ],
    )


def test_alerts_use_defaults_for_missing_amount_and_currency(spark):
    alerts_df = detect_alerts(
        spark, [txn(None, currency=None), txn(currency=""), txn(currency=" ")]
    )
    assert_rows_equal(
        alerts_df.select("amount", "currency"),
        [(0.0, "IRR"), (1000.0, "IRR"), (1000.0, " ")],
    )


def test_pattern_anomaly_requires_ten_prior_amounts_with_variance_in_twenty_row_lookback(
    spark,
):
    baseline_amounts = [100.0, 110.0] * 10
    records = [
        *make_sequential_transactions("too new", [*baseline_amounts[:9], 500.0]),
        *make_sequential_transactions("constant", [0.1] * 15 + [500.0]),
        *make_sequential_transactions("below", [*baseline_amounts[:10], 1.0]),
        *make_sequential_transactions(
            "outlier forgotten", [1e6, *baseline_amounts, 500.0]
        ),
        *make_sequential_transactions(
            "outlier remembered", [1e6, *baseline_amounts[:19], 500.0]
        ),
    ]
    assert_rows_equal(
        rules.pattern_anomalies(create_df(spark, records)).select(
            "customer_id", "history_mean", "history_sd"
        ),
        [
            ("below", 105.0, stdev(baseline_amounts[:10])),
            ("outlier forgotten", 105.0, stdev(baseline_amounts)),
        ],
    )


def test_limits_are_configurable(spark):
    low_limits = Limits(
        amount=5, daily_count=2, daily_total=11, history=2, min_history=2, deviations=1
    )
    alerts_df = detect_alerts(
        spark, make_sequential_transactions("c1", [1.0, 2.0, 9.0]), limits=low_limits
    )
    assert sorted(collect_column(alerts_df, "fraud_type")) == sorted(
        [*words.HIGH_LEVEL_RULES, words.PATTERN_ANOMALY]
    )


def test_archived_transactions_raise_same_alerts_as_raw_records(spark):
    raw_df = create_df(
        spark, make_sequential_transactions("c1", [100.0, 110.0] * 51 + [2e8, -5.0])
    )
    assert_rows_equal(
        rules.detect_fraud(normalize(raw_df).select(*TRANSACTION.names)),
        rules.detect_fraud(raw_df),
    )


def test_unknown_rule_raises_value_error(spark):
    with pytest.raises(ValueError, match="choose one or more rules"):
        detect_alerts(spark, [txn()], "HIGH_AMOUNTS")


def test_invalid_enabled_rules_are_skipped_and_logged(spark, caplog):
    base_setting = {
        "fraud_type": "R",
        "metric_name": "amount",
        "threshold": 1.0,
        "is_enabled": True,
    }
    overrides = [
        {},
        {"metric_name": "speed"},
        {"threshold": None},
        {"threshold": None, "is_enabled": False},
    ]
    settings = [
        base_setting | override | {"rule_id": rule_id}
        for rule_id, override in enumerate(overrides)
    ]
    alerts_df = configured.configured_alerts(
        create_df(spark, [txn()]), create_df(spark, settings, RULE_SETTING)
    )
    assert collect_column(alerts_df, "rule_id") == [0]
    assert caplog.messages == [
        "rule 1 (R) is skipped: unknown metric",
        "rule 2 (R) is skipped: no finite threshold",
    ]
