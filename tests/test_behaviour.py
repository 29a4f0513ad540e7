"""Tests for behavioural transaction rules, one second inside and outside their window boundaries."""

from random import Random

import pytest

from ledgerwatch.operators import behaviour, lookup
from ledgerwatch.operators.timeline import trailing
from ledgerwatch.operators.transactions import filter_usable
from ledgerwatch.settings import Limits
from tests.compare import assert_rows_equal
from tests.rows import (
    MILLION,
    START_TIME,
    time_after_start,
    collect_column,
    create_df,
    txn,
)


def test_rolling_window_excludes_transactions_exactly_24_hours_old(spark):
    def make_burst(customer, seconds):
        return [
            txn(time=time_after_start(hours=12, seconds=gap), customer=customer)
            for gap in (0, seconds)
        ] * 60

    breach_time = time_after_start(hours=36, seconds=-1)
    alerts_df = behaviour.rolling_day_counts(
        create_df(spark, make_burst("inside", 86_399) + make_burst("outside", 86_400))
    )
    assert_rows_equal(alerts_df, [("inside", breach_time.date(), 120, breach_time, 60)])


def test_computes_per_second_counts_only_around_high_volume_days(spark, monkeypatch):
    def trailing_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return trailing(df, *args, **kwargs)

    shuffled_row_counts = []
    monkeypatch.setattr(behaviour, "trailing", trailing_spy)
    low_volume_txns = [
        txn(time=time_after_start(days=day), customer=f"c{i}")
        for day in range(2, 52)
        for i in range(40)
    ]
    burst_txns = [txn(time=time_after_start(seconds=second)) for second in range(101)]
    alerts_df = behaviour.rolling_day_counts(
        create_df(spark, low_volume_txns + burst_txns)
    )
    assert_rows_equal(
        alerts_df, [("c1", START_TIME.date(), 101, time_after_start(seconds=100), 101)]
    )
    assert sum(shuffled_row_counts) < 300


def test_rolling_counts_include_duplicates_and_skip_invalid_rows_across_midnight(spark):
    def make_burst(customer, before_count, after_count):
        return [
            txn(time=time_after_start(seconds=-1), customer=customer)
        ] * before_count + [txn(customer=customer)] * after_count

    # Synthetic invalid values.
    invalid_overrides = [
        {"time": None},
        {"time": ""},
        {"time": "2024-12-01 25:00:00"},
        {"amount": "NaN"},
        {"currency": None},
    ]
    records = [
        txn(customer="on the limit", **override) for override in invalid_overrides
    ] * 101 + make_burst("on the limit", 49, 51)
    records += (
        make_burst("early", 100, 1)
        + make_burst("late", 1, 100)
        + make_burst("", 51, 50)
        + make_burst(None, 101, 101)
    )
    breaches = [
        (name, START_TIME.date(), 101, START_TIME, count)
        for name, count in [("early", 1), ("late", 100), ("", 50)]
    ]
    assert_rows_equal(behaviour.rolling_day_counts(create_df(spark, records)), breaches)


@pytest.mark.parametrize(
    ("limit", "filter_words"), [(0, 1000), (4, 1000), (5, 1000), (5, 10)]
)
def test_rolling_counts_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, limit, filter_words
):
    monkeypatch.setattr(lookup, "MAX_FILTER_WORDS", filter_words)
    rng = Random(7)
    hours = [rng.randrange(400 * 24) for _ in range(700)]
    expected = []
    for day in range(400):
        rolling_counts = [
            (hour, sum(hour - 24 < other <= hour for other in hours))
            for hour in hours
            if hour // 24 == day
        ]
        if breaches := {hour: count for hour, count in rolling_counts if count > limit}:
            first_breach = time_after_start(hours=min(breaches))
            expected.append(
                (
                    "c1",
                    first_breach.date(),
                    max(breaches.values()),
                    first_breach,
                    len(rolling_counts),
                )
            )
    transactions_df = create_df(
        spark, [txn(time=time_after_start(hours=hour)) for hour in hours]
    )
    assert_rows_equal(
        behaviour.rolling_day_counts(transactions_df, Limits(daily_count=limit)),
        expected,
    )
    assert expected


def test_amounts_just_under_limit_use_inclusive_72_hour_window(spark):
    def make_sequence(customer, last_amount, seconds):
        earlier_txns = [
            txn(90 * MILLION, START_TIME, customer),
            txn(95 * MILLION, time_after_start(hours=1), customer),
        ]
        return [
            *earlier_txns,
            txn(last_amount, time_after_start(hours=72, seconds=seconds), customer),
        ]

    records = (
        make_sequence("inside", 1e8, 0)
        + make_sequence("too late", 1e8, 1)
        + make_sequence("over the limit", 1e8 + 1, 0)
    )
    alerts_df = behaviour.just_under_limit(create_df(spark, records))
    assert_rows_equal(
        alerts_df, [("inside", time_after_start(hours=72), 3, 285e6, START_TIME)]
    )


def test_outflow_is_compared_only_with_latest_deposit(spark):
    def make_deposit_and_outflow(customer, outflow_amount, seconds):
        deposit = txn(10 * MILLION, START_TIME, customer, transaction_type="Deposit")
        return [
            deposit,
            txn(outflow_amount, time_after_start(seconds=seconds), customer),
        ]

    records = [
        *make_deposit_and_outflow("at once", 10 * MILLION, 0),
        *make_deposit_and_outflow("in time", 9 * MILLION, 3600),
        *make_deposit_and_outflow("too late", 9 * MILLION, 3601),
        *make_deposit_and_outflow("too little", 9 * MILLION - 1, 60),
        *make_deposit_and_outflow("hidden", 10 * MILLION, 60),
        txn(5.0, time_after_start(seconds=30), "hidden", transaction_type="Deposit"),
    ]
    alerts_df = behaviour.quick_outflows(create_df(spark, records))
    assert_rows_equal(
        alerts_df.select("customer_id", "gap_seconds"),
        [("at once", 0), ("in time", 3600)],
    )


def test_location_changes_ignore_case_and_surrounding_whitespace(spark):
    def make_location_pair(customer, location, seconds):
        origin_txn = txn(customer=customer, txn_location="Östvik")
        return [
            origin_txn,
            txn(
                time=time_after_start(seconds=seconds),
                customer=customer,
                txn_location=location,
            ),
        ]

    records = (
        make_location_pair("fast", "Norby", 600)
        + make_location_pair("slow", "Norby", 601)
        + make_location_pair("stays", " ÖSTVIK ", 1)
    )
    assert collect_column(
        behaviour.location_changes(create_df(spark, records * 2)), "customer_id"
    ) == ["fast"]


def test_account_reactivated_after_30_days_is_monitored_for_24_hours(spark):
    timestamps = [
        START_TIME,
        time_after_start(days=30),
        time_after_start(days=31, seconds=-1),
        time_after_start(days=31),
    ]
    records = [txn(10.0, timestamp, "woken") for timestamp in timestamps]
    records += [
        txn(10.0, timestamp, "awake")
        for timestamp in (START_TIME, time_after_start(days=30, seconds=-1))
    ]
    alerts_df = behaviour.dormant_accounts(create_df(spark, records))
    assert_rows_equal(
        alerts_df, [("woken", time_after_start(days=30), START_TIME, 30, 2, 20.0)]
    )


def test_session_gap_boundary_is_inclusive(spark):
    timestamps = [time_after_start(seconds=second) for second in (-900, 900, 2701)]
    sessions_df = behaviour.sessions(
        filter_usable(
            create_df(spark, [txn(1.0, timestamp) for timestamp in timestamps])
        ),
        1800,
    )
    assert_rows_equal(
        sessions_df,
        [("c1", *timestamps[:2], 2, 2.0), ("c1", timestamps[2], timestamps[2], 1, 1.0)],
    )
