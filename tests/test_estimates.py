"""Tests that approximate aggregates match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerwatch.operators import estimates
from ledgerwatch.plans import reports, sql, topics, tuning
from ledgerwatch.sources.tables import read_table
from tests.compare import assert_rows_equal, run_sql


@pytest.fixture(params=["bank", "odd_bank"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def collect_values_by_key(data_dir: str, query: str) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, query)[1]:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_approx_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    ranks = math.floor((quantile - rank_error) * len(values)), math.ceil(
        (quantile + rank_error) * len(values) + 1
    )
    low, high = (values[min(max(rank, 1), len(values)) - 1] for rank in ranks)
    return low <= estimate <= high


def test_alerted_customers(spark, data):
    [(exact_count, *expected_metrics)] = run_sql(data, reports.ALERT_SUMMARY_EXACT_SQL)[
        1
    ]
    approx_count, *actual_metrics = reports.alert_summary(spark, data).first()
    assert is_within_tolerance(approx_count, exact_count)
    assert_rows_equal([actual_metrics], [expected_metrics])


def test_active_customers(spark, data):
    txns_by_day = collect_values_by_key(
        data,
        f"WITH {sql.USABLE} SELECT txn_day, [customer_id, (amount > 1e8)::TEXT] FROM usable",
    )
    rows = tuning.approx_active_customers(spark, data).collect()
    assert sorted(row.txn_day for row in rows) == sorted(txns_by_day)
    for row in rows:
        week_txns = [
            txn
            for day in txns_by_day
            if 0 <= (row.txn_day - day).days < 7
            for txn in txns_by_day[day]
        ]
        assert row.transaction_count == len(txns_by_day[row.txn_day])
        assert is_within_tolerance(
            row.day_customers,
            len({customer for customer, _ in txns_by_day[row.txn_day]}),
        )
        assert is_within_tolerance(
            row.week_customers, len({customer for customer, _ in week_txns})
        )
        assert is_within_tolerance(
            row.week_high_customers,
            len({customer for customer, is_high in week_txns if is_high == "true"}),
        )


def test_duplicate_rows_do_not_change_distinct_customer_estimates(spark, data_root):
    transactions = read_table(spark, data_root / "sf0.1", "bank_transactions")
    expected, actual = (
        estimates.active_customers(df)
        for df in (transactions, transactions.union(transactions))
    )
    assert_rows_equal(
        expected.drop("transaction_count"), actual.drop("transaction_count")
    )


def test_amount_quantiles(spark, data):
    amounts = collect_values_by_key(
        data, f"WITH {sql.USABLE} SELECT transaction_type, amount FROM usable"
    )
    rows = tuning.approx_amount_quantiles(spark, data).collect()
    assert sorted(row.transaction_type for row in rows) == sorted(amounts)
    for row in rows:
        values = amounts[row.transaction_type]
        assert (row.transaction_count, row.over_limit_count) == (
            len(values),
            sum(v > 1e8 for v in values),
        )
        for percentile in (50, 90, 97, 99):
            assert is_approx_quantile(
                row[f"p{percentile}_amount"], values, percentile / 100, 0.001
            )


def test_ingest_delays(spark, data):
    delays = collect_values_by_key(
        data,
        f"""WITH {sql.RAW}
        SELECT date_trunc('hour', received_at), date_diff('microsecond', txn_time, received_at) / 1e6
        FROM raw WHERE txn_time IS NOT NULL""",
    )
    rows = topics.approx_ingest_delay(spark, data).collect()
    assert sorted(row.hour_start for row in rows) == sorted(delays)
    for row in rows:
        values = delays[row.hour_start]
        assert (row.message_count, row.max_delay) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            assert is_approx_quantile(
                row[f"p{percentile}_delay"], values, percentile / 100, 0.005
            )


def test_heavy_hitters(spark, data):
    records = run_sql(data, "SELECT customer_id, merchant FROM bank_transactions")[1]
    counts = Counter(
        party for record in records for party in zip(("customer", "merchant"), record)
    )
    expected = [
        (party_type, name, count, len(records))
        for (party_type, name), count in counts.items()
        if (name or "").strip(" ") and count / len(records) >= 0.002
    ]
    assert_rows_equal(tuning.approx_heavy_hitters(spark, data), expected)
