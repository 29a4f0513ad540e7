"""Tests that merge and alert refresh costs scale with the affected data, not the ledger size."""

import pytest

from ledgerwatch.jobs import corrections
from ledgerwatch.jobs.alert_refresh import LedgerAlerts
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.operators import lookup
from ledgerwatch.operators.frames import greatest_per_key
from ledgerwatch.operators.skew import HotKeys
from ledgerwatch.schemas import EXPORT_RECORD
from ledgerwatch.session import preferring
from ledgerwatch.settings import Limits
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import time_after_start, create_df, txn

HISTORY = [txn(1, customer=f"c{i // 2}", transaction_id=f"t{i}") for i in range(2000)]


@pytest.mark.parametrize("is_filter_full", [False, True])
def test_load_history_sorts_only_candidate_duplicates(
    spark, folder, monkeypatch, is_filter_full
):
    def deduplicate_spy(df, *args):
        sorted_row_counts.append(df.count())
        return greatest_per_key(df, *args)

    sorted_row_counts, ledger = [], Ledger(folder)
    monkeypatch.setattr(corrections, "greatest_per_key", deduplicate_spy)
    if is_filter_full:
        monkeypatch.setattr(lookup, "MAX_FILTER_WORDS", 1)
    duplicates = [
        record | {"amount": amount}
        for record in HISTORY[:100]
        for amount in ("2", None)
    ]
    ledger.load_history(create_df(spark, HISTORY + duplicates))
    expected = [(f"t{i}", "2" if i < 100 else "1") for i in range(2000)]
    assert_rows_equal(ledger.read().select("transaction_id", "amount"), expected)
    assert (sum(sorted_row_counts) > 400) == is_filter_full


def test_corrections_above_broadcast_threshold_do_not_shuffle_ledger(
    spark, folder, monkeypatch, as_if_huge
):
    def join_spy(hot_keys, df, *args):
        shuffled_row_counts.append(df.count())
        return original_join(hot_keys, df, *args)

    shuffled_row_counts = []
    original_join = HotKeys.join
    ledger = Ledger(folder)
    ledger.load_history(create_df(spark, HISTORY))
    alerts = LedgerAlerts(ledger, folder / "alerts", Limits(daily_count=2))
    alerts.raise_all()
    monkeypatch.setattr(HotKeys, "join", join_spy)
    for _ in range(2):
        alerts.merge(
            create_df(
                spark, [txn(2e8, customer="c1", transaction_id="t0")], EXPORT_RECORD
            )
        )
    changes = alerts.trail().select(
        "customer_id", "transaction_id", "change_kind", "new_value"
    )
    assert_rows_equal(
        changes, [("c1", "t0", "raised", 2e8), ("c1", "DAILY_AGG", "raised", 3.0)]
    )
    # Each merge rewrites the affected date partition, which is the only partition here.
    assert [count for count in shuffled_row_counts if count > 100] == [len(HISTORY)] * 2


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "-1"], ids=["few corrections", "many corrections"]
)
def test_refresh_scans_ledger_once_then_only_affected_partitions(
    spark, folder, monkeypatch, broadcast_bytes
):
    def with_scan_metrics(action):
        def wrapper(df):
            result = action(df)
            leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
            scans = [
                leaf
                for leaf in map(leaves.apply, range(leaves.size()))
                if "parquet" in leaf.nodeName()
            ]
            scanned_row_counts.extend(
                scan.metrics().apply("numOutputRows").value() for scan in scans
            )
            return result

        return wrapper

    scanned_row_counts, ledger = [], Ledger(folder)
    history_df = create_df(
        spark,
        [
            txn(1, time_after_start(days=i % 20), transaction_id=f"t{i}")
            for i in range(2000)
        ],
    )
    ledger.load_history(history_df)
    alerts = LedgerAlerts(ledger, folder / "alerts")
    alerts.raise_all()
    for method_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            type(history_df),
            method_name,
            with_scan_metrics(getattr(type(history_df), method_name)),
        )
    with preferring(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            lookup.BROADCAST_BYTES_SETTING: broadcast_bytes,
        },
    ):
        alerts.merge(
            create_df(
                spark,
                [txn(1, time_after_start(days=1), transaction_id="t0")],
                EXPORT_RECORD,
            )
        )
    assert 2000 <= sum(scanned_row_counts) < 3000
    assert_rows_equal(
        alerts.trail().select("txn_date", "change_kind", "new_value"),
        [("2024-12-02", "raised", 101.0)],
    )


# The malformed timestamps are synthetic.
@pytest.mark.parametrize(
    "time", [time_after_start(days=5), "", "05/12/2024 10:00", "a\0%41"]
)
def test_refresh_counts_rows_moved_into_partition_by_earlier_correction(
    spark, folder, time
):
    ledger = Ledger(folder)
    ignored = [
        txn(1, time, transaction_id=None),
        txn(1, time, None, transaction_id="t8"),
        txn(1, None),
    ]
    history = [
        txn(1, transaction_id="moves"),
        *[txn(1, time, transaction_id="stays")] * 2,
        *ignored,
    ]
    ledger.load_history(create_df(spark, history))
    alerts = LedgerAlerts(ledger, folder / "alerts", Limits(daily_count=1))
    alerts.raise_all()
    for txn_id, new_time in [
        ("moves", time),
        ("new", time),
        ("stays", time_after_start(days=9)),
    ]:
        alerts.merge(
            create_df(
                spark,
                [*[txn(1, new_time, transaction_id=txn_id)] * 2, *ignored],
                EXPORT_RECORD,
            )
        )
    expected_changes = [
        (1, "raised", None, 2.0),
        (2, "changed", 2.0, 3.0),
        (3, "changed", 3.0, 2.0),
    ]
    assert_rows_equal(
        alerts.trail().select("batch_id", "change_kind", "old_value", "new_value"),
        expected_changes,
    )
    assert_rows_equal(
        alerts.current().select("txn_date", "value"), [(str(time)[:10], 2.0)]
    )


@pytest.mark.parametrize("how", ["semi", "inner"])
def test_lookup_filters_rows_before_shuffle(spark, as_if_huge, how):
    matched_df = lookup.LookupTable(spark.range(0, 5000, 50), "id").pick(
        spark.range(5000), how
    )
    plan = get_physical_plan(matched_df)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert_rows_equal(matched_df, spark.range(0, 5000, 50))
