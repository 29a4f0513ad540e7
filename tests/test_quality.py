"""Tests that data quality checks detect the issues they target. All data corruption is synthetic."""

import pytest

from ledgerwatch.operators import quality, tuning
from ledgerwatch.operators.transactions import split
from tests.compare import assert_rows_equal
from tests.rows import time_after_start, create_df, txn

SOURCE_RECORDS = [
    txn(1.0),
    txn(2.0, transaction_id=None),
    txn(3.0, time_after_start(days=1)),
]

CORRUPTION_CASES = {
    "a changed amount": [txn(1.5), *SOURCE_RECORDS[1:]],
    "a lost field": [txn(1.0, currency=None), *SOURCE_RECORDS[1:]],
    "a value in the wrong field": [
        SOURCE_RECORDS[0],
        txn(2.0, customer=None, transaction_id="c1"),
        SOURCE_RECORDS[2],
    ],
    "a repeat in place of another row": [
        SOURCE_RECORDS[0],
        SOURCE_RECORDS[0],
        SOURCE_RECORDS[2],
    ],
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_checksums_detect_corruption_missed_by_row_counts(spark, damage):
    raw_df = create_df(spark, SOURCE_RECORDS)
    corrupted_df = create_df(spark, CORRUPTION_CASES[damage])
    counts_df = quality.reconcile_stages(raw_df, corrupted_df, *split(raw_df))
    assert counts_df.where("raw_count != archived_count").isEmpty()
    for archived_df, routed_df, expected in (
        (corrupted_df, raw_df, (False, True)),
        (raw_df, corrupted_df, (True, False)),
    ):
        comparison_df = quality.compare_stages(raw_df, archived_df, *split(routed_df))
        assert_rows_equal(
            comparison_df, [("2024-12-01", 2, *expected), ("2024-12-02", 1, True, True)]
        )


def test_row_counts_detect_missing_and_duplicate_messages(spark):
    raw_df, archived_df, routed_df = (
        create_df(spark, records)
        for records in (SOURCE_RECORDS, SOURCE_RECORDS[:2], SOURCE_RECORDS * 2)
    )
    counts_df = quality.reconcile_stages(raw_df, archived_df, *split(routed_df))
    assert_rows_equal(
        counts_df, [("2024-12-01", 2, 2, 2, 2, 2), ("2024-12-02", 1, 0, 2, 0, 1)]
    )


def test_amount_drift_is_reported_only_in_week_of_distribution_shift(spark):
    amounts_by_week = {0: [10.0, 1e3], 1: [10.0, 1e3], 2: [1e3, 1e6], 5: [1e6]}
    records = [
        txn(amount, time_after_start(weeks=week))
        for week, amounts in amounts_by_week.items()
        for amount in amounts * 50
    ]
    drift_df = tuning.amount_drift(create_df(spark, records)).orderBy("week_start")
    first_psi, stable_psi, shifted_psi, after_gap_psi = [
        row.stability_index for row in drift_df.collect()
    ]
    assert (first_psi, stable_psi, after_gap_psi) == (
        None,
        0.0,
        None,
    ) and shifted_psi > 0.25
