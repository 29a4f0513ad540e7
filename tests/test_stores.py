"""Tests that stored tables stay consistent when writes are retried or fail."""

import uuid
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerwatch.folders import CHECKPOINT_DIR_SETTING, checkpointed, scratch_folder
from ledgerwatch.jobs.backfill import backfill, quarantine_table
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.plans.alerts import store_alerts_sorted
from ledgerwatch.schemas import ALERT_VERSION, EXPORT_RECORD, LONG, record
from ledgerwatch.session import preferring
from ledgerwatch.settings import Limits
from ledgerwatch.sources.alert_stores import DatabaseAlertStore, FolderAlertStore
from ledgerwatch.sources.archive import Archive
from ledgerwatch.sources.stores import BatchLog, MergingTable, SnapshotTable
from ledgerwatch.vocabulary import HIGH_AMOUNT, SUSPICIOUS_AMOUNT
from tests.compare import assert_rows_equal
from tests.rows import (
    START_TIME,
    time_after_start,
    alert,
    collect_column,
    list_data_files,
    create_df,
    txn,
)

ID_SCHEMA = record(id=LONG)


def create_df_failing_on_last_row(spark):
    return spark.range(0, 100, 1, 4).where(F.assert_true(F.col("id") < 99).isNull())


def create_export_df(spark, *records):
    export_records = [
        record | {"file_name": "a.csv", "line_no": line_no}
        for line_no, record in enumerate(records)
    ]
    return create_df(spark, export_records, EXPORT_RECORD)


def create_embedded_alert_store(spark, view: str = "") -> DatabaseAlertStore:
    """Create an alert store backed by Spark's bundled Derby database, which runs in-process without a server."""
    return DatabaseAlertStore(
        spark,
        "alerts",
        {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
        view,
    )


@pytest.fixture(params=["folder", "database"])
def alert_store(request, spark, folder):
    return (
        FolderAlertStore(folder)
        if request.param == "folder"
        else create_embedded_alert_store(spark)
    )


def test_failed_replace_preserves_previous_snapshot_without_orphan_files(spark, folder):
    table = SnapshotTable(folder, ID_SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(create_df_failing_on_last_row(spark).coalesce(1))
    assert table.read().count() == 3 and folder.children() == ["version-1"]


def test_batch_log_is_idempotent_and_omits_empty_and_failed_batches(spark, folder):
    batch_log = BatchLog(folder, ID_SCHEMA)
    for batch_id, row_count in ((0, 2), (0, 2), (1, 0)):
        batch_log.write(spark.range(row_count), batch_id)
    with pytest.raises(PySparkException):
        batch_log.write(create_df_failing_on_last_row(spark), 2)
    assert_rows_equal(batch_log.read(), [(0, 0), (1, 0)])
    assert batch_log.batch_ids() == [0]


def test_compaction_preserves_results_and_reads_skip_compacted_batches(spark, folder):
    table = MergingTable(
        folder, ID_SCHEMA, lambda df: df.agg(F.sum("id").alias("id")), fold_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.write(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert collect_column(table.read(), "id") == [11111]
    assert sorted(collect_column(table.changes(before=5), "id")) == [1111, 10000]
    assert sorted(collect_column(table.changes(before=3), "id")) == [11, 100]


def test_batch_log_lists_batches_after_given_id(folder):
    batch_log = BatchLog(folder, ID_SCHEMA)
    stored_ids = [
        0,
        1,
        8,
        9,
        10,
        19,
        20,
        89,
        99,
        100,
        109,
        110,
        199,
        200,
        999,
        1000,
        12345,
    ]
    for batch_id in stored_ids:
        batch_log.folder_of(batch_id).create()
    for after_id in [*stored_ids, 5, 98, 190]:
        assert batch_log.batch_ids(after=after_id) == [
            batch_id for batch_id in stored_ids if batch_id > after_id
        ]


def test_read_previous_returns_last_non_empty_batch(spark, folder):
    batch_log = BatchLog(folder, ID_SCHEMA)
    for batch_id, row_count in enumerate([1, 1, 0, 1]):
        batch_log.write(spark.range(row_count), batch_id)
    assert [
        collect_column(batch_log.read_previous(batch_id), "batch_id")
        for batch_id in range(5)
    ] == [[], [0], [1], [1], [3]]


def test_small_batches_do_not_trigger_compaction_of_large_table(spark, folder):
    table = MergingTable(
        folder, ID_SCHEMA, lambda df: df.select("id").distinct(), fold_every=1
    )
    for batch_id, row_count in enumerate([50_000, 1, 1, 20_000]):
        table.write(spark.range(0, row_count, 1, 1), batch_id)
    assert (folder / "_folds").numbered(table.FOLD_PREFIX) == [0, 3]
    assert table.read().count() == 50_000


def test_alert_store_keeps_duplicate_alerts_but_deduplicates_replayed_batches(
    spark, alert_store
):
    duplicate_alerts_df = create_df(
        spark, [alert(is_withdrawn=False)] * 2, ALERT_VERSION
    )
    for batch_id in (0, 1, 1):
        alert_store.sink(HIGH_AMOUNT).write(duplicate_alerts_df, batch_id)
    assert alert_store.current().count() == 4


def test_current_alerts_use_latest_version_of_daily_alert(spark, alert_store):
    def make_alert_version(customer_id, transaction_count, is_withdrawn=False):
        state = {
            "txn_date": "",
            "transaction_count": transaction_count,
            "is_withdrawn": is_withdrawn,
        }
        return alert(customer_id, SUSPICIOUS_AMOUNT, **state)

    batches = [
        [make_alert_version("grows", 1), make_alert_version("reversed", 1)],
        [],
        [
            make_alert_version("grows", 2),
            make_alert_version("reversed", 2, is_withdrawn=True),
        ],
    ]
    for batch_id, versions in enumerate(batches):
        alert_store.sink(SUSPICIOUS_AMOUNT).write(
            create_df(spark, versions, ALERT_VERSION), batch_id
        )
    assert_rows_equal(
        alert_store.current().select("customer_id", "transaction_count"), [("grows", 2)]
    )
    assert sorted(collect_column(alert_store.log(), "batch_id")) == [0, 0, 2, 2]


def test_rows_reinserted_by_task_retry_are_deduplicated_on_read(spark):
    store = create_embedded_alert_store(spark)
    store.write(create_df(spark, [alert(is_withdrawn=False)] * 3, ALERT_VERSION), 0)
    inserted_df = checkpointed(spark.read.jdbc(store.options["url"], store.table))
    inserted_df.write.jdbc(store.options["url"], store.table, mode="append")
    assert store.current().count() == 3


def test_database_view_returns_each_active_alert_once(spark):
    def write_batch(rule, batch_id, *versions):
        state_columns = ("transaction_count", "is_withdrawn")
        rows = [
            alert(customer_id, rule, txn_date="", **dict(zip(state_columns, values)))
            for customer_id, *values in versions
        ]
        store.sink(rule).write(create_df(spark, rows, ALERT_VERSION), batch_id)

    store = create_embedded_alert_store(spark, view="standing_alerts")
    write_batch(HIGH_AMOUNT, 0, ("failed attempt", 1, False))
    write_batch(HIGH_AMOUNT, 0, ("thrice", 1, False), ("thrice", 1, False))
    write_batch(HIGH_AMOUNT, 1, ("thrice", 1, False))
    write_batch(
        SUSPICIOUS_AMOUNT,
        0,
        ("grows", 1, False),
        ("reversed", 1, False),
        ("stays", 1, False),
    )
    write_batch(SUSPICIOUS_AMOUNT, 1, ("stays", 9, False))
    write_batch(SUSPICIOUS_AMOUNT, 1, ("grows", 2, False), ("reversed", 2, True))
    url = store.options["url"]
    checkpointed(spark.read.jdbc(url, store.table)).write.jdbc(
        url, store.table, mode="append"
    )
    view_rows = spark.read.jdbc(url, store.view).collect()
    assert_rows_equal(view_rows, store.current())
    counts = [(row.customer_id, row.transaction_count) for row in view_rows]
    assert_rows_equal(counts, [("grows", 2), ("stays", 1), *[("thrice", 1)] * 3])


def test_backfill_rerun_overwrites_alert_and_quarantine_tables(spark, folder):
    backfill(
        create_df(spark, [txn(2e8, customer="first"), txn("", customer="first")]),
        folder,
    )
    rerun_df = create_df(
        spark, [txn(6.0, customer="second"), txn("", customer="second")]
    )
    assert collect_column(
        backfill(rerun_df, folder, limits=Limits(amount=5)), "customer_id"
    ) == ["second"]
    assert collect_column(quarantine_table(folder).read(), "customer_id") == ["second"]


def test_backfill_quarantines_invalid_rows_regardless_of_timestamp(spark, folder):
    # The malformed timestamps are synthetic test data.
    timestamps = ["20\x0024", "._COPYING_", "", str(START_TIME)]
    backfill(
        create_df(
            spark,
            [txn(amount, timestamp) for timestamp in timestamps for amount in ("", 5)],
        ),
        folder,
    )
    assert sorted(
        collect_column(quarantine_table(folder).read(), "txn_timestamp")
    ) == sorted(timestamps)


def test_sorting_and_compaction_write_sorted_non_overlapping_alert_files(
    spark, folder, odd_bank
):
    store = FolderAlertStore(folder)
    for batch_id in range(3):
        versions = [
            alert(
                fraud_timestamp=str(time_after_start(hours=n * 7 % 50)),
                is_withdrawn=False,
            )
            for n in range(99)
        ]
        store.sink(HIGH_AMOUNT).write(
            create_df(spark, versions, ALERT_VERSION), batch_id
        )
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.compact()
        alert_dfs = [store.current(), store_alerts_sorted(spark, odd_bank)]
    for df in alert_dfs:
        rows_per_file = [
            pq.read_table(urlparse(uri).path, partitioning=None).to_pylist()
            for uri in df.inputFiles()
        ]
        keys_per_file = [
            [(row["fraud_timestamp"], row["fraud_type"]) for row in rows]
            for rows in rows_per_file
            if rows
        ]
        sort_keys = sum(
            sorted(keys_per_file, key=lambda file_keys: (file_keys[0], file_keys[-1])),
            [],
        )
        assert (
            len(keys_per_file) > 1
            and sort_keys == sorted(sort_keys)
            and len(sort_keys) == df.count()
        )


def test_merge_is_idempotent_and_atomic(spark, folder, monkeypatch):
    def create_corrections_df(*corrections):
        return create_export_df(
            spark,
            *[txn(amount, transaction_id=txn_id) for txn_id, amount in corrections],
        )

    def append_then_fail(archive, df):
        original_append(archive, df)
        raise OSError("disk full")

    ledger = Ledger(folder)
    original_append = Archive.append
    ledger.load_history(
        create_df(
            spark, [txn(1, transaction_id="kept"), txn(1, transaction_id="fixed")]
        )
    )
    for _ in range(2):
        ledger.merge(
            create_corrections_df(
                ("fixed", 3), ("fixed", 2), ("fixed", "n/a"), ("new", 4)
            )
        )
    assert collect_column(ledger.rejected.read(), "amount") == ["n/a"]
    monkeypatch.setattr(Archive, "append", append_then_fail)
    with pytest.raises(OSError, match="disk full"):
        ledger.merge(create_corrections_df(("kept", 9)))
    amounts_df = ledger.read().select("transaction_id", "amount")
    assert_rows_equal(amounts_df, [("kept", "1"), ("fixed", "2"), ("new", "4")])


def test_merge_rewrites_only_affected_partitions_even_when_date_changes(spark, folder):
    timestamps_by_id = {
        "old": time_after_start(days=-30),
        "misdated": time_after_start(days=1),
        "undated": None,
    }
    ledger = Ledger(folder)
    ledger.load_history(
        create_df(
            spark,
            [
                txn(time=timestamp, transaction_id=txn_id)
                for txn_id, timestamp in timestamps_by_id.items()
            ],
        )
    )
    files_before_merge = list_data_files(folder)
    ledger.merge(
        create_export_df(
            spark, txn(transaction_id="misdated"), txn(transaction_id="undated")
        )
    )
    assert [
        file.parent.name for file in files_before_merge & list_data_files(folder)
    ] == ["filed_date=2024-11-01"]
    expected_rows = [
        (txn_id, str(timestamp if txn_id == "old" else START_TIME))
        for txn_id, timestamp in timestamps_by_id.items()
    ]
    assert_rows_equal(
        ledger.read().select("transaction_id", "txn_timestamp"), expected_rows
    )


def test_scratch_folders_are_unique_and_under_shared_checkpoint_directory(spark):
    first_folder = scratch_folder(spark, "job")
    second_folder = scratch_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_folder != second_folder and first_folder.path.startswith(
        checkpoint_dir
    )
