"""Tests for archive registration, compaction, reloads and reads."""

import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from ledgerwatch.folders import Folder
from ledgerwatch.jobs import archive_care
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.operators.transactions import normalize
from ledgerwatch.plans import archive as plans
from ledgerwatch.plans import sql
from ledgerwatch.schemas import EXPORT_RECORD
from ledgerwatch.settings import AVAILABLE_NOW
from ledgerwatch.sources.archive import (
    DATE_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    Archive,
    describe_table,
    repair_table,
)
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming.ingest import archive_stream
from ledgerwatch.streaming.runner import run_streams
from tests.compare import assert_rows_equal, run_sql
from tests.rows import (
    Producer,
    time_after_start,
    collect_column,
    list_data_files,
    create_df,
    raw_payload,
    txn,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def load(archive: Archive, *records: dict) -> None:
    archive.append(normalize(create_df(archive.folder.spark, records)))


def get_partition_file_counts(archive: Archive) -> set[int]:
    return set(
        Counter(file.parent for file in list_data_files(archive.folder)).values()
    )


@pytest.fixture
def archive(folder) -> Archive:
    """Create an archive with one file for 3 December and three files in every other partition."""
    archive = Archive(folder / "archive")
    for amount in range(3):
        load(
            archive,
            *[
                txn(amount, time)
                for time in (
                    time_after_start(hours=7),
                    time_after_start(hours=8),
                    "1/2/3",
                    None,
                )
            ],
        )
    load(archive, txn(time=time_after_start(days=2)))
    return archive


def test_repair_table_discovers_new_partitions(spark, archive):
    archive.register("repaired")
    load(archive, txn(time=time_after_start(days=9, hours=5)))
    assert spark.table("repaired").count() == 13
    repair_table(spark, "repaired")
    assert_rows_equal(spark.table("repaired"), archive.read())
    metadata = describe_table(spark, "repaired")
    assert (metadata.partition_by, metadata.location) == (
        HOUR_PARTITION_COLUMNS,
        archive.folder.uri,
    )
    assert (metadata.columns["amount"], metadata.columns["txn_hour"]) == (
        "double",
        "string",
    )


def test_path_unsafe_timestamps_use_default_partition(folder):
    # Deliberately malformed timestamps.
    timestamps = ["20\x0024", "._COPYING_"]
    archive = Archive(folder)
    load(archive, *[txn(time=time) for time in timestamps])
    assert_rows_equal(
        archive.read().select("txn_timestamp", "txn_date"),
        [(time, None) for time in timestamps],
    )


def test_register_rejects_existing_table_with_different_location(folder):
    Archive(folder / "first").register("taken")
    with pytest.raises(ValueError, match="already exists"):
        Archive(folder / "second").register("taken")


def test_open_detects_partition_columns(folder, archive):
    load(Archive(folder / "by_date", DATE_PARTITION_COLUMNS), txn())
    assert Archive.open(archive.folder).partition_by == HOUR_PARTITION_COLUMNS
    assert Archive.open(folder / "by_date").partition_by == DATE_PARTITION_COLUMNS
    with pytest.raises(FileNotFoundError):
        Archive.open(folder / "nothing")


def test_file_stats_match_files_on_disk(spark, odd_bank, folder):
    archive = Archive(folder)
    archive.append(normalize(read_table(spark, odd_bank, "bank_transactions")))
    load(archive, txn(time=None))
    files = list_data_files(folder)
    expected = []
    for partition in {file.parent for file in files}:
        path_values = [unquote(part.split("=")[1]) for part in partition.parts[-2:]]
        partition_values = [
            None if value == NULL_PARTITION else value for value in path_values
        ]
        partition_files = [file for file in files if file.parent == partition]
        row_count = sum(pq.read_metadata(file).num_rows for file in partition_files)
        expected.append(
            (
                *partition_values,
                row_count,
                len(partition_files),
                sum(file.stat().st_size for file in partition_files),
            )
        )
    assert_rows_equal(archive_care.file_stats(archive), expected)


def test_file_stats_count_every_raw_message(spark, odd_bank):
    partition_exprs = f"{sql.FILED_DATE}, {sql.FILED_HOUR}"
    count_query = (
        f"WITH {sql.RAW} SELECT {partition_exprs}, count(*) FROM raw GROUP BY ALL"
    )
    stats_df = plans.archive_file_stats(spark, odd_bank)
    assert_rows_equal(
        stats_df.select("txn_date", "txn_hour", "row_count"),
        run_sql(odd_bank, count_query)[1],
    )


def test_space_saving_compares_payload_bytes_with_stored_bytes(
    spark, odd_bank, folder, monkeypatch
):
    monkeypatch.setattr(plans, "scratch_folder", lambda *_: folder)
    savings_df = plans.archive_space_saving(spark, odd_bank)
    stored_bytes_by_date = Counter()
    for file in list_data_files(folder):
        stored_bytes_by_date[
            unquote(file.parts[-3].removeprefix("txn_date="))
        ] += file.stat().st_size
    size_query = f"""WITH {sql.RAW} SELECT {sql.FILED_DATE}, sum(octet_length(payload))
        FROM raw JOIN raw_messages USING (partition_no, msg_offset) GROUP BY ALL"""
    sizes = [
        (date, raw_bytes, stored_bytes_by_date[date or NULL_PARTITION])
        for date, raw_bytes in run_sql(odd_bank, size_query)[1]
    ]
    assert_rows_equal(
        savings_df,
        [
            (date, raw_bytes, stored_bytes, 1 - stored_bytes / raw_bytes)
            for date, raw_bytes, stored_bytes in sizes
        ],
    )


def test_compaction_rewrites_only_fragmented_dates_and_preserves_rows(archive):
    rows = archive.read().collect()
    unchanged_files = {
        file for file in list_data_files(archive.folder) if "2024-12-03" in str(file)
    }
    assert set(archive_care.compact(archive)) == {"2024-12-01", "1/2/3", None}
    assert_rows_equal(archive.read(), rows)
    assert get_partition_file_counts(archive) == {
        1
    } and unchanged_files < list_data_files(archive.folder)
    assert archive_care.compact(archive) == []


def test_compaction_splits_large_partition_into_multiple_files(folder):
    archive = Archive(folder)
    for _ in range(5):
        load(archive, *map(txn, range(200)))
    total_bytes = sum(file.stat().st_size for file in list_data_files(folder))
    archive_care.compact(archive, target_bytes=total_bytes // 3 + 1)
    assert 1 < len(list_data_files(folder)) <= 3 and archive.read().count() == 1000


def test_compaction_aborts_without_changes_on_row_loss(archive, monkeypatch):
    files = list_data_files(archive.folder)
    monkeypatch.setattr(
        archive_care, "_in_target_files", lambda df, *_: df.where("amount > 0")
    )
    with pytest.raises(archive_care.CompactionError):
        archive_care.compact(archive)
    assert list_data_files(archive.folder) == files


@pytest.mark.parametrize("failing_date", ["", "2024-12-01"], ids=["at once", "halfway"])
def test_failed_partition_swap_rolls_back(archive, monkeypatch, failing_date):
    rows = archive.read().collect()
    files = list_data_files(archive.folder)
    publish_as = Folder.publish_as

    def fail_staging_publish(source: Folder, target: Folder) -> None:
        if "_staging" in source.path and source.path.endswith(failing_date):
            raise OSError("disk full")
        publish_as(source, target)

    monkeypatch.setattr(Folder, "publish_as", fail_staging_publish)
    with pytest.raises(OSError, match="disk full"):
        archive_care.compact(archive)
    assert_rows_equal(archive.read(), rows)
    assert list_data_files(archive.folder) == files


@pytest.mark.parametrize("job", ["compact", "reload", "merge"])
def test_job_is_atomic_on_crash_after_any_rename(
    spark, folder, tmp_path, monkeypatch, job
):
    records = [
        txn(n, time_after_start(days=n), transaction_id=f"t{n}") for n in range(2)
    ]
    export_df = create_df(
        spark,
        [txn(9, time_after_start(days=n), transaction_id=f"t{n}") for n in (1, 2)],
        EXPORT_RECORD,
    )
    table = Ledger(folder / "live") if job == "merge" else Archive(folder / "live")
    for _ in range(2):
        (
            table.load_history(create_df(spark, records))
            if job == "merge"
            else load(table, *records)
        )
    original_rows = table.read().collect()
    publish_as = Folder.publish_as
    snapshots = []

    def publish_and_snapshot(source: Folder, target: Folder) -> None:
        publish_as(source, target)
        snapshots.append(folder / f"wreck-{len(snapshots)}")
        shutil.copytree(tmp_path / "live", snapshots[-1].path)

    jobs = {
        "compact": lambda: archive_care.compact(table),
        "reload": lambda: archive_care.reload_days(
            table, export_df, folder / "rejects"
        ),
        "merge": lambda: table.merge(export_df),
    }
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_and_snapshot)
        jobs[job]()
    *uncommitted, committed = map(Ledger if job == "merge" else Archive.open, snapshots)
    assert len(uncommitted) >= 4
    assert_rows_equal(committed.read(), table.read())
    for snapshot in uncommitted:
        assert_rows_equal(snapshot.read(), original_rows)
        if job != "merge":
            load(snapshot, records[1])
            assert_rows_equal(snapshot.read(), [*original_rows, max(original_rows)])
    if job == "merge":
        uncommitted[-2].merge(export_df)
        assert_rows_equal(uncommitted[-2].read(), table.read())


def test_streaming_archive_compacts_incrementally_into_separate_archive(folder):
    producer = Producer(folder / "raw", raw_payload)
    landing_archive = Archive(folder / "landed")
    compacted_archive = Archive(folder / "compacted")
    for day in (0, 1, 1):
        producer.send(txn(time=time_after_start(days=day)))
        run_streams(
            archive_stream(
                producer.topic,
                landing_archive,
                "landed",
                folder / "checkpoint",
                AVAILABLE_NOW,
            )
        )
        assert archive_care.compact(compacted_archive, landing_archive) == [
            str(time_after_start(days=day).date())
        ]
    assert_rows_equal(compacted_archive.read(), landing_archive.read())
    assert get_partition_file_counts(compacted_archive) == {1}
    with pytest.raises(ValueError, match="written by a stream"):
        archive_care.compact(landing_archive)


def test_reload_replaces_date_partitions_without_deleting_files(spark, folder, archive):
    original_files = list_data_files(archive.folder)
    export_df = create_df(
        spark,
        [txn(77.0, time_after_start(hours=7)), txn(88.0, "no time")],
        EXPORT_RECORD,
    )
    for _ in range(2):
        rejected_df = archive_care.reload_days(archive, export_df, folder / "rejects")
        assert collect_column(
            archive.read().where("txn_date = '2024-12-01'"), "amount"
        ) == [77.0]
        assert collect_column(rejected_df, "amount") == ["88.0"]
    assert {
        file for file in original_files if "2024-12-01" not in str(file)
    } < list_data_files(archive.folder)
    assert {file.name for file in original_files} < {
        file.name for file in Path(archive.folder.path).rglob("*")
    }


def test_audit_extract_prunes_other_date_partitions(archive):
    for file in list_data_files(archive.folder):
        if "2024-12-01" not in str(file):
            file.write_text("Made unreadable for this test.")
    extract_df = archive_care.audit_extract(
        archive, datetime(2024, 12, 1, 7), datetime(2024, 12, 1, 8)
    )
    assert collect_column(extract_df, "txn_hour") == ["07"] * 3


def test_preview_returns_ten_source_rows_and_total_count(spark, odd_bank):
    preview_rows = plans.preview_archive_and_quarantine(spark, odd_bank).collect()
    for table, condition in (
        ("archive", "true"),
        ("quarantine", f"NOT {sql.IS_CLEAN}"),
    ):
        _, source_rows = run_sql(
            odd_bank,
            f"WITH {sql.HISTORY} SELECT {sql.CORE_COLUMNS} FROM history WHERE {condition}",
        )
        table_preview = [row for row in preview_rows if row.table_name == table]
        assert [row.table_rows for row in table_preview] == [len(source_rows)] * 10
        assert Counter(repr(row[2:]) for row in table_preview) <= Counter(
            map(repr, source_rows)
        )
