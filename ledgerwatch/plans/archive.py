"""Queries that build, repair, correct and inspect transaction archives."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.folders import scratch_folder
from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import is_finite
from ledgerwatch.jobs import archive_care
from ledgerwatch.jobs.alert_refresh import LedgerAlerts
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.operators.exports import export_records
from ledgerwatch.operators.frames import union_labelled
from ledgerwatch.operators.transactions import decode_raw, has_null, normalize
from ledgerwatch.plans import sql
from ledgerwatch.schemas import CORE_FIELDS, TEXT, TRANSACTION, record
from ledgerwatch.session import run_concurrently
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.archive import DATE_PARTITION_COLUMNS, Archive, repair_table
from ledgerwatch.sources.tables import read_table, recorded_exports

SECOND_LOAD_FROM = "2024-12-01"
AUDIT_START = datetime(2024, 11, 1, 9)
AUDIT_END = datetime(2024, 11, 8, 9)


def register_and_repair_archive(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Register an archive as a table, append later dates by path, recover the partitions and count rows.

    The catalog does not discover partitions written directly to a table's location. Row and null-amount
    counts per date are queried by table name to show that all partitions are registered.
    """
    transactions_df = normalize(read_table(spark, data_dir, "bank_transactions"))
    is_second_load = (F.col("txn_date") >= second_load_from).eqNullSafe(True)
    archive = Archive(scratch_folder(spark, "repaired_archive"), DATE_PARTITION_COLUMNS)
    table_name = archive.folder.name
    archive.append(transactions_df.where(~is_second_load))
    archive.register(table_name)
    archive.append(transactions_df.where(is_second_load))
    repair_table(spark, table_name)
    return (
        spark.table(table_name)
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("amount")).alias("null_amounts"),
        )
    )


REGISTER_AND_REPAIR_ARCHIVE_SQL = f"""
WITH {sql.HISTORY}
SELECT {sql.FILED_DATE} AS txn_date, count(*) AS row_count,
    count(*) - count(amount) AS null_amounts
FROM history GROUP BY 1
"""


def reload_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history, overwrite the date partitions present in the exports, and summarize each date.

    Each partition is overwritten in full, so the reload is idempotent, and other partitions are left
    untouched. Exported records without a valid timestamp go to a rejects directory.
    """
    # Record each row's source export file to distinguish reloaded partitions from the rest.
    lineage_schema = record(TRANSACTION, file_name=TEXT)
    work_dir = scratch_folder(spark, "reload")
    archive = Archive(work_dir / "archive", DATE_PARTITION_COLUMNS, lineage_schema)
    history_df = normalize(read_table(spark, data_dir, "bank_transactions"))
    archive.append(history_df.withColumn("file_name", F.lit(None).cast(TEXT)))
    exported_df = export_records(recorded_exports(spark, data_dir).read())
    archive_care.reload_days(archive, exported_df, work_dir / "rejects")
    return (
        archive.read()
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("row_count"),
            money_sum(F.when(is_finite("amount"), F.col("amount"))).alias(
                "amount_total"
            ),
            (F.count("file_name") > 0).alias("reloaded"),
        )
    )


RELOAD_ARCHIVE_DAYS_SQL = f"""
WITH {sql.HISTORY}, {sql.EXPORTED},
fresh AS (SELECT txn_date, amount, true AS reloaded FROM exported WHERE txn_time IS NOT NULL),
kept AS (SELECT {sql.FILED_DATE}, amount, false FROM history ANTI JOIN fresh USING (txn_date))
SELECT txn_date, count(*) AS row_count, fsum(amount) FILTER (isfinite(amount)) AS amount_total,
    reloaded
FROM (FROM fresh UNION ALL FROM kept) GROUP BY ALL
"""


def upsert_corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history deduplicated by transaction id, then upsert the exported records.

    The last valid record for each id is kept, ordered by file name and line number. ``origin`` indicates
    whether a row comes from the history, was updated or was inserted.
    """
    ledger = Ledger(scratch_folder(spark, "ledger"))
    ledger.load_history(read_table(spark, data_dir, "bank_transactions"))
    ledger.merge(export_records(recorded_exports(spark, data_dir).read()))
    return ledger.read()


_STORED_AND_FIXES = f"""{sql.EXPORTED},
stored AS (
    SELECT {sql.CORE_COLUMNS} FROM bank_transactions WHERE NOT {sql.is_blank("transaction_id")}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY txn_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
            transaction_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST) = 1),
fixes AS (
    SELECT * REPLACE (amount_text AS amount) FROM exported
    WHERE NOT {sql.is_blank("transaction_id")} AND {sql.IS_CLEAN}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1)"""

UPSERT_CORRECTED_TRANSACTIONS_SQL = f"""
WITH {_STORED_AND_FIXES}
SELECT {sql.CORE_COLUMNS}, 'history' AS origin FROM stored ANTI JOIN fixes USING (transaction_id)
UNION ALL
SELECT {sql.CORE_COLUMNS}, if(transaction_id IN (SELECT transaction_id FROM stored), 'updated', 'inserted')
FROM fixes
"""


def refresh_alerts_after_corrections(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Upsert the exported corrections, incrementally refresh the stored alerts, and return the changes.

    The amount and count rules are re-evaluated only for each corrected transaction's old and new customer-day.
    Each row is an alert that was ``raised``, ``changed`` or ``withdrawn``, with its old and new value.
    """
    work_dir = scratch_folder(spark, "ledger")
    ledger = Ledger(work_dir)
    ledger.load_history(read_table(spark, data_dir, "bank_transactions"))
    alerts = LedgerAlerts(ledger, work_dir / "alerts", limits)
    alerts.raise_all()
    alerts.merge(export_records(recorded_exports(spark, data_dir).read()))
    return alerts.trail().drop("batch_id")


REFRESH_ALERTS_AFTER_CORRECTIONS_SQL = f"""
WITH {_STORED_AND_FIXES},
states AS (
    SELECT false AS is_new, * FROM stored
    UNION ALL SELECT true, * FROM stored ANTI JOIN fixes USING (transaction_id)
    UNION ALL SELECT true, {sql.CORE_COLUMNS} FROM fixes),
clean AS (SELECT * FROM {sql.with_typed_columns("states")} WHERE {sql.IS_CLEAN}),
alerts (is_new, fraud_type, customer_id, txn_date, transaction_id, worth) AS (
    SELECT is_new, 'HIGH_AMOUNT', customer_id, txn_date, transaction_id, amount FROM clean WHERE amount > 1e8
    UNION ALL
    SELECT is_new, 'HIGH_TRANSACTION_COUNT', customer_id, txn_date, 'DAILY_AGG', count(*)
    FROM clean GROUP BY is_new, customer_id, txn_date HAVING count(*) > 100)
SELECT * EXCLUDE (old_value, new_value),
    CASE WHEN old_value IS NULL THEN 'raised' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'changed' END
        AS change_kind, old_value, new_value
FROM (
    SELECT fraud_type, customer_id, txn_date, transaction_id,
        max(worth) FILTER (NOT is_new) AS old_value, max(worth) FILTER (is_new) AS new_value
    FROM alerts GROUP BY ALL)
WHERE old_value IS DISTINCT FROM new_value
"""


def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic by date and hour, and count each partition's rows, files and bytes.

    Many files with few rows indicate that the partition needs compaction.
    """
    archive = Archive(scratch_folder(spark, "file_stats"))
    archive.append(normalize(decode_raw(read_table(spark, data_dir, "raw_messages"))))
    return archive_care.file_stats(archive)


def archive_space_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic and report the space saved per date relative to the raw messages.

    Use this to estimate storage for a retention period. Each file has a fixed overhead, so
    ``saved_share`` is negative for a date with only a few rows.
    """
    messages_df = read_table(spark, data_dir, "raw_messages")
    archive = Archive(scratch_folder(spark, "space_saving"))
    archive.append(normalize(decode_raw(messages_df)))
    return archive_care.space_saving(archive, messages_df)


def compact_archive_files(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Archive the raw topic in several appends, compact the files, and return the result.

    Each append creates small files, which slow down reads. Compaction rewrites a partition as one file
    per 128 MB, rounded up, without changing its rows.
    """
    messages_df = read_table(spark, data_dir, "raw_messages")
    archive = Archive(scratch_folder(spark, "compaction"))
    offset_bucket = F.pmod("msg_offset", F.lit(appends))
    for bucket_id in range(appends):
        archive.append(
            normalize(decode_raw(messages_df.where(offset_bucket == bucket_id)))
        )
    archive_care.compact(archive)
    return archive.read()


COMPACT_ARCHIVE_FILES_SQL = f"WITH {sql.RAW} SELECT {sql.ARCHIVE_COLUMNS} FROM raw"


def archive_audit_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AUDIT_START,
    end: datetime = AUDIT_END,
) -> DataFrame:
    """Archive the history by date and extract all transactions in a time range for auditing.

    ``start`` is inclusive and ``end`` is exclusive; partitions outside the range are pruned. The extract
    includes duplicates and invalid rows; the latter are flagged with ``has_null``.
    """
    archive = Archive(scratch_folder(spark, "audit"), DATE_PARTITION_COLUMNS)
    archive.append(normalize(read_table(spark, data_dir, "bank_transactions")))
    return archive_care.audit_extract(archive, start, end)


ARCHIVE_AUDIT_EXTRACT_SQL = f"""
WITH {sql.HISTORY}
SELECT {sql.ARCHIVE_COLUMNS}, NOT {sql.IS_CLEAN} AS has_null FROM history
WHERE txn_time >= TIMESTAMP '{AUDIT_START}' AND txn_time < TIMESTAMP '{AUDIT_END}'
"""


def preview_archive_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into archive and quarantine tables, and return ten rows and the row count of each.

    Intended as a post-load sanity check. The preview contains whichever rows Spark reads first.
    """
    transactions_df = normalize(read_table(spark, data_dir, "bank_transactions"))
    dfs_by_table = {
        "archive": transactions_df,
        "quarantine": transactions_df.where(has_null()),
    }
    work_dir = scratch_folder(spark, "preview")
    tables = {
        name: Archive(work_dir / name, DATE_PARTITION_COLUMNS) for name in dfs_by_table
    }
    run_concurrently(
        spark, *[partial(tables[name].append, df) for name, df in dfs_by_table.items()]
    )
    previews = {
        name: archive_care.preview(table.read()) for name, table in tables.items()
    }
    return union_labelled(previews, "table_name").select(
        "table_name", "table_rows", *CORE_FIELDS
    )
