"""Ingestion from CSV exports through the topics into the archive and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.jobs import monitors
from ledgerwatch.operators import reports
from ledgerwatch.operators.frames import union_labelled
from ledgerwatch.operators.transactions import (
    decode_raw,
    decode_routed,
    has_null,
    normalize,
)
from ledgerwatch.plans import sql
from ledgerwatch.plans.scratch import run_monitor, scratch_system
from ledgerwatch.schemas import CORE_FIELDS, TRANSACTION
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.tables import read_table, recorded_exports


def csv_to_alert_share(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the pipeline end to end on the CSV exports and report each rule's share of the alerts.

    Every record is published, archived and validated, and then either quarantined or checked by the
    amount and count rules. The report is built from the stored alerts.
    """
    system = scratch_system(spark, data_dir, limits=limits)
    system.run_all(recorded_exports(spark, data_dir))
    return reports.type_share(system.alerts.current())


CSV_TO_ALERT_SHARE_SQL = f"""
WITH {sql.EXPORTED},
alerts AS (
    SELECT 'HIGH_AMOUNT' AS fraud_type FROM exported WHERE {sql.IS_CLEAN} AND amount > 1e8
    UNION ALL
    SELECT 'HIGH_TRANSACTION_COUNT' FROM exported WHERE {sql.IS_CLEAN}
    GROUP BY customer_id, txn_date HAVING count(*) > 100)
{sql.type_share("alerts")}
"""


def load_csv_to_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record of the CSV exports to the raw topic, and return the topic's records.

    Each file is parsed using its own header, with no trimming or casting. An empty field stays an
    empty string, while a field missing from the row or the header is returned as null.
    """
    system = scratch_system(spark, data_dir)
    system.run(system.loading(recorded_exports(spark, data_dir)))
    return decode_raw(system.raw.read()).select(*CORE_FIELDS)


LOAD_CSV_TO_RAW_TOPIC_SQL = (
    f"WITH {sql.EXPORTED} SELECT {sql.CORE_COLUMNS} FROM export_records"
)


def archive_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into the archive, partitioned by date and hour, and return the catalog table.

    The archive retains every message received: invalid and duplicate messages each get a row,
    and an undecodable message gets a row of nulls.
    """
    system = scratch_system(spark, data_dir, "raw")
    system.run(system.archiving())
    return spark.table(system.settings.names.archive_table)


ARCHIVE_RAW_STREAM_SQL = f"WITH {sql.RAW} SELECT {sql.ARCHIVE_COLUMNS} FROM raw"


def split_clean_invalid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw message to the clean or invalid topic, and return the union of both topics.

    A message is invalid if any core field is null after the amount is cast to a number. The
    ``route`` column identifies the topic each row was read from.
    """
    system = scratch_system(spark, data_dir, "raw")
    system.run(system.splitting())
    routed = union_labelled(
        {"clean": system.clean.read(), "invalid": system.invalid.read()}, "route"
    )
    return decode_routed(routed).select("route", *TRANSACTION.names)


SPLIT_CLEAN_INVALID_STREAM_SQL = f"""
WITH {sql.RAW}
SELECT if({sql.IS_CLEAN}, 'clean', 'invalid') AS route, {sql.CORE_COLUMNS}, txn_date, txn_hour FROM raw
"""


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored history to the transaction schema and flag the rows that fail validation.

    This is the batch equivalent of the streaming split: one row per transaction, with ``has_null``
    set on rows that the stream would route to the invalid topic.
    """
    transactions = normalize(read_table(spark, data_dir, "bank_transactions"))
    return transactions.select(*TRANSACTION.names, has_null().alias("has_null"))


VALIDATE_HISTORY_SQL = f"""
WITH {sql.HISTORY} SELECT {sql.CORE_COLUMNS}, txn_date, txn_hour, NOT {sql.IS_CLEAN} AS has_null FROM history
"""


def quarantine_invalid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invalid topic into the quarantine, and return the catalog table.

    Each message produces one row, partitioned by transaction date and hour so that investigators can
    find it. Only rows without a timestamp go to the default partition.
    """
    system = scratch_system(spark, data_dir, "invalid")
    system.run(system.quarantining())
    return spark.table(system.settings.names.quarantine_table)


QUARANTINE_INVALID_STREAM_SQL = (
    f"WITH {sql.INVALID} SELECT {sql.ARCHIVE_COLUMNS} FROM invalid"
)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean topic as a stream, and return the emitted transactions.

    Redeliveries would inflate the daily aggregates. Messages are duplicates if all core fields match,
    with amounts compared numerically; a shared id is not enough. Messages without an id are dropped.
    """
    return run_monitor(scratch_system(spark, data_dir, "clean"), monitors.unique)


STREAM_DEDUPE_MESSAGES_SQL = f"""
WITH {sql.CLEAN} SELECT DISTINCT {sql.CORE_COLUMNS} FROM clean WHERE transaction_id IS NOT NULL
"""


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and split the raw topic, and reconcile row counts across stages for each date.

    Counts come from each stage's stored output. The stages reconcile if ``archived_count`` equals
    ``raw_count`` and ``surplus``, the routed count minus the raw count, is 0.
    """
    system = scratch_system(spark, data_dir, "raw")
    system.run(system.archiving(), system.splitting())
    return system.reconcile()


RECONCILE_STAGE_COUNTS_SQL = f"""
WITH {sql.RAW}
SELECT {sql.FILED_DATE} AS txn_date, count(*) AS raw_count, count(*) AS archived_count,
    count(*) FILTER ({sql.IS_CLEAN}) AS clean_count,
    count(*) FILTER (NOT {sql.IS_CLEAN}) AS invalid_count, 0::BIGINT AS surplus
FROM raw GROUP BY 1
"""


def verify_stage_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and split the raw topic, and verify for each date that no stage changed a value.

    Row counts cannot detect a dropped field, so this compares checksums of the core fields.
    The check passes if ``archive_agrees`` and ``routes_agree`` are both true.
    """
    system = scratch_system(spark, data_dir, "raw")
    system.run(system.archiving(), system.splitting())
    return system.verify()


VERIFY_STAGE_CONTENTS_SQL = f"""
WITH {sql.RAW}
SELECT {sql.FILED_DATE} AS txn_date, count(*) AS raw_count, true AS archive_agrees, true AS routes_agree
FROM raw GROUP BY 1
"""
