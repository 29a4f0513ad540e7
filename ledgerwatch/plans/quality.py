"""Data-quality alerts, deduplication, corrections and reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import quality, rules
from ledgerwatch.operators.exports import export_records
from ledgerwatch.plans import sql
from ledgerwatch.schemas import ALERT, CORE_FIELDS
from ledgerwatch.sources.tables import read_table, recorded_exports
from ledgerwatch.vocabulary import NEGATIVE_AMOUNT

# Date range covered by both the history and the exports.
OVERLAP_FIRST = date(2024, 12, 21)
OVERLAP_LAST = date(2024, 12, 23)


def missing_field_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each transaction that is missing a required field.

    ``missing_fields`` lists the core fields that are null, empty or only spaces. This is stricter
    than validation, which accepts empty strings.
    """
    alerts = rules.missing_field_alerts(
        read_table(spark, data_dir, "bank_transactions")
    )
    return alerts.select(*ALERT.names, "alert_level", "missing_fields")


MISSING_FIELD_ALERTS_SQL = f"""
WITH {sql.HISTORY}
SELECT transaction_id, customer_id, transaction_type, coalesce(amount, 0) AS amount,
    {sql.ALERT_CURRENCY}, 'MISSING_FIELD' AS fraud_type, txn_timestamp AS fraud_timestamp,
    'MEDIUM' AS alert_level, {sql.matching_condition_names(sql.BLANK_CONDITIONS)} AS missing_fields
FROM history WHERE {sql.HAS_BLANK}
"""


def invalid_type_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each transaction whose amount or timestamp is present but cannot be parsed.

    ``bad_fields`` lists the amount if it is not a finite number and the timestamp if it is invalid.
    Both raw values are included so that they can be reported to the producer.
    """
    return rules.invalid_type_alerts(
        read_table(spark, data_dir, "bank_transactions")
    ).select(
        "transaction_id",
        "customer_id",
        "amount_text",
        "fraud_type",
        "fraud_timestamp",
        "alert_level",
        "bad_fields",
    )


INVALID_TYPE_ALERTS_SQL = f"""
WITH {sql.HISTORY}
SELECT transaction_id, customer_id, amount_text, 'INVALID_TYPE' AS fraud_type,
    txn_timestamp AS fraud_timestamp, 'MEDIUM' AS alert_level,
    {sql.matching_condition_names({"amount": sql.BAD_AMOUNT, "txn_timestamp": sql.BAD_TIME})} AS bad_fields
FROM history WHERE {sql.BAD_AMOUNT} OR {sql.BAD_TIME}
"""


def negative_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each transaction with a negative amount.

    Invalid transactions are checked too. Negative zero and NaN do not count as negative.
    """
    alerts = rules.row_alerts(
        read_table(spark, data_dir, "bank_transactions"), [NEGATIVE_AMOUNT]
    )
    return alerts.select(*ALERT.names, "alert_level")


NEGATIVE_AMOUNT_ALERTS_SQL = f"""
WITH {sql.HISTORY}
SELECT transaction_id, customer_id, transaction_type, amount, {sql.ALERT_CURRENCY},
    'NEGATIVE_AMOUNT' AS fraud_type, txn_timestamp AS fraud_timestamp, 'MEDIUM' AS alert_level
FROM history WHERE amount < 0
"""


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of validation failures and data-quality issues.

    This includes issues that pass validation: blank fields, negative amounts, unknown types and
    duplicates. A row may have several. Rows without a valid timestamp are grouped under a null day.
    """
    return quality.quality_scorecard(read_table(spark, data_dir, "bank_transactions"))


DAILY_QUALITY_SCORECARD_SQL = f"""
WITH {sql.HISTORY}
SELECT txn_day, count(*) AS row_count, count(*) FILTER (NOT {sql.IS_CLEAN}) AS invalid_rows,
    invalid_rows / row_count AS invalid_share, count(*) FILTER ({sql.HAS_BLANK}) AS blank_rows,
    count(*) FILTER ({sql.BAD_AMOUNT}) AS bad_amounts,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (NOT {sql.is_blank("transaction_type")}
        AND transaction_type NOT IN ('Deposit', 'Transfer', 'Withdrawal')) AS unknown_types,
    row_count - count(DISTINCT row(transaction_id, customer_id, transaction_type, amount_text,
        currency, txn_timestamp)) AS repeated_rows
FROM history GROUP BY txn_day
"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transactions, and flag ids shared by different transactions.

    Rows whose core fields match as strings are duplicates, counted in ``copies``. Distinct rows with
    the same id are all kept and flagged with ``id_conflict``, unless that id is blank.
    """
    return quality.deduplicate(read_table(spark, data_dir, "bank_transactions"))


DEDUPE_TRANSACTIONS_SQL = f"""
SELECT *,
    NOT {sql.is_blank("transaction_id")} AND count(*) OVER (PARTITION BY transaction_id) > 1 AS id_conflict
FROM (SELECT {sql.CORE_COLUMNS}, count(*) AS copies FROM bank_transactions GROUP BY ALL)
"""


def resolve_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which invalid messages were later corrected and which still need investigation.

    A correction is the first clean message with the same transaction id received at or after the
    invalid one. ``resolution`` is corrected, open, or no_id when the join key is blank.
    """
    return quality.resolve_quarantined(
        read_table(spark, data_dir, "invalid_messages"),
        read_table(spark, data_dir, "clean_messages"),
    )


RESOLVE_QUARANTINED_MESSAGES_SQL = f"""
WITH {sql.INVALID}, {sql.CLEAN}
SELECT bad.partition_no, bad.msg_offset, bad.transaction_id,
    CASE WHEN {sql.is_blank("bad.transaction_id")} THEN 'no_id'
        WHEN fix.msg_offset IS NULL THEN 'open' ELSE 'corrected' END AS resolution,
    fix.received_at AS corrected_at, fix.amount AS corrected_amount
FROM invalid AS bad
LEFT JOIN (FROM clean WHERE NOT {sql.is_blank("transaction_id")}) AS fix
    ON fix.transaction_id = bad.transaction_id AND fix.received_at >= bad.received_at
QUALIFY row_number() OVER (
    PARTITION BY bad.partition_no, bad.msg_offset
    ORDER BY fix.received_at, fix.partition_no, fix.msg_offset) = 1
"""


def reconcile_exports_with_history(
    spark: SparkSession,
    data_dir: str,
    first: date = OVERLAP_FIRST,
    last: date = OVERLAP_LAST,
) -> DataFrame:
    """List the transactions that differ between the CSV exports and the stored history.

    For the days from ``first`` to ``last``, each id's distinct records in both sources are compared as
    strings. ``finding`` is only_history, only_export or changed; duplicates alone are not a mismatch.
    """
    history = read_table(spark, data_dir, "bank_transactions")
    exported = export_records(recorded_exports(spark, data_dir).read())
    return quality.reconcile_exports(history, exported, first, last)


RECONCILE_EXPORTS_WITH_HISTORY_SQL = f"""
WITH {sql.HISTORY}, {sql.EXPORTED},
used AS (
    SELECT is_export, transaction_id,
        row(customer_id, transaction_type, amount_text, currency, txn_timestamp) AS fields
    FROM (SELECT *, false AS is_export FROM history
        UNION ALL BY NAME SELECT *, true AS is_export FROM exported)
    WHERE NOT {sql.is_blank("transaction_id")}
        AND txn_day BETWEEN DATE '{OVERLAP_FIRST}' AND DATE '{OVERLAP_LAST}')
SELECT transaction_id,
    CASE WHEN bool_and(is_export) THEN 'only_export'
        WHEN bool_or(is_export) THEN 'changed' ELSE 'only_history' END AS finding,
    count(*) FILTER (NOT is_export) AS history_rows, count(*) FILTER (is_export) AS export_rows
FROM used GROUP BY transaction_id
HAVING count(DISTINCT row(is_export, fields)) < 2 * count(DISTINCT fields)
"""


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failure reasons by day, so that the most common cause can be fixed first.

    Messages are grouped by ``null_fields``, the list of their null core fields. An unparseable amount
    counts as null, and all six fields are null for an undecodable message.
    """
    return quality.quarantine_reasons(read_table(spark, data_dir, "invalid_messages"))


QUARANTINE_REASONS_SQL = f"""
WITH {sql.INVALID}
SELECT received_at::DATE AS received_day,
    {sql.matching_condition_names({name: name + " IS NULL" for name in CORE_FIELDS})} AS null_fields,
    count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM invalid GROUP BY ALL
"""
