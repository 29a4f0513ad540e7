"""Queries that open, update and report on investigation cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import scratch_folder
from ledgerwatch.operators import cases
from ledgerwatch.operators.frames import union_labelled
from ledgerwatch.plans import sql
from ledgerwatch.plans.scratch import write_and_read_back
from ledgerwatch.settings import DEFAULT_LIMITS, AVAILABLE_NOW, Limits
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.cases import JudgedCases, LiveCases
from ledgerwatch.streaming.replay import replay
from ledgerwatch.streaming.runner import run_streams
from ledgerwatch.streaming.tables import CaseTable

REPORT_DATE = date(2024, 9, 30)
LIVE_REPORT_DATE = date(2025, 1, 3)
BACKLOG_FIRST = date(2024, 7, 1)
BACKLOG_LAST = date(2024, 10, 31)


def open_cases_from_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write an open case for each rule violation in the history.

    Usable transactions are checked individually for high and negative amounts, and per customer and
    day for their count and total. Each case includes its transaction count and total amount.
    """
    return write_and_read_back(
        cases.open_cases(read_table(spark, data_dir, "bank_transactions"), limits),
        "open_cases",
    )


OPEN_CASES_FROM_ALERTS_SQL = f"""
WITH {sql.CUSTOMER_DAYS},
hits (account_id, fraud_type, transaction_count, total_amount, alert_timestamp) AS (
    SELECT customer_id, if(amount < 0, 'NEGATIVE_AMOUNT', 'HIGH_AMOUNT'), 1, amount, txn_time
    FROM usable WHERE amount < 0 OR amount > 1e8
    UNION ALL
    SELECT customer_id, 'HIGH_TRANSACTION_COUNT', transaction_count, total_amount, last_time
    FROM days WHERE transaction_count > 100
    UNION ALL
    SELECT customer_id, 'SUSPICIOUS_AMOUNT', transaction_count, total_amount, last_time
    FROM days WHERE total_amount > 1e8)
SELECT *, 'OPEN' AS investigation_status,
    if(fraud_type = 'NEGATIVE_AMOUNT', 'MEDIUM', 'HIGH') AS alert_level
FROM hits
"""


def daily_alert_evidence(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """List the transactions underlying each daily alert for investigation.

    Daily alerts do not reference individual transactions. Each usable transaction of an alerted
    customer-day is returned once, with the ``fraud_types`` triggered that day.
    """
    return cases.daily_evidence(
        read_table(spark, data_dir, "bank_transactions"), limits
    )


DAILY_ALERT_EVIDENCE_SQL = f"""
WITH {sql.CUSTOMER_DAYS},
alerted AS (SELECT customer_id, txn_day, {sql.matching_condition_names(sql.DAILY_RULES)} AS fraud_types FROM days)
SELECT alerted.*, transaction_id, txn_time, transaction_type, amount, merchant, txn_location
FROM usable JOIN alerted USING (customer_id, txn_day) WHERE len(fraud_types) > 0
"""


def stream_upsert_cases(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert a stream of case versions into a table, keeping the highest version of each case.

    The versions arrive in several ``batches``, with a restart between them. Stale and duplicate
    versions have no effect, and closed cases remain in the table.
    """
    work_dir = scratch_folder(spark, "cases")
    table = CaseTable(work_dir / "cases")
    source_dir = work_dir / "feed"
    for _ in replay(
        read_table(spark, data_dir, "case_versions"), "updated_at", source_dir, batches
    ):
        run_streams(table.stream(source_dir, AVAILABLE_NOW))
    table.fold()
    return table.read()


STREAM_UPSERT_CASES_SQL = f"WITH {sql.CURRENT_CASES} SELECT * FROM cases"


def latest_cases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the current state of the ten most recently alerted cases.

    All columns come from the case's highest version. Cases with a null alert timestamp sort last.
    """
    return cases.latest_cases(read_table(spark, data_dir, "case_versions"), k)


LATEST_CASES_SQL = f"""
WITH {sql.CURRENT_CASES}
SELECT * EXCLUDE (version_no, updated_at) FROM cases
ORDER BY alert_timestamp DESC NULLS LAST, case_id LIMIT 10
"""


def recent_case_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the cases alerted in the last seven days, ordered by total amount descending.

    The period starts at midnight seven days before ``as_of`` and has no upper bound. Cases are
    returned in their current state, regardless of status.
    """
    return cases.recent_cases(read_table(spark, data_dir, "case_versions"), as_of)


RECENT_CASE_REPORT_SQL = f"""
WITH {sql.CURRENT_CASES}
SELECT * EXCLUDE (version_no, investigation_status, updated_at) FROM cases
WHERE alert_timestamp >= DATE '{REPORT_DATE}' - 7 ORDER BY total_amount DESC NULLS LAST, case_id
"""


def case_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each case's status history as validity periods (SCD Type 2) for auditing.

    Consecutive versions with the same status form one period, which ends when the next begins; the
    last period has a null ``valid_to``. Versions with a null status are skipped.
    """
    return cases.status_periods(read_table(spark, data_dir, "case_versions"))


CASE_STATUS_PERIODS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER ordered AS place, count(*) OVER (PARTITION BY case_id) AS places,
        investigation_status IS DISTINCT FROM lag(investigation_status) OVER ordered AS is_change
    FROM (SELECT DISTINCT * FROM case_versions WHERE investigation_status IS NOT NULL)
    WINDOW ordered AS (PARTITION BY case_id ORDER BY version_no))
SELECT case_id, row_number() OVER runs AS period_no, investigation_status, updated_at AS valid_from,
    lead(updated_at) OVER runs AS valid_to,
    coalesce(lead(place) OVER runs, places + 1) - place AS version_count
FROM placed WHERE is_change
WINDOW runs AS (PARTITION BY case_id ORDER BY version_no)
"""


def daily_case_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKLOG_FIRST,
    last: date = BACKLOG_LAST,
) -> DataFrame:
    """Report the number of pending cases and the age of the oldest, per day and rule.

    A case is pending if its highest version as of the end of the day is OPEN or IN_REVIEW, so a
    reopened case re-enters the backlog. Age is measured from the case's earliest update.
    """
    return cases.daily_backlog(
        read_table(spark, data_dir, "case_versions"), first, last
    )


DAILY_CASE_BACKLOG_SQL = f"""
WITH calendar AS (
    SELECT unnest(
        generate_series(DATE '{BACKLOG_FIRST}', DATE '{BACKLOG_LAST}', INTERVAL 1 DAY))::DATE AS report_day),
states AS (
    SELECT *, min(updated_at::DATE) OVER (PARTITION BY report_day, case_id) AS opened_on
    FROM calendar JOIN case_versions ON updated_at::DATE <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, case_id ORDER BY version_no DESC) = 1)
SELECT report_day, fraud_type, count(*) FILTER (investigation_status = 'OPEN') AS open_cases,
    count(*) FILTER (investigation_status = 'IN_REVIEW') AS in_review_cases,
    max(report_day - opened_on) AS oldest_days
FROM states WHERE investigation_status IN ('OPEN', 'IN_REVIEW') GROUP BY ALL
"""


def rule_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending and decided case counts, confirmation rate and time to verdict per rule.

    A rule with a low ``confirmed_share`` wastes investigators' time. Time to verdict is measured
    from the alert to the current version of a confirmed or dismissed case.
    """
    return cases.rule_outcomes(read_table(spark, data_dir, "case_versions"))


RULE_CASE_OUTCOMES_SQL = f"""
WITH {sql.CURRENT_CASES},
timed AS (
    SELECT *, investigation_status IN ('CONFIRMED', 'DISMISSED') AS is_decided,
        if(is_decided, trunc(epoch(updated_at - alert_timestamp)) / 3600, NULL) AS took
    FROM cases)
SELECT fraud_type, count(*) AS case_count,
    count(*) FILTER (investigation_status IN ('OPEN', 'IN_REVIEW')) AS waiting_cases,
    count(*) FILTER (is_decided) AS decided_cases,
    avg((investigation_status = 'CONFIRMED')::INT) FILTER (is_decided) AS confirmed_share,
    avg(took) AS mean_hours_to_verdict, max(took) AS max_hours_to_verdict
FROM timed GROUP BY fraud_type
"""


def report_live_cases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LIVE_REPORT_DATE,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Open a case for each streaming alert, and report the ten latest and those from the last seven days.

    The streams are restarted once during the replay, and a case keeps its id as its count grows.
    ``report_name`` is ``latest`` or ``recent``; both reports use the same snapshot of the case table.
    """
    work_dir = scratch_folder(spark, "live_cases")
    table = LiveCases(work_dir / "cases")
    topic = FolderTopic(work_dir / "feed")
    for _ in replay(
        read_table(spark, data_dir, "clean_messages"), "received_at", topic.folder, 2
    ):
        run_streams(*table.streams(topic, AVAILABLE_NOW, limits))
    cases_df = table.read()
    reports = {
        "latest": cases.latest_alerted_cases(cases_df),
        "recent": cases.filter_alerted_since(cases_df, as_of),
    }
    return union_labelled(reports, "report_name")


# SQL equivalent of report_live_cases, excluding case ids.
LIVE_CASE_REPORTS_WITHOUT_IDS_SQL = f"""
WITH {sql.CLEAN},
cases (account_id, fraud_type, transaction_count, total_amount, alert_timestamp, investigation_status) AS (
    SELECT customer_id, 'HIGH_AMOUNT', 1, amount, txn_time, 'OPEN' FROM clean WHERE amount > 1e8
    UNION ALL
    SELECT customer_id, 'HIGH_TRANSACTION_COUNT', count(*), coalesce(fsum(amount) FILTER (isfinite(amount)), 0),
        max(txn_time), 'OPEN'
    FROM clean WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_id, txn_date HAVING count(*) > 100)
(SELECT 'latest' AS report_name, * FROM cases
    ORDER BY alert_timestamp DESC NULLS LAST, account_id, fraud_type, total_amount, transaction_count LIMIT 10)
UNION ALL
SELECT 'recent', * FROM cases WHERE alert_timestamp >= DATE '{LIVE_REPORT_DATE}' - 7
"""


def close_cases_from_verdicts(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Link historical cases to their transactions and resolve them from a stream of verdicts.

    The stream is restarted between ``batches``. Each transaction's latest verdict applies (ties resolve to fraud),
    so a revised verdict can change a status. Each case has counts of its linked, labelled and fraudulent ids.
    """
    work_dir = scratch_folder(spark, "verdicts")
    table = JudgedCases(work_dir / "cases")
    source_dir = work_dir / "feed"
    table.open(read_table(spark, data_dir, "bank_transactions"), limits)
    for _ in replay(
        read_table(spark, data_dir, "fraud_labels"), "labelled_at", source_dir, batches
    ):
        run_streams(table.stream(source_dir, AVAILABLE_NOW))
    return table.read()


CLOSE_CASES_FROM_VERDICTS_SQL = f"""
WITH {sql.CUSTOMER_DAYS}, {sql.VERDICTS},
links (fraud_type, account_id, txn_day, case_transaction, transaction_id) AS (
    SELECT 'HIGH_AMOUNT', customer_id, txn_day, transaction_id, transaction_id FROM usable WHERE amount > 1e8
    UNION
    SELECT unnest({sql.matching_condition_names(sql.DAILY_RULES)}), customer_id, txn_day, 'DAILY_AGG', transaction_id
    FROM usable JOIN days USING (customer_id, txn_day))
SELECT fraud_type, account_id, txn_day, case_transaction AS transaction_id, count(*) AS covered_ids,
    count(verdict) AS judged_ids, count(*) FILTER (verdict = 1) AS fraud_ids,
    CASE WHEN fraud_ids > 0 THEN 'CONFIRMED' WHEN judged_ids = covered_ids THEN 'DISMISSED'
        WHEN judged_ids = 0 THEN 'OPEN' ELSE 'IN_REVIEW' END AS investigation_status
FROM links LEFT JOIN verdicts USING (transaction_id) GROUP BY fraud_type, account_id, txn_day, case_transaction
"""
