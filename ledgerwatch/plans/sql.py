"""Shared SQL expressions and CTEs for the DuckDB versions of the queries."""

from ledgerwatch.schemas import CORE_FIELDS
from ledgerwatch.sources.tables import TOPIC_TABLES

CORE_COLUMNS = ", ".join(CORE_FIELDS)
IS_CLEAN = "(" + " AND ".join(f"{name} IS NOT NULL" for name in CORE_FIELDS) + ")"
ALERT_CURRENCY = "coalesce(nullif(currency, ''), 'IRR') AS currency"
FILED_DATE, FILED_HOUR = (
    f"if({name} IN ('', '._COPYING_') OR contains({name}, chr(0)), NULL, {name})"
    for name in ("txn_date", "txn_hour")
)
ARCHIVE_COLUMNS = f"{CORE_COLUMNS}, {FILED_DATE} AS txn_date, {FILED_HOUR} AS txn_hour"


def is_blank(column: str) -> str:
    """Build a predicate that checks whether ``column`` is null, empty or only spaces."""
    return f"(coalesce(trim({column}, ' '), '') = '')"


def matching_condition_names(conditions: dict[str, str]) -> str:
    """Build an expression that lists the names of the conditions that evaluate to true."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"list_filter([{name_exprs}], lambda name: name IS NOT NULL)"


BLANK_CONDITIONS = {
    name: is_blank("amount_text" if name == "amount" else name) for name in CORE_FIELDS
}
HAS_BLANK = "(" + " OR ".join(BLANK_CONDITIONS.values()) + ")"
BAD_AMOUNT = (
    f"(NOT {is_blank('amount_text')} AND NOT coalesce(isfinite(amount), false))"
)
BAD_TIME = f"(NOT {is_blank('txn_timestamp')} AND txn_time IS NULL)"
QUALITY_RULES = {
    "MISSING_FIELD": HAS_BLANK,
    "INVALID_TYPE": f"{BAD_AMOUNT} OR {BAD_TIME}",
    "NEGATIVE_AMOUNT": "amount < 0",
}
DAILY_RULES = {
    "HIGH_TRANSACTION_COUNT": "transaction_count > 100",
    "SUSPICIOUS_AMOUNT": "total_amount > 1e8",
}

ALERT_DATE = r"""CASE WHEN regexp_matches(fraud_timestamp, '^\d{4}-\d\d-\d\d')
    AND fraud_timestamp NOT LIKE '0000%' THEN try_cast(left(fraud_timestamp, 10) AS DATE) END"""

_NUMBER_PATTERN = r"(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_CSV_CELL_PATTERN = '("(?:[^"]|"")*"|[^,]*),'


def with_typed_columns(relation: str) -> str:
    """Build a subquery that parses the amount and timestamp and adds day, date and hour columns."""
    return f"""(
    SELECT *, txn_time::DATE AS txn_day FROM (
        SELECT * EXCLUDE (amount), amount AS amount_text,
            CASE WHEN regexp_full_match(amount, '{_NUMBER_PATTERN}')
                THEN try_cast(trim(amount) AS DOUBLE) END AS amount,
            CASE WHEN regexp_full_match(txn_timestamp, '{_TIMESTAMP_PATTERN}') AND txn_timestamp NOT LIKE '0000%'
                THEN try_cast(txn_timestamp AS TIMESTAMP) END AS txn_time,
            substr(txn_timestamp, 1, 10) AS txn_date, substr(txn_timestamp, 12, 2) AS txn_hour
        FROM {relation}))"""


def with_json_body(topic: str) -> str:
    """Build a subquery that adds the decoded payload as ``body``, or null if it is not a JSON object."""
    return f"""(
    SELECT *, CASE WHEN json_valid(decode(payload)) AND regexp_matches(decode(payload), '^\\s*[{{]')
        THEN decode(payload) END AS body
    FROM {topic})"""


def decode_topic(topic: str, timestamp_key: str = "txn_timestamp") -> str:
    """Build a subquery that extracts each message's transaction and applies `with_typed_columns`."""
    keys = [*CORE_FIELDS[:-1], timestamp_key]
    fields = ", ".join(
        f"body ->> '{key}' AS {name}" for key, name in zip(keys, CORE_FIELDS)
    )
    return with_typed_columns(
        f"(SELECT partition_no, msg_offset, received_at, {fields} FROM {with_json_body(topic)})"
    )


def select_pattern_anomalies(relation: str, order: str) -> str:
    """Build a subquery that selects pattern anomalies, sorting each customer's window by ``order``."""
    return f"""(
    SELECT *, 'PATTERN_ANOMALY' AS fraud_type,
        avg(amount) OVER previous AS history_mean, stddev_samp(amount) OVER previous AS history_sd
    FROM {relation}
    WINDOW previous AS (
        PARTITION BY customer_id ORDER BY {order} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER previous >= 10 AND min(amount) OVER previous < max(amount) OVER previous
        AND abs(amount - history_mean) > 3 * history_sd)"""


def type_share(alerts: str) -> str:
    """Build a query for each rule's percentage of ``alerts``, rounded half-even with integer arithmetic."""
    return f"""
    SELECT fraud_type, alert_count,
        (whole + (2 * rest > total OR (2 * rest = total AND whole % 2 = 1))::INT) / 100 AS percentage
    FROM (
        SELECT *, alert_count * 10000 // total AS whole, alert_count * 10000 % total AS rest
        FROM (
            SELECT fraud_type, count(*) AS alert_count, sum(count(*)) OVER () AS total
            FROM {alerts} GROUP BY fraud_type))
    ORDER BY alert_count DESC, fraud_type"""


def chain_ctes(template: str, iterations: int) -> str:
    """Repeat a CTE template, setting ``{this}`` to the iteration index and ``{next}`` to index + 1."""
    return ",".join(template.format(this=i, next=i + 1) for i in range(iterations))


HISTORY = f"history AS {with_typed_columns('bank_transactions')}"

USABLE = f"""{HISTORY},
usable AS (SELECT * FROM history WHERE {IS_CLEAN} AND isfinite(amount) AND txn_time IS NOT NULL)"""

CUSTOMER_DAYS = f"""{USABLE},
days AS (
    SELECT customer_id, txn_day, count(*) AS transaction_count, fsum(amount) AS total_amount,
        max(amount) AS max_amount, min(txn_time) AS first_time, max(txn_time) AS last_time
    FROM usable GROUP BY ALL)"""

RAW = f"raw AS {decode_topic('raw_messages', 'timestamp')}"
CLEAN = f"clean AS {decode_topic('clean_messages')}"
INVALID = f"invalid AS {decode_topic('invalid_messages')}"

LIVE = f"""{CLEAN},
live AS (
    SELECT * FROM clean WHERE customer_id IS NOT NULL AND isfinite(amount) AND txn_time IS NOT NULL)"""

MESSAGES = "messages AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS topic_name, * FROM {name}" for name in TOPIC_TABLES
    )
)

EXPORTED = f"""lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN}', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM csv_lines),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(cells, line_no) AS headings
    FROM lines GROUP BY ALL),
export_records AS (
    SELECT file_name, line_no,
        cells[list_position(headings, 'transaction_id')] AS transaction_id,
        cells[list_position(headings, 'customer_id')] AS customer_id,
        cells[list_position(headings, 'transaction_type')] AS transaction_type,
        cells[list_position(headings, 'amount')] AS amount,
        cells[list_position(headings, 'currency')] AS currency,
        cells[list_position(headings, 'timestamp')] AS txn_timestamp
    FROM lines JOIN headers USING (file_name) WHERE line_no > header_no AND line_text <> ''),
exported AS {with_typed_columns("export_records")}"""

CURRENT_CASES = """cases AS (
    SELECT * FROM case_versions
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY version_no DESC) = 1)"""

VERDICTS = """verdicts AS (
    SELECT transaction_id, first(is_fraud ORDER BY labelled_at DESC, is_fraud DESC) AS verdict
    FROM fraud_labels WHERE is_fraud IN (0, 1) GROUP BY ALL)"""
