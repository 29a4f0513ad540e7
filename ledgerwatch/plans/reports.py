"""Standard reports built from the alert log."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import scratch_folder
from ledgerwatch.jobs.reporting import publish_reports
from ledgerwatch.operators import reports
from ledgerwatch.plans import sql
from ledgerwatch.sources.tables import read_table


def alert_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts each rule raised, and its percentage of all alerts.

    Every row in the log is counted, including duplicates. Percentages are rounded half to even to two
    decimal places, and rows are sorted by alert count descending.
    """
    return reports.type_share(read_table(spark, data_dir, "alert_log"))


ALERT_TYPE_SHARE_SQL = sql.type_share("alert_log")


def top_alerted_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the ten customers with the most alerts, and the rules that they broke.

    Among customers with equally many alerts, the lower id comes first.
    """
    return reports.top_customers(read_table(spark, data_dir, "alert_log"), k)


TOP_ALERTED_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS alert_count, list_sort(list(DISTINCT fraud_type)) AS fraud_types
FROM alert_log GROUP BY ALL ORDER BY alert_count DESC, customer_id LIMIT 10
"""


def high_amount_histogram(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Count high-amount alerts in buckets of one million, and return the ``k`` highest buckets.

    Amounts are bucketed to the nearest million, rounding half to even.
    """
    return reports.amount_histogram(read_table(spark, data_dir, "alert_log"), k)


HIGH_AMOUNT_HISTOGRAM_SQL = """
SELECT if(isfinite(amount), round_even(amount / 1e6, 0), amount) AS amount_million,
    count(*) AS alert_count
FROM alert_log WHERE fraud_type = 'HIGH_AMOUNT' GROUP BY ALL ORDER BY amount_million DESC LIMIT 15
"""


def alert_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alert count and mean amount by transaction type and rule.

    Daily aggregate alerts have the type MULTIPLE_TXNS. Rows are sorted by alert count descending.
    """
    return reports.type_breakdown(read_table(spark, data_dir, "alert_log"))


ALERT_TYPE_BREAKDOWN_SQL = """
SELECT transaction_type, fraud_type, count(*) AS alert_count, avg(amount) AS avg_amount
FROM alert_log GROUP BY ALL ORDER BY alert_count DESC, transaction_type, fraud_type
"""


def multi_rule_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top ``k`` customers among those who triggered both the amount and count rules.

    Customers are ranked by total alert count, with a separate count for each of the two rules.
    """
    return reports.multi_rule_customers(read_table(spark, data_dir, "alert_log"), k)


MULTI_RULE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) FILTER (fraud_type = 'HIGH_AMOUNT') AS high_amount_count,
    count(*) FILTER (fraud_type = 'HIGH_TRANSACTION_COUNT') AS high_count_count,
    count(*) AS total_alerts
FROM alert_log GROUP BY ALL HAVING high_amount_count > 0 AND high_count_count > 0
ORDER BY total_alerts DESC, customer_id LIMIT 10
"""


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts in one row, with an approximate distinct count of customers.

    The estimate is usually within 2%, and the other metrics are exact. The mean amount includes
    daily aggregate alerts, whose amount is zero.
    """
    return reports.summary(read_table(spark, data_dir, "alert_log"))


def alert_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts in one row, with an exact distinct count of customers.

    This is suitable for official filings, at the cost of shuffling every customer id.
    """
    return reports.summary(read_table(spark, data_dir, "alert_log"), exact=True)


ALERT_SUMMARY_EXACT_SQL = """
SELECT count(DISTINCT customer_id) AS unique_customers, count(*) AS total_alerts,
    avg(amount) AS avg_amount, max(amount) AS max_amount
FROM alert_log
"""


def daily_alert_trend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report alert counts by day and rule for the most recent days.

    The latest ``k`` rows are returned. Alerts without a timestamp are excluded, and those whose
    timestamp does not start with a valid date sort last.
    """
    return reports.daily_trend(read_table(spark, data_dir, "alert_log"), k)


DAILY_ALERT_TREND_SQL = f"""
SELECT {sql.ALERT_DATE} AS alert_date, fraud_type, count(*) AS daily_count
FROM alert_log WHERE fraud_timestamp <> '' GROUP BY ALL
ORDER BY alert_date DESC NULLS LAST, daily_count DESC, fraud_type LIMIT 10
"""


def publish_alert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven standard reports in one run, and return the row count of each.

    The reports are built from the same snapshot of the alert table and published atomically as a new
    version, so readers never see a mix of two runs.
    """
    return publish_reports(
        read_table(spark, data_dir, "alert_log"), scratch_folder(spark, "reports")
    )


PUBLISH_ALERT_REPORTS_SQL = f"""
SELECT 'alert_type_share' AS report_name, count(*) AS row_count FROM ({ALERT_TYPE_SHARE_SQL})
UNION ALL SELECT 'top_alerted_customers', count(*) FROM ({TOP_ALERTED_CUSTOMERS_SQL})
UNION ALL SELECT 'high_amount_histogram', count(*) FROM ({HIGH_AMOUNT_HISTOGRAM_SQL})
UNION ALL SELECT 'alert_type_breakdown', count(*) FROM ({ALERT_TYPE_BREAKDOWN_SQL})
UNION ALL SELECT 'multi_rule_customers', count(*) FROM ({MULTI_RULE_CUSTOMERS_SQL})
UNION ALL SELECT 'alert_summary', count(*) FROM ({ALERT_SUMMARY_EXACT_SQL})
UNION ALL SELECT 'daily_alert_trend', count(*) FROM ({DAILY_ALERT_TREND_SQL})
"""
