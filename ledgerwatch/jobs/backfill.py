"""Batch job that applies the fraud rules to historical transactions."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ledgerwatch import vocabulary as words
from ledgerwatch.folders import Folder
from ledgerwatch.operators.rules import detect_fraud
from ledgerwatch.operators.transactions import split
from ledgerwatch.schemas import ALERT_DETAIL, TRANSACTION
from ledgerwatch.session import run_concurrently
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.archive import DATE_PARTITION_COLUMNS
from ledgerwatch.sources.stores import SnapshotTable

LIVE_RULES = (words.HIGH_AMOUNT, words.HIGH_TRANSACTION_COUNT)


def alert_table(folder: Folder) -> SnapshotTable:
    """Return the table of alerts from the latest backfill into ``folder``."""
    return SnapshotTable(folder / "alerts", ALERT_DETAIL)


def quarantine_table(folder: Folder) -> SnapshotTable:
    """Return the date-partitioned table of invalid transactions from the latest backfill into ``folder``."""
    return SnapshotTable(folder / "quarantine", TRANSACTION, DATE_PARTITION_COLUMNS)


def store_alerts(
    history: DataFrame,
    target: Folder,
    rules: Collection[str] = words.ALL_RULES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Apply ``rules`` to ``history``, overwrite the alert table under ``target`` and return its contents."""
    table = alert_table(target)
    table.replace(detect_fraud(history, rules, limits))
    return table.read()


def backfill(
    history: DataFrame,
    target: Folder,
    rules: Collection[str] = LIVE_RULES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite the quarantine and alert tables under ``target`` and return the alerts."""
    _, invalid_df = split(history)
    alerts_df, _ = run_concurrently(
        history.sparkSession,
        lambda: store_alerts(history, target, rules, limits),
        lambda: quarantine_table(target).replace(invalid_df),
    )
    return alerts_df
