"""Incrementally refresh a ledger's alerts as corrections are merged into it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.functions.fields import date_text
from ledgerwatch.jobs.backfill import LIVE_RULES
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.operators.frames import greatest_per_key, union_all
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.rules import CUSTOMER_DAY_KEY, detect_fraud
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.schemas import CORE_FIELDS, DOUBLE, TEXT, record
from ledgerwatch.settings import DEFAULT_LIMITS, Limits
from ledgerwatch.sources.stores import MergingTable
from ledgerwatch.vocabulary import HIGH_AMOUNT

ALERT_KEY = ("fraud_type", *CUSTOMER_DAY_KEY, "transaction_id")
ALERT_CHANGE = record(
    **dict.fromkeys(ALERT_KEY, TEXT),
    change_kind=TEXT,
    old_value=DOUBLE,
    new_value=DOUBLE
)


class LedgerAlerts:
    """Alerts from the amount and count rules on a `Ledger`. Each alert's value is its amount or count.

    Current alerts and the audit trail are derived from one changelog table, so they are always consistent.
    """

    def __init__(
        self, ledger: Ledger, folder: Folder, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        self._ledger = ledger
        self._limits = limits
        get_latest_per_key = partial(
            greatest_per_key, keys=ALERT_KEY, order=["batch_id"]
        )
        self._changes = MergingTable(folder, ALERT_CHANGE, get_latest_per_key)

    def raise_all(self) -> None:
        """Write the alerts for the ledger's initial load. This operation is idempotent."""
        initial_alerts = self._alerts_on(self._ledger.read()).withColumn(
            "old_value", F.lit(None).cast(DOUBLE)
        )
        self._changes.write(_classify_changes(initial_alerts), 0)

    def merge(self, exports_df: DataFrame) -> None:
        """Upsert corrections into the ledger and re-evaluate the rules for the affected customer-days.

        Alerts are updated before the ledger, so a merge that fails at any point is safe to retry.
        """
        corrections = self._ledger.accepted(exports_df)
        matches = self._ledger.matches(corrections, "customer_id", "txn_timestamp")
        affected_df = _with_txn_date(union_all([matches.replaced, corrections]))
        affected_days = LookupTable(
            affected_df.select(*CUSTOMER_DAY_KEY).distinct(), *CUSTOMER_DAY_KEY
        )
        existing_df = self._ledger.read(affected_days.table)
        unchanged_df = matches.ids.attach(
            affected_days.pick(_with_txn_date(existing_df)).select(*CORE_FIELDS),
            "anti",
            probed=sample_for_skew(existing_df),
        )
        new_alerts = self._alerts_on(
            union_all([checkpointed(unchanged_df), corrections])
        )
        old_alerts = affected_days.attach(self.current(), "semi").withColumnRenamed(
            "value", "old_value"
        )
        next_batch_id = max(self._changes.log.batch_ids(), default=0) + 1
        self._changes.write(
            _classify_changes(old_alerts.join(new_alerts, list(ALERT_KEY), "full")),
            next_batch_id,
        )
        self._ledger.apply(corrections, matches)

    def current(self) -> DataFrame:
        """Return the active alerts, each with its ``value``."""
        active_alerts = self._changes.read().where(F.col("new_value").isNotNull())
        return active_alerts.select(*ALERT_KEY, F.col("new_value").alias("value"))

    def trail(self) -> DataFrame:
        """Return the alerts raised, changed or withdrawn by each merge. ``batch_id`` numbers merges with changes."""
        return self._changes.log.read().where(F.col("batch_id") > 0)

    def _alerts_on(self, transactions: DataFrame) -> DataFrame:
        value = F.when(F.col("fraud_type") == HIGH_AMOUNT, F.col("amount")).otherwise(
            F.col("transaction_count")
        )
        return detect_fraud(transactions, LIVE_RULES, self._limits).select(
            *ALERT_KEY, value.alias("new_value")
        )


def _with_txn_date(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_date", date_text("txn_timestamp"))


def _classify_changes(df: DataFrame) -> DataFrame:
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = (
        F.when(old_value.isNull(), "raised")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return df.where(~old_value.eqNullSafe(new_value)).withColumn(
        "change_kind", change_kind
    )
