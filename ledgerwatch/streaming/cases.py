"""Streaming case management: open cases from live alerts and resolve them from fraud verdicts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import vocabulary as words
from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.functions.fields import parse_time
from ledgerwatch.operators import rules
from ledgerwatch.operators.cases import STATUS, as_cases, daily_evidence
from ledgerwatch.operators.frames import greatest_per_key, union_all
from ledgerwatch.operators.lookup import LookupTable, semi_join_on_keys
from ledgerwatch.operators.transactions import (
    decode_routed,
    filter_usable,
    with_txn_time,
)
from ledgerwatch.schemas import DATE, LABEL, LONG, TEXT, TIMESTAMP, record
from ledgerwatch.settings import DEFAULT_LIMITS, LIVE_TRIGGERS, Limits, TriggerConfig
from ledgerwatch.sources.parquet import stream_parquet
from ledgerwatch.sources.stores import MergingTable, SnapshotTable
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe
from ledgerwatch.streaming.tables import TOTALS, LiveTable

LIVE_CASE = record(
    record(case_id=TEXT, account_id=TEXT, fraud_type=TEXT),
    TOTALS,
    alert_timestamp=TIMESTAMP,
    investigation_status=TEXT,
)
CASE_KEY = record(fraud_type=TEXT, account_id=TEXT, txn_day=DATE, transaction_id=TEXT)

_VERDICT_COUNTS = ("judged_ids", "fraud_ids")
_latest_verdicts = partial(
    greatest_per_key, keys=["transaction_id"], order=["labelled_at", "is_fraud"]
)


class LiveCases:
    """Maintains one open case per alert from the streaming amount and count rules.

    Case IDs are derived from the message's partition and offset, or from the customer and date, so
    they are stable across count updates, micro-batch boundaries and restarts.
    """

    def __init__(self, folder: Folder) -> None:
        latest_per_case = partial(
            greatest_per_key, keys=["case_id"], order=["batch_id"]
        )
        self._on_amounts = LiveTable(folder / "amounts", LIVE_CASE, lambda df: df)
        self._on_counts = LiveTable(folder / "counts", LIVE_CASE, latest_per_case)

    def streams(
        self,
        clean: Topic,
        pace: TriggerConfig = LIVE_TRIGGERS.monitors,
        limits: Limits = DEFAULT_LIMITS,
    ) -> list[Stream]:
        """Build one stream per rule that reads the ``clean`` topic and upserts the resulting cases."""
        transactions = decode_routed(subscribe(clean, pace))
        amount_cases = _to_cases_with_ids(
            rules.high_amount(transactions, limits), "partition_no", "msg_offset"
        )
        count_alerts = rules.high_count_alerts(
            with_txn_time(transactions), limits, clock=F.max("txn_time")
        )
        count_cases = _to_cases_with_ids(count_alerts, *rules.CUSTOMER_DAY_KEY)

        def build_upsert_stream(
            name: str, cases: DataFrame, table: LiveTable
        ) -> Stream:
            writer = cases.writeStream.outputMode("update").foreachBatch(table.write)
            return Stream(name, writer, table.checkpoint, pace, clean)

        return [
            build_upsert_stream("amount_cases", amount_cases, self._on_amounts),
            build_upsert_stream("count_cases", count_cases, self._on_counts),
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the stored cases, unaffected by later batches."""
        return self._on_amounts.read().unionByName(self._on_counts.read())


class JudgedCases:
    """Historical cases whose status is derived from the verdicts on their linked transaction IDs.

    A case is CONFIRMED if any linked transaction is fraudulent, DISMISSED if all are legitimate, OPEN if
    none has a verdict, and IN_REVIEW otherwise. Each batch of verdicts stores only per-case deltas.
    """

    def __init__(self, folder: Folder) -> None:
        self.links = SnapshotTable(folder / "links", record(CASE_KEY, covered_id=TEXT))
        self._opened = SnapshotTable(
            folder / "opened", record(CASE_KEY, covered_ids=LONG)
        )
        self._verdicts = MergingTable(folder / "verdicts", LABEL, _latest_verdicts)
        counts_schema = record(CASE_KEY, **dict.fromkeys(_VERDICT_COUNTS, LONG))
        self._judged = LiveTable(
            folder / "judged",
            counts_schema,
            partial(_sum_per_case, counts=_VERDICT_COUNTS),
        )

    def open(self, history: DataFrame, limits: Limits = DEFAULT_LIMITS) -> None:
        """Create and store cases for the amount and daily rules. Must run before any verdicts are ingested."""
        if self._judged.checkpoint.exists():
            raise ValueError(
                "these cases have verdicts already; open new ones in another folder"
            )
        daily_matches = daily_evidence(history, limits).withColumn(
            "fraud_type", F.explode("fraud_types")
        )
        amount_matches = rules.high_amount(filter_usable(history), limits)
        self.links.replace(
            _case_transaction_links(
                daily_matches, F.lit(words.DAILY_TRANSACTION_ID)
            ).union(_case_transaction_links(amount_matches, F.col("transaction_id")))
        )
        self._opened.replace(
            self.links.read()
            .groupBy(*CASE_KEY.names)
            .agg(F.count("*").alias("covered_ids"))
        )

    def stream(
        self, labels_dir: Folder, pace: TriggerConfig = LIVE_TRIGGERS.monitors
    ) -> Stream:
        """Build a stream that ingests Parquet verdict files from ``labels_dir``. They may arrive out of order."""

        def apply_verdicts(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = checkpointed(
                _latest_verdicts(batch_df.where(F.col("is_fraud").isin(0, 1)))
            )
            existing_df = _latest_verdicts(
                semi_join_on_keys(
                    self._verdicts.changes(before=batch_id),
                    incoming_df,
                    "transaction_id",
                )
            )
            case_deltas = LookupTable(
                _verdict_count_deltas(existing_df, incoming_df), "covered_id"
            ).attach(self.links.read())
            self._judged.write(_sum_per_case(case_deltas, _VERDICT_COUNTS), batch_id)
            self._verdicts.write(incoming_df, batch_id)

        writer = stream_parquet(labels_dir, LABEL).writeStream.foreachBatch(
            apply_verdicts
        )
        return Stream("verdicts", writer, self._judged.checkpoint, pace)

    def read(self) -> DataFrame:
        cases = _sum_per_case(
            union_all([self._opened.read(), self._judged.read()]),
            ("covered_ids", *_VERDICT_COUNTS),
        )
        status = (
            F.when(F.col("fraud_ids") > 0, words.CONFIRMED)
            .when(F.col("judged_ids") == F.col("covered_ids"), words.DISMISSED)
            .when(F.col("judged_ids") == 0, words.OPEN)
            .otherwise(words.IN_REVIEW)
        )
        return cases.withColumn(STATUS, status)


def _to_cases_with_ids(alerts: DataFrame, *key_cols: str) -> DataFrame:
    case_id = F.sha2(F.to_json(F.struct("fraud_type", *key_cols)), 256).alias("case_id")
    normalized_cols = {
        "fraud_timestamp": parse_time("fraud_timestamp"),
        "total_amount": F.zeroifnull("total_amount"),
    }
    return as_cases(alerts.withColumns(normalized_cols), case_id)


def _case_transaction_links(
    transactions: DataFrame, case_transaction_id: Column
) -> DataFrame:
    return transactions.select(
        "fraud_type",
        F.col("customer_id").alias("account_id"),
        "txn_day",
        case_transaction_id.alias("transaction_id"),
        F.col("transaction_id").alias("covered_id"),
    ).distinct()


def _verdict_count_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the count deltas that each transaction's new verdict contributes to its linked cases."""
    old_verdict = F.max(F.when(F.col("batch_id").isNotNull(), F.col("is_fraud")))
    new_verdict = F.max(F.struct("labelled_at", "is_fraud"))["is_fraud"]
    deltas = (
        union_all([existing_df, incoming_df])
        .groupBy(F.col("transaction_id").alias("covered_id"))
        .agg(
            old_verdict.isNull().cast("int").alias("judged_ids"),
            (new_verdict - F.zeroifnull(old_verdict)).alias("fraud_ids"),
        )
    )
    return deltas.where("judged_ids != 0 OR fraud_ids != 0")


def _sum_per_case(rows: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*CASE_KEY.names).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts]
    )
