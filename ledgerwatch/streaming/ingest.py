"""Transaction ingestion streams: load, archive, split, quarantine and deduplicate."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ledgerwatch.folders import Folder
from ledgerwatch.functions.fields import safe_partition_value
from ledgerwatch.functions.times import DAY, format_duration, seconds_between
from ledgerwatch.operators.exports import export_messages
from ledgerwatch.operators.frames import cached
from ledgerwatch.operators.transactions import (
    decode_raw,
    decode_routed,
    encode,
    normalize,
    split,
)
from ledgerwatch.schemas import CORE_FIELDS, TRANSACTION
from ledgerwatch.settings import LIVE_TRIGGERS, TriggerConfig
from ledgerwatch.sources.archive import Archive
from ledgerwatch.sources.exports import ExportSource
from ledgerwatch.sources.stores import running_stream_id
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.runner import Stream, subscribe


def load_stream(
    exports: ExportSource,
    raw: Topic,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.load,
) -> Stream:
    """Publish each export record as a JSON message. Each export is loaded only once."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw.publish(
            export_messages(exports.numbered(batch_df)),
            _idempotency_key(batch_df, batch_id),
        )

    return Stream(
        "load",
        exports.read_stream().writeStream.foreachBatch(publish_batch),
        checkpoint,
        pace,
    )


def archive_stream(
    raw: Topic,
    archive: Archive,
    table: str,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.archive,
) -> Stream:
    """Archive every raw message, valid or not, and register new partitions of ``table`` in the catalog."""
    registrar = _PartitionRegistrar(archive, table)
    transactions = registrar.observed(
        normalize(decode_raw(subscribe(raw, pace, skip_lost=True)))
    )
    return Stream(
        "archive",
        archive.stream_writer(transactions),
        checkpoint,
        pace,
        raw,
        registrar.update,
    )


def split_stream(
    raw: Topic,
    clean: Topic,
    invalid: Topic,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.split,
) -> Stream:
    """Route each raw message to either the clean or the invalid topic.

    A single query writes to both, so the source is read and parsed once, a failure in either sink
    fails the job, and both resume from the same checkpoint.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for topic, transactions in zip((clean, invalid), split(batch_df)):
                topic.publish(
                    encode(transactions), _idempotency_key(batch_df, batch_id)
                )

    transactions = normalize(decode_raw(subscribe(raw, pace, skip_lost=True)))
    writer = transactions.select(*TRANSACTION.names).writeStream.foreachBatch(
        route_batch
    )
    return Stream("split", writer, checkpoint, pace, raw)


def quarantine_stream(
    invalid: Topic,
    quarantine: Archive,
    table: str,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.quarantine,
) -> Stream:
    """Store invalid messages for investigation and register new partitions of ``table`` in the catalog."""
    registrar = _PartitionRegistrar(quarantine, table)
    writer = quarantine.stream_writer(
        registrar.observed(decode_routed(subscribe(invalid, pace)))
    )
    return Stream("quarantine", writer, checkpoint, pace, invalid, registrar.update)


def dedupe_stream(
    clean: Topic,
    unique: Topic,
    checkpoint: Folder,
    pace: TriggerConfig = LIVE_TRIGGERS.split,
    lateness_days: float | None = None,
) -> Stream:
    """Publish deduplicated transactions to ``unique``, dropping those without an ID.

    Deduplication state is retained indefinitely or, if ``lateness_days`` is set, for at least that long
    after the last copy was read. Retention uses processing time, so no transaction is dropped as late.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The batch must be evaluated to commit the stream's state, even if it was already published.
            if batch_df.count():
                unique.publish(
                    encode(normalize(batch_df)), _idempotency_key(batch_df, batch_id)
                )

    transactions = decode_routed(subscribe(clean, pace)).dropna(subset="transaction_id")
    writer = _deduplicate_stream(transactions, lateness_days).writeStream.outputMode(
        "update"
    )
    return Stream("dedupe", writer.foreachBatch(publish_batch), checkpoint, pace, clean)


class _PartitionRegistrar:
    """Keeps a catalog table in sync with the partitions that a stream writes to an archive.

    Partitions are added incrementally per batch. A table repair lists the whole archive, so it runs
    only once per run, and again if a batch's progress update was missed.
    """

    def __init__(self, archive: Archive, table: str) -> None:
        self._archive = archive
        self._table = table
        self._is_registered = False
        self._last_batch = -1

    def observed(self, transactions: DataFrame) -> DataFrame:
        """Attach an observed metric that lists the partitions written by each batch."""
        partition = F.array(
            *[safe_partition_value(F.col(name)) for name in self._archive.partition_by]
        )
        return transactions.observe("partitions", F.to_json(F.collect_set(partition)))

    def update(self, progress_updates: list[StreamingQueryProgress]) -> None:
        new_updates = [
            progress
            for progress in progress_updates
            if progress.batchId > self._last_batch
        ]
        if not self._is_registered or (
            new_updates and new_updates[0].batchId > self._last_batch + 1
        ):
            self._archive.register(self._table)
        else:
            metrics = [
                progress.observedMetrics["partitions"][0]
                for progress in new_updates
                if progress.numInputRows
            ]
            written_partitions = {
                tuple(partition)
                for metric in metrics
                for partition in json.loads(metric)
            }
            self._archive.add_partitions(self._table, list(written_partitions))
        self._is_registered = True
        self._last_batch = new_updates[-1].batchId if new_updates else self._last_batch


def _deduplicate_stream(
    transactions: DataFrame, lateness_days: float | None
) -> DataFrame:
    """Emit each transaction only in the batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a transaction to one task. Partial aggregation
    combines the duplicates before the shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal amounts map to the same state key.
    timestamped_df = transactions.withColumns(
        {"amount": F.col("amount") + 0.0, "seen_at": F.current_timestamp()}
    )
    keys = list(CORE_FIELDS)
    is_new = F.min("seen_at") == F.max("seen_at")
    if lateness_days:
        # Each row falls in two sliding windows; only the older one covers the full retention period.
        retention_seconds = math.ceil(lateness_days * DAY)
        timestamped_df = timestamped_df.withWatermark(
            "seen_at", format_duration(retention_seconds)
        )
        keys.append(
            F.window(
                "seen_at",
                format_duration(2 * retention_seconds),
                format_duration(retention_seconds),
            )
        )
        is_new &= (
            seconds_between(F.col("window.start"), F.max("seen_at"))
            >= retention_seconds
        )
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new")).where("is_new")


def _idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch key that is stable across retries and unique across streams."""
    return f"{batch_id:08d}-{running_stream_id(batch_df.sparkSession)}"
