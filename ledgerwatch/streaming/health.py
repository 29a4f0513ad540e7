"""Per-batch metrics table for monitoring streaming queries."""

import time
from collections.abc import Iterator
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ledgerwatch.folders import Folder
from ledgerwatch.operators.frames import union_all
from ledgerwatch.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, record
from ledgerwatch.sources.parquet import empty_dataframe
from ledgerwatch.sources.stores import MergingTable
from ledgerwatch.streaming.runner import ARRIVAL_METRICS_NAME, Stream

BATCH_HEALTH = record(
    stream_name=TEXT,
    batch_id=LONG,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    input_rows=LONG,
    rows_per_second=DOUBLE,
    backlog_messages=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    dropped_late_rows=LONG,
    min_delay_seconds=DOUBLE,
    max_delay_seconds=DOUBLE,
    delay_in_run_seconds=DOUBLE,
)
# A log entry can cover several batches, so nest the metrics to separate their batch IDs from the entry's ID.
_HEALTH_LOG_ENTRY = record(batch=BATCH_HEALTH)


class HealthLog:
    """Logs one ``BATCH_HEALTH`` row per batch. Pass `record` as the ``watcher`` of `run_streams`.

    The delay columns measure latency from a message's arrival on its topic until its batch's output
    is written. For a rule, this is the end-to-end alert latency. ``delay_in_run_seconds`` is the maximum
    latency excluding time before this log was opened, which distinguishes slow processing from downtime.

    Each stream has its own table, so several applications can share the folder. Rows are written
    immediately so they are available after a crash, and are compacted later for readers.
    """

    PREFIX = "stream="

    def __init__(self, folder: Folder, fold_every: int = 100) -> None:
        self.folder = folder
        self._fold_every = fold_every
        self._opened_at = time.time()
        self._consumed: dict[str, int] = {}
        self._entry_numbers: dict[str, Iterator[int]] = {}

    def read(self) -> DataFrame:
        stream_names = [
            name.removeprefix(self.PREFIX)
            for name in self.folder.named_like(f"{self.PREFIX}*")
        ]
        entries = union_all(
            [
                empty_dataframe(self.folder.spark, _HEALTH_LOG_ENTRY),
                *[self._table(name).read() for name in stream_names],
            ]
        )
        return entries.select("batch.*")

    def record(
        self, stream: Stream, progress_updates: list[StreamingQueryProgress]
    ) -> None:
        """Write one metrics row per completed batch. Streams without a source topic are skipped."""
        if stream.topic is None:
            return
        name = stream.name
        table = self._table(stream.name)
        rows = []
        if name not in self._consumed:
            self._consumed[name] = (
                table.read().agg(F.zeroifnull(F.sum("batch.input_rows"))).first()[0]
            )
            self._entry_numbers[name] = count(
                max(table.log.batch_ids(), default=-1) + 1
            )
        for progress in progress_updates:
            self._consumed[name] += progress.numInputRows
            backlog = stream.topic.backlog(progress.sources[0], self._consumed[name])
            rows.append(
                {
                    "stream_name": name,
                    "backlog_messages": backlog,
                    **_batch_metrics(progress, self._opened_at),
                }
            )
        entry = self.folder.spark.createDataFrame(
            pa.table({"batch": rows}, schema=to_arrow_schema(_HEALTH_LOG_ENTRY)),
            _HEALTH_LOG_ENTRY,
        )
        table.write(entry.coalesce(1), next(self._entry_numbers[name]))

    def _table(self, stream_name: str) -> MergingTable:
        folder = self.folder / f"{self.PREFIX}{stream_name}"
        return MergingTable(
            folder,
            _HEALTH_LOG_ENTRY,
            lambda df: df,
            self._fold_every,
            lambda df: df.hint("rebalance"),
        )


def _batch_metrics(
    progress: StreamingQueryProgress, opened_at: float
) -> dict[str, object]:
    started_at = datetime.fromisoformat(progress.timestamp)
    finished_at = started_at.timestamp() + progress.batchDuration / 1000
    earliest_arrival, latest_arrival = progress.observedMetrics.get(
        ARRIVAL_METRICS_NAME, (None, None)
    )
    return {
        "batch_id": progress.batchId,
        "started_at": started_at.replace(tzinfo=None),
        "duration_ms": progress.batchDuration,
        "input_rows": progress.numInputRows,
        "rows_per_second": progress.processedRowsPerSecond,
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "state_bytes": sum(state.memoryUsedBytes for state in progress.stateOperators),
        "dropped_late_rows": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        "min_delay_seconds": (
            None if latest_arrival is None else finished_at - latest_arrival
        ),
        "max_delay_seconds": (
            None if earliest_arrival is None else finished_at - earliest_arrival
        ),
        "delay_in_run_seconds": (
            None
            if earliest_arrival is None
            else finished_at - max(earliest_arrival, opened_at)
        ),
    }
