"""Define streaming queries and run them together as a single job."""

import logging
import zlib
from collections import deque
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ledgerwatch.folders import Folder
from ledgerwatch.functions.times import (
    EPOCH,
    format_duration,
    timestamp_ntz_literal,
    seconds_between,
)
from ledgerwatch.session import is_local_mode, preferring
from ledgerwatch.settings import TriggerConfig
from ledgerwatch.sources.parquet import PARTITIONED_WRITE_SETTINGS
from ledgerwatch.sources.topics import Topic

log = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Keyed state grows with the number of customers, so it is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

ARRIVAL_METRICS_NAME = "arrivals"

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Stream:
    """A streaming query definition, ready to start or to resume from its ``checkpoint``.

    ``topic`` is the source topic. ``on_commit`` receives progress updates as batches are committed,
    and is called one last time when the query terminates.
    """

    name: str
    writer: DataStreamWriter
    checkpoint: Folder
    pace: TriggerConfig
    topic: Topic | None = None
    on_commit: Callable[[list[StreamingQueryProgress]], None] | None = None

    def start(self) -> StreamingQuery:
        """Start the query in the background. Use `run_streams` to also monitor and stop it."""
        if self.pace.is_live:
            writer = self.writer.trigger(
                processingTime=format_duration(self.pace.interval_seconds)
            )
        else:
            writer = self.writer.trigger(availableNow=True)
        writer = writer.option("checkpointLocation", self.checkpoint.path)
        writer = writer.queryName(
            f"{self.name}-{zlib.crc32(self.checkpoint.path.encode()):08x}"
        )
        with preferring(self.checkpoint.spark, self._settings()):
            return writer.start()

    def _settings(self) -> dict[str, str]:
        spark = self.checkpoint.spark
        settings = STATE_SETTINGS | PARTITIONED_WRITE_SETTINGS
        if self.checkpoint.is_local():
            settings |= LOCAL_DISK_SETTINGS
        if is_local_mode(spark):
            # Each shuffle partition has its own state store, which every batch must open and commit.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return settings


ProgressCallback = Callable[[Stream, list[StreamingQueryProgress]], None]


def subscribe(topic: Topic, pace: TriggerConfig, skip_lost: bool = False) -> DataFrame:
    """Read the topic as a stream, reporting each batch's min and max arrival times as observed metrics."""
    earliest_arrival, latest_arrival = (
        seconds_between(timestamp_ntz_literal(EPOCH), agg_func("received_at")).cast(
            "double"
        )
        for agg_func in (F.min, F.max)
    )
    messages = topic.read_stream(pace.max_messages, skip_lost)
    return messages.observe(
        ARRIVAL_METRICS_NAME,
        earliest_arrival.alias("oldest"),
        latest_arrival.alias("newest"),
    )


def run_streams(*streams: Stream, watcher: ProgressCallback | None = None) -> None:
    """Run the streams until all have drained, a live stream terminates, or any stream fails.

    The remaining streams are then stopped and any failure is raised. ``watcher`` receives a progress
    update for every completed batch.
    """
    with ExitStack() as stack:
        running, listener = [], _ProgressBuffer()
        if watcher and streams:
            manager = streams[0].checkpoint.spark.streams
            manager.addListener(listener)
            stack.callback(manager.removeListener, listener)
        for stream in streams:
            query = stream.start()
            running.append(_RunningStream(stream, query, watcher, listener.of(query)))
            stack.callback(running[-1].query.stop)
            log.info("%s: started from %s", stream.name, stream.checkpoint.path)
        while running:
            running[0].query.awaitTermination(_POLL_SECONDS)
            terminated = [job for job in running if not job.check()]
            if any(job.stream.pace.is_live for job in terminated):
                return
            running = [job for job in running if job not in terminated]


class _ProgressBuffer(StreamingQueryListener):
    """Buffers progress updates for registered queries until consumed. Spark retains only the last 100."""

    def __init__(self) -> None:
        self._waiting: dict[str, deque] = {}

    def of(self, query: StreamingQuery) -> deque:
        progress_queue = self._waiting[str(query.runId)] = deque()
        progress_queue.extend(query.recentProgress)
        return progress_queue

    def onQueryProgress(self, event) -> None:
        self._waiting.get(str(event.progress.runId), []).append(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


class _RunningStream:
    def __init__(
        self,
        stream: Stream,
        query: StreamingQuery,
        watcher: ProgressCallback | None,
        progress_queue: deque,
    ) -> None:
        self._heard = progress_queue
        self.stream = stream
        self.query = query
        self._watcher = watcher
        self._reported_batch = -1
        self._reported_at: str | None = None

    def check(self) -> bool:
        """Report new batches, raise the query's exception if it failed, and return whether it is active."""
        is_active = self.query.isActive
        if self.stream.on_commit or self._watcher or log.isEnabledFor(logging.INFO):
            self._report(is_last=not is_active)
        if error := self.query.exception():
            raise error
        return is_active

    def _report(self, is_last: bool) -> None:
        progress_updates = self._new_batches()
        for progress in progress_updates:
            # numInputRows counts each row once per scan. Topics are scanned once, but export files twice.
            row_count_text = (
                f"{progress.numInputRows} rows in " if self.stream.topic else ""
            )
            log.info(
                "%s: batch %d took %s%d ms",
                self.stream.name,
                progress.batchId,
                row_count_text,
                progress.batchDuration,
            )
        if self._watcher and progress_updates:
            self._watcher(self.stream, progress_updates)
        if self.stream.on_commit and (progress_updates or is_last):
            self.stream.on_commit(progress_updates)

    def _new_batches(self) -> list[StreamingQueryProgress]:
        # Fetching recentProgress is slow, so check lastProgress for changes first.
        last_progress = self.query.lastProgress
        if last_progress is None or last_progress.timestamp == self._reported_at:
            return []
        self._reported_at = last_progress.timestamp
        # Listener events arrive asynchronously, so read the latest updates directly from the query.
        progress_updates = self.query.recentProgress + [
            self._heard.popleft() for _ in range(len(self._heard))
        ]
        progress_by_id = {
            progress.batchId: progress
            for progress in progress_updates
            if "addBatch" in progress.durationMs
        }
        new_updates = [
            progress_by_id[batch_id]
            for batch_id in sorted(progress_by_id)
            if batch_id > self._reported_batch
        ]
        if new_updates:
            self._reported_batch = new_updates[-1].batchId
        return new_updates
