"""Recovery drills: replay recorded messages through a rule with injected interruptions to check its output."""

import logging
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ledgerwatch.folders import Folder
from ledgerwatch.settings import DEFAULT_LIMITS, AVAILABLE_NOW, Limits
from ledgerwatch.sources.alert_stores import FolderAlertStore
from ledgerwatch.sources.stores import BatchSink
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.detection import amount_rule_stream, count_rule_stream
from ledgerwatch.streaming.replay import replay
from ledgerwatch.streaming.runner import Stream, run_streams
from ledgerwatch.vocabulary import HIGH_AMOUNT, HIGH_TRANSACTION_COUNT

log = logging.getLogger(__name__)


class FailOnceSink:
    """Sink wrapper that fails once on the given batch, after writing it to the underlying sink."""

    def __init__(self, sink: BatchSink, batch_id: int) -> None:
        self._sink = sink
        self._batch_id = batch_id
        self.has_failed = False

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sink.write(batch_df, batch_id)
        if batch_id == self._batch_id and not self.has_failed:
            self.has_failed = True
            raise ConnectionError(f"drill: the store did not confirm batch {batch_id}")


def stop_and_resume(
    messages: DataFrame,
    alerts: BatchSink,
    work_dir: Folder,
    num_runs: int = 2,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Apply the count rule to clean ``messages`` over several runs that share one checkpoint."""
    topic = FolderTopic(work_dir / "feed")
    for _ in replay(messages, "received_at", topic.folder, num_runs):
        run_streams(
            count_rule_stream(
                topic, alerts, work_dir / "checkpoint", AVAILABLE_NOW, limits
            )
        )


def fail_and_restart(
    messages: DataFrame,
    alerts: BatchSink,
    work_dir: Folder,
    num_batches: int = 3,
    failing_batch_id: int = 0,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Apply the amount rule to clean ``messages``, restarting after one injected sink failure."""
    topic = FolderTopic(work_dir / "feed")
    flaky_sink = FailOnceSink(alerts, failing_batch_id)
    for _ in replay(messages, "received_at", topic.folder, num_batches):
        _run_with_restart(
            flaky_sink,
            lambda: amount_rule_stream(
                topic, flaky_sink, work_dir / "checkpoint", AVAILABLE_NOW, limits
            ),
        )


def compact_while_serving(
    earlier_df: DataFrame,
    later_df: DataFrame,
    store: FolderAlertStore,
    work_dir: Folder,
    limits: Limits = DEFAULT_LIMITS,
) -> Iterator[None]:
    """Run the count and amount rules, yielding three times so the caller can read the store.

    Yields after processing ``earlier_df``; after compacting and processing ``later_df``, whose
    write fails once; and after a second compaction.
    """
    topic = FolderTopic.create(work_dir / "feed")
    flaky_sink = FailOnceSink(store.sink(HIGH_AMOUNT), batch_id=1)
    for name, messages in (("earlier", earlier_df), ("later", later_df)):
        messages.write.parquet((topic.folder / name).path)
        run_streams(
            count_rule_stream(
                topic,
                store.sink(HIGH_TRANSACTION_COUNT),
                work_dir / "count_rule",
                AVAILABLE_NOW,
                limits,
            )
        )
        _run_with_restart(
            flaky_sink,
            lambda: amount_rule_stream(
                topic, flaky_sink, work_dir / "amount_rule", AVAILABLE_NOW, limits
            ),
        )
        yield
        store.compact()
    yield


def _run_with_restart(
    flaky_sink: FailOnceSink, make_stream: Callable[[], Stream]
) -> None:
    """Run the stream, restarting it once if the injected sink failure terminates it."""
    already_failed = flaky_sink.has_failed
    try:
        run_streams(make_stream())
    except StreamingQueryException:
        if already_failed or not flaky_sink.has_failed:
            raise
        log.info("a batch failed as planned; starting again")
        run_streams(make_stream())
