"""The core pipeline: topics and tables under one root directory, and the streams that connect them.

exports -> raw topic -+-> archive
                      +-> invalid topic -> quarantine
                      +-> clean topic -> amount rule, count rule -> alerts
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from ledgerwatch.folders import Folder
from ledgerwatch.operators.quality import compare_stages, reconcile_stages
from ledgerwatch.operators.transactions import decode_raw, decode_routed
from ledgerwatch.settings import DEFAULT_SETTINGS, TriggerConfig, Settings
from ledgerwatch.sources.alert_stores import (
    AlertStore,
    DatabaseAlertStore,
    FolderAlertStore,
)
from ledgerwatch.sources.archive import (
    DATE_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    Archive,
)
from ledgerwatch.sources.exports import ExportSource
from ledgerwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from ledgerwatch.streaming import detection, ingest
from ledgerwatch.streaming.health import HealthLog
from ledgerwatch.streaming.lateness import CountedDays
from ledgerwatch.streaming.runner import Stream, run_streams
from ledgerwatch.vocabulary import HIGH_AMOUNT, HIGH_TRANSACTION_COUNT


class System:
    """A single deployment of the pipeline. Topics passed as arguments override those in the settings."""

    def __init__(
        self,
        root: Folder,
        settings: Settings = DEFAULT_SETTINGS,
        raw: Topic | None = None,
        clean: Topic | None = None,
        invalid: Topic | None = None,
    ) -> None:
        self.root = root
        self.settings = settings
        names, triggers = settings.names, settings.paces
        self.raw = raw or self.topic(names.raw_topic, triggers.archive, triggers.split)
        self.clean = clean or self.topic(
            names.clean_topic, triggers.amount_rule, triggers.count_rule
        )
        self.invalid = invalid or self.topic(names.invalid_topic, triggers.quarantine)
        partition_cols = (
            HOUR_PARTITION_COLUMNS
            if settings.partition_by_hour
            else DATE_PARTITION_COLUMNS
        )
        self.archive = Archive(self.table(names.archive_table), partition_cols)
        self.quarantine = Archive(self.table(names.quarantine_table), partition_cols)
        self.alerts = self._alert_store()
        self.counted_days = CountedDays(self.table("counted_days"))
        self.health = HealthLog(self.table("stream_health"))

    def topic(self, name: str, *consumer_triggers: TriggerConfig) -> Topic:
        """Return the named topic. A file-backed topic sizes its files to fit its consumers' batch limits."""
        if self.settings.kafka:
            return KafkaTopic(self.root.spark, name, self.settings.kafka)
        return FolderTopic.create(
            self.root / "topics" / name,
            [trigger.max_messages for trigger in consumer_triggers],
        )

    def table(self, name: str) -> Folder:
        """Return the directory of the named table."""
        return self.root / "tables" / name

    def checkpoint(self, stream_name: str) -> Folder:
        """Return the checkpoint directory that holds the named stream's progress and state."""
        return self.root / "checkpoints" / stream_name

    def loading(self, exports: ExportSource) -> Stream:
        """Build the stream that loads ``exports`` into the raw topic."""
        return ingest.load_stream(
            exports, self.raw, self.checkpoint("load"), self.settings.paces.load
        )

    def archiving(self) -> Stream:
        """Build the stream that writes the raw topic to the archive."""
        table_name = self.settings.names.archive_table
        trigger = self.settings.paces.archive
        return ingest.archive_stream(
            self.raw, self.archive, table_name, self.checkpoint("archive"), trigger
        )

    def splitting(self) -> Stream:
        """Build the stream that routes raw messages to the clean and invalid topics."""
        trigger = self.settings.paces.split
        return ingest.split_stream(
            self.raw, self.clean, self.invalid, self.checkpoint("split"), trigger
        )

    def quarantining(self) -> Stream:
        """Build the stream that writes the invalid topic to the quarantine table."""
        table_name = self.settings.names.quarantine_table
        trigger = self.settings.paces.quarantine
        checkpoint = self.checkpoint("quarantine")
        return ingest.quarantine_stream(
            self.invalid, self.quarantine, table_name, checkpoint, trigger
        )

    def detecting(self) -> list[Stream]:
        """Build the streams of the fraud detection job: the count rule, the amount rule and the quarantine."""
        amount_rule = detection.amount_rule_stream(
            self.clean,
            self.alerts.sink(HIGH_AMOUNT),
            self.checkpoint("amount_rule"),
            self.settings.paces.amount_rule,
            self.settings.limits,
        )
        return [self.counting(), amount_rule, self.quarantining()]

    def counting(self) -> Stream:
        """Build the count rule stream.

        If ``lateness_days`` is set, it finalizes old days and separately stores the records it cannot count.
        """
        alert_sink = self.alerts.sink(HIGH_TRANSACTION_COUNT)
        trigger = self.settings.paces.count_rule
        if lateness_days := self.settings.lateness_days:
            return self.counted_days.stream(
                self.clean, alert_sink, lateness_days, trigger, self.settings.limits
            )
        checkpoint = self.checkpoint("count_rule")
        return detection.count_rule_stream(
            self.clean, alert_sink, checkpoint, trigger, self.settings.limits
        )

    def run(self, *streams: Stream) -> None:
        """Run ``streams`` until they have processed all available input or one of them terminates."""
        run_streams(
            *streams,
            watcher=self.health.record if self.settings.records_health else None,
        )

    def run_all(self, exports: ExportSource) -> None:
        """Run the pipeline end to end, from exports to alerts. A restart does not reprocess any data."""
        stages = [
            [self.loading(exports)],
            [self.archiving(), self.splitting()],
            self.detecting(),
        ]
        # Run-to-completion streams must wait for their upstream stage; long-running streams all run concurrently.
        for stage in stages:
            self.run(*[stream for stream in stage if not stream.pace.is_live])
        self.run(
            *[stream for stage in stages for stream in stage if stream.pace.is_live]
        )

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL against the archive, quarantine and current alerts, using their configured table names."""
        spark = self.root.spark
        names = self.settings.names
        table_readers = {
            names.archive_table: self.archive.read,
            names.quarantine_table: self.quarantine.read,
            names.alert_table: self.alerts.current,
        }
        with ExitStack() as stack:
            for name, read_table in table_readers.items():
                # Opening a table triggers a file listing, so skip tables the statement does not mention.
                if name.lower() in statement.lower():
                    read_table().createTempView(name)
                    stack.callback(spark.catalog.dropTempView, name)
            return spark.sql(statement)

    def reconcile(self) -> DataFrame:
        """Reconcile raw message counts with the archive and the clean and invalid topics, per date."""
        return reconcile_stages(*self._stages())

    def verify(self) -> DataFrame:
        """Report, per date, whether the values in the archive and routed topics match the raw messages."""
        return compare_stages(*self._stages())

    def _stages(self) -> list[DataFrame]:
        routed_dfs = [
            decode_routed(topic.read()) for topic in (self.clean, self.invalid)
        ]
        return [decode_raw(self.raw.read()), self.archive.read(), *routed_dfs]

    def _alert_store(self) -> AlertStore:
        table_name = self.settings.names.alert_table
        view_name = self.settings.names.alert_view
        if self.settings.alert_database:
            return DatabaseAlertStore(
                self.root.spark, table_name, self.settings.alert_database, view_name
            )
        return FolderAlertStore(self.table(table_name), view_name)
