"""Tests for publishing messages to topics and reading them back."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from ledgerwatch.folders import Folder
from ledgerwatch.schemas import MESSAGE
from ledgerwatch.settings import TriggerConfig
from ledgerwatch.sources.stores import BatchLog
from ledgerwatch.sources.topics import DeliveryError, FolderTopic, KafkaTopic
from ledgerwatch.streaming.health import HealthLog
from ledgerwatch.streaming.runner import Stream, run_streams, subscribe
from tests.rows import collect_column, list_data_files


def create_payloads_df(spark, count: int):
    return spark.range(0, count, 1, 2).select(
        F.col("id").cast("string").cast("binary").alias("payload")
    )


def inject_delivery_failures(monkeypatch, num_failures: int) -> list[Folder]:
    """Fail the first `num_failures` delivery attempts at the final step. Return a list that records every attempt."""
    attempts = []
    original_publish_as = Folder.publish_as

    def flaky_publish_as(source: Folder, target: Folder) -> None:
        attempts.append(target)
        if len(attempts) <= num_failures:
            raise OSError("no connection")
        original_publish_as(source, target)

    monkeypatch.setattr(Folder, "publish_as", flaky_publish_as)
    return attempts


@pytest.fixture
def kafka(spark, tmp_path) -> KafkaTopic:
    """Return a Kafka topic backed by a fake connector that echoes the options it receives."""

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            received_at = datetime(2024, 7, 1, 12, tzinfo=UTC)
            yield None, json.dumps(self.options).encode(), "topic", 2, 7, received_at, 0

    class FakeStreamReader(FakeReader, DataSourceStreamReader):
        def initialOffset(self):
            return {"payments": {"2": 7}}

        def latestOffset(self):
            return {"payments": {"2": 8}}

        def partitions(self, start, end):
            return [InputPartition(2)]

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            records = [
                {name: value.decode() for name, value in row.asDict().items()}
                for row in rows
            ]
            Path(self.options["outbox"], uuid.uuid4().hex).write_text(
                json.dumps([self.options, records])
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            position_ddl = "topic string, partition int, offset bigint"
            return f"key binary, value binary, {position_ddl}, timestamp timestamp, timestampType int"

        def reader(self, schema):
            return FakeReader(self.options)

        def streamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    # The broker address is a placeholder; no connection is made.
    options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "outbox": str(tmp_path),
    }
    return KafkaTopic(spark, "payments", options, connector=FakeKafkaDataSource.name())


def test_publish_is_idempotent_and_assigns_unique_partition_offsets(spark, folder):
    topic = FolderTopic(folder)
    for delivery_id in ("first", "second", "second"):
        topic.publish(create_payloads_df(spark, 10), delivery_id)
    messages_df = topic.read()
    assert (
        messages_df.count()
        == messages_df.select("partition_no", "msg_offset").distinct().count()
        == 20
    )


def test_records_per_file_are_capped_at_smallest_batch_limit(spark, folder):
    FolderTopic.create(folder, [0, 50, 5]).publish(
        create_payloads_df(spark, 20), "only"
    )
    assert len(list_data_files(folder)) == 4


def test_publish_succeeds_after_three_failures(spark, folder, monkeypatch):
    inject_delivery_failures(monkeypatch, 3)
    FolderTopic(folder).publish(create_payloads_df(spark, 10), "only")
    assert FolderTopic(folder).read().count() == 10


def test_publish_raises_after_four_failures_and_leaves_no_messages(
    spark, folder, monkeypatch
):
    attempts = inject_delivery_failures(monkeypatch, 9)
    with pytest.raises(DeliveryError, match="delivery only"):
        FolderTopic(folder).publish(create_payloads_df(spark, 10), "only")
    assert len(attempts) == 4 and folder.children() == []


def test_kafka_read_starts_at_earliest_offset_and_returns_utc_timestamps(kafka):
    [message] = kafka.read().collect()
    assert message[:3] == (7, 2, datetime(2024, 7, 1, 12))
    options = json.loads(message.payload)
    assert (
        options.items()
        >= {"subscribe": "payments", "startingoffsets": "earliest"}.items()
    )
    assert (
        options["failondataloss"] == "false" and "maxoffsetspertrigger" not in options
    )
    assert options["maxrecordsperpartition"] == "1000000"


def test_kafka_stream_sets_max_offsets_per_trigger_and_reports_health(kafka, folder):
    trigger = TriggerConfig(max_messages=5000)
    health_log = HealthLog(folder / "health")
    sink = BatchLog(folder / "messages", MESSAGE)
    writer = subscribe(kafka, trigger).writeStream.foreachBatch(sink.write)
    run_streams(
        Stream("copy", writer, folder / "checkpoint", trigger, kafka),
        watcher=health_log.record,
    )
    [options] = map(json.loads, collect_column(sink.read(), "payload"))
    assert (
        options.items()
        >= {"maxoffsetspertrigger": "5000", "failondataloss": "true"}.items()
    )
    assert health_log.read().select("input_rows", "backlog_messages").collect() == [
        (1, 0)
    ]


def test_kafka_publish_sends_keyless_messages_with_acks_all_and_three_retries(
    spark, kafka, tmp_path
):
    kafka.publish(create_payloads_df(spark, 2).coalesce(1), "only")
    [(options, records)] = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert records == [{"value": "0"}, {"value": "1"}]
    assert (
        options.items()
        >= {"topic": "payments", "kafka.acks": "all", "kafka.retries": "3"}.items()
    )


def test_failed_kafka_publish_raises_delivery_error(spark):
    with pytest.raises(DeliveryError, match="to payments failed"):
        KafkaTopic(spark, "payments", {}, connector="absent").publish(
            create_payloads_df(spark, 2), "only"
        )


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    latest_offsets = {"payments": {"0": 50, "1": 7, "2": 3}}
    end_offsets = {"payments": {"0": 20, "1": 7}}
    progress = SimpleNamespace(
        latestOffset=str(latest_offsets), endOffset=str(end_offsets)
    )
    assert KafkaTopic(spark, "payments", {}).backlog(progress, consumed=27) == 33


def test_binary_payloads_round_trip_unchanged(spark, folder):
    # Synthetic non-text payloads: null, empty and invalid UTF-8.
    payloads = [None, b"", b"\xff\x00\n"]
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload binary"
    )
    FolderTopic(folder).publish(messages_df, "only")
    assert (
        sorted(collect_column(FolderTopic(folder).read(), "payload"), key=repr)
        == payloads
    )
