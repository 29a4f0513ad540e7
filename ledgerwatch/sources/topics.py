"""Message topics backed by Kafka or Parquet files. Both return ``schemas.MESSAGE`` rows."""

import ast
import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from ledgerwatch.folders import Folder
from ledgerwatch.functions.positions import row_index_in_partition
from ledgerwatch.functions.times import to_utc, utc_now
from ledgerwatch.schemas import MESSAGE
from ledgerwatch.sources.parquet import read_parquet, stream_parquet

log = logging.getLogger(__name__)

DELIVERY_RETRIES = 3
MAX_MESSAGES_PER_FILE = 5_000_000
# Parquet files can be split across tasks only at row group boundaries.
MESSAGES_PER_ROW_GROUP = 50_000
# A high-volume Kafka partition is split across tasks, each reading at most this many messages.
MESSAGES_PER_TASK = 1_000_000

_PARTITIONS_PER_WRITE = 10_000_000


class DeliveryError(RuntimeError):
    """Messages could not be written to a topic, even after retries."""


class Topic(Protocol):
    """An append-only message log that any number of streams can consume."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def read_stream(self, max_messages: int = 0, skip_lost: bool = False) -> DataFrame:
        """Stream the topic from the earliest offset. With ``skip_lost``, data loss does not fail the query."""

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish one keyless message per ``payload``. Retries must reuse the same ``delivery_id``."""

    def backlog(self, progress: SourceProgress, consumed: int) -> int:
        """Return the consumer lag in messages, given a stream's ``progress`` and ``consumed`` count."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Retrying a delivery duplicates its messages.

    ``options`` are passed to the ``connector`` unchanged and must include ``kafka.bootstrap.servers``.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return _as_messages(
            reader.options(**self._read_options(0, skip_lost=True)).load()
        )

    def read_stream(self, max_messages: int = 0, skip_lost: bool = False) -> DataFrame:
        reader = self.spark.readStream.format(self.connector)
        return _as_messages(
            reader.options(**self._read_options(max_messages, skip_lost)).load()
        )

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": DELIVERY_RETRIES,
            **self.options,
        }
        values_df = messages_df.select(F.col("payload").alias("value"))
        try:
            values_df.write.format(self.connector).options(**options).mode(
                "append"
            ).save()
        except (PySparkException, Py4JJavaError) as error:
            raise DeliveryError(
                f"delivery {delivery_id} to {self.name} failed"
            ) from error

    def backlog(self, progress: SourceProgress, consumed: int) -> int:
        # PySpark reports offsets as a Python dict repr, not as JSON.
        latest_offsets, end_offsets = (
            (ast.literal_eval(offsets) or {}).get(self.name, {})
            for offsets in (progress.latestOffset, progress.endOffset)
        )
        return sum(
            max(0, offset - end_offsets.get(partition, 0))
            for partition, offset in latest_offsets.items()
        )

    def _read_options(self, max_messages: int, skip_lost: bool) -> dict[str, object]:
        rate_limit = {"maxOffsetsPerTrigger": max_messages} if max_messages else {}
        base_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": not skip_lost,
        }
        return {
            **base_options,
            **rate_limit,
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports a single writer and multiple readers.

    Deliveries are atomic and idempotent. Streams read whole files, so a batch limit below
    ``messages_per_file`` results in one file per micro-batch.
    """

    folder: Folder
    messages_per_file: int = MAX_MESSAGES_PER_FILE
    _counted: Counter[str] = field(
        default_factory=Counter, init=False, repr=False, compare=False
    )

    @classmethod
    def create(cls, folder: Folder, batch_limits: Iterable[int] = ()) -> "FolderTopic":
        """Open or create the topic in ``folder``, capping messages per file at the smallest batch limit."""
        folder.create()
        return cls(folder, min([MAX_MESSAGES_PER_FILE, *filter(None, batch_limits)]))

    def read(self) -> DataFrame:
        return read_parquet(self.folder, MESSAGE, recursiveFileLookup=True)

    def read_stream(self, max_messages: int = 0, skip_lost: bool = False) -> DataFrame:
        options: dict[str, object] = {"ignoreMissingFiles": skip_lost}
        if max_messages:
            options["maxFilesPerTrigger"] = max(
                1, max_messages // self.messages_per_file
            )
        if 0 < max_messages < self.messages_per_file:
            log.warning(
                "%s: a batch is a whole file and may exceed %d messages",
                self.folder.path,
                max_messages,
            )
        return stream_parquet(self.folder, MESSAGE, **options)

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        for retries_left in range(DELIVERY_RETRIES, -1, -1):
            try:
                return self._deliver(
                    messages_df, self.folder / f"delivery-{delivery_id}"
                )
            except (PySparkException, Py4JJavaError, OSError) as error:
                error_message = f"delivery {delivery_id} to {self.folder.path} failed"
                if not retries_left or _was_stopped(error):
                    raise DeliveryError(error_message) from error
                log.warning("%s; %d retries left", error_message, retries_left)

    def backlog(self, progress: SourceProgress, consumed: int) -> int:
        # Deliveries are immutable, so counts are cached. Paths counted together store their total under the first.
        if new_paths := [
            entry.path
            for entry in self.folder.visible_parts()
            if entry.path not in self._counted
        ]:
            reader = self.folder.spark.read.schema(MESSAGE).option(
                "recursiveFileLookup", True
            )
            self._counted.update(
                dict.fromkeys(new_paths, 0)
                | {new_paths[0]: reader.parquet(*new_paths).count()}
            )
        return max(0, self._counted.total() - consumed)

    def _deliver(self, messages_df: DataFrame, target_dir: Folder) -> None:
        if target_dir.exists():
            return
        delivery_index = self.folder.count("delivery-*")
        options = {
            "maxRecordsPerFile": self.messages_per_file,
            "parquet.block.row.count.limit": MESSAGES_PER_ROW_GROUP,
        }
        with target_dir.written_atomically() as staging_dir:
            _assign_partitions_and_offsets(messages_df, delivery_index).write.options(
                **options
            ).parquet(staging_dir.path)


def _as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to ``schemas.MESSAGE``."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_no"),
        to_utc(F.col("timestamp")).alias("received_at"),
        F.col("value").alias("payload"),
    )


def _was_stopped(error: Exception) -> bool:
    """Return whether the write failed because its query was stopped, in which case it must not be retried."""
    return any(marker in str(error) for marker in ("Interrupt", "SPARK_JOB_CANCELLED"))


def _assign_partitions_and_offsets(
    messages_df: DataFrame, delivery_index: int
) -> DataFrame:
    """Assign each write task its own topic partition, so offsets can be generated without a shuffle."""
    partition_id = F.spark_partition_id().cast("bigint")
    return messages_df.select(
        row_index_in_partition().alias("msg_offset"),
        (partition_id + delivery_index * _PARTITIONS_PER_WRITE).alias("partition_no"),
        utc_now().alias("received_at"),
        F.col("payload").cast("binary"),
    )
