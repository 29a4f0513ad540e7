"""Parquet tables that remain readable during writes and after failed writes.

Each write goes to a hidden staging directory and is committed with a single rename. This module never
modifies or deletes committed directories; cleanup is left to the bank's retention policy.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.folders import Folder
from ledgerwatch.schemas import LONG, record
from ledgerwatch.sources.parquet import append_parquet, empty_dataframe, read_parquet

# For tables read in every micro-batch. At 32 or more directories, Spark would also launch a file listing job.
STATE_COMPACTION_INTERVAL = 20


class BatchSink(Protocol):
    """A sink for the micro-batches of a streaming query."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, raising on failure. The same batch may be replayed."""


def running_stream_id(spark: SparkSession) -> str | None:
    """Return the streaming query ID when inside a micro-batch. The ID is stable for a given checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class VersionedFolders:
    """Numbered version directories. Readers use the latest version."""

    PREFIX = "version-"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def current(self) -> Folder:
        """Return the latest version's directory, or raise ``FileNotFoundError`` if there is none."""
        versions = self.folder.numbered(self.PREFIX)
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self.folder / f"{self.PREFIX}{versions[-1]}"

    def draft(self) -> AbstractContextManager[Folder]:
        """Return a context manager for a staging directory that becomes the current version on success."""
        next_version = max(self.folder.numbered(self.PREFIX), default=0) + 1
        return (self.folder / f"{self.PREFIX}{next_version}").written_atomically()


class SnapshotTable:
    """A table that is fully replaced on every write. A new snapshot may be derived from the previous one."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        self.versions = VersionedFolders(folder)
        self.schema = schema
        self.partition_by = partition_by

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``. On failure, readers still see the previous snapshot."""
        with self.versions.draft() as staging_dir:
            append_parquet(
                rows.select(*self.schema.names), staging_dir, self.partition_by
            )

    def read(self) -> DataFrame:
        return read_parquet(self.versions.current(), self.schema)


class BatchLog:
    """The output of one streaming query, partitioned by batch ID, with each batch written exactly once."""

    PREFIX = "batch_id="

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self._writer: str | None = None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Commit the batch, unless it is empty or was committed by an earlier attempt."""
        self._claim(running_stream_id(rows.sparkSession))
        target_dir = self.folder_of(batch_id)
        # A replayed batch must still be evaluated, because that is what commits the streaming state.
        with self.folder.staging() as staging_dir:
            batch_df = rows.select(
                *self.schema.names, F.lit(batch_id).alias("batch_id")
            )
            batch_df.write.partitionBy("batch_id").parquet(staging_dir.path)
            staged_partition = staging_dir / target_dir.name
            if staged_partition.exists() and not target_dir.exists():
                staged_partition.publish_as(target_dir)

    def batch_ids(self, after: int | None = None) -> list[int]:
        return self.folder.numbered(self.PREFIX, after)

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the last committed batch before ``batch_id``, if any. Lists the log only after an empty batch."""
        if self.folder_of(batch_id - 1).exists():
            return self.read([batch_id - 1])
        return self.read(
            [
                committed_id
                for committed_id in self.batch_ids()
                if committed_id < batch_id
            ][-1:]
        )

    def folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{self.PREFIX}{batch_id}"

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        spark = self.folder.spark
        schema = record(self.schema, batch_id=LONG)
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return empty_dataframe(spark, schema)
        paths = [self.folder_of(batch_id).path for batch_id in batch_ids]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _claim(self, query_id: str | None) -> None:
        """Reject a query with a different checkpoint, whose batches would be mistaken for replays."""
        if query_id in (None, self._writer):
            return
        marker = f"_writer-{query_id}"
        if any(
            name.startswith("_writer-") and name != marker
            for name in self.folder.children()
        ):
            raise ValueError(f"{self.folder.path} was written from another checkpoint")
        (self.folder / marker).create()
        self._writer = query_id


class MergingTable:
    """A merge-on-read table for streaming upserts. Write cost scales with batch size, not table size.

    Each batch writes only its changes. ``merge`` reduces the changes, which include ``batch_id``, to
    the table's current rows and must accept its own output as input. Every ``fold_every`` batches,
    the table is compacted into a snapshot if the pending changes have reached ``FOLD_AT_SHARE`` of
    the previous snapshot's size. This bounds write amplification regardless of table size.
    ``arrange`` sorts the rows of each snapshot.
    """

    FOLD_PREFIX = "through-"
    FOLD_AT_SHARE = 0.25

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 100,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.log = BatchLog(folder, schema)
        self.schema = schema
        self._folds = folder / "_folds"
        self._merge = merge
        self._fold_every = fold_every
        self._arrange = arrange

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's changes, then run compaction if it is due."""
        self.log.write(rows, batch_id)
        if (batch_id + 1) % self._fold_every == 0 and self._is_worth_folding():
            self.fold()

    def fold(self) -> None:
        """Compact the table into a snapshot that serves as the base for later reads."""
        snapshot_id, delta_ids = self._parts(before=None)
        if delta_ids:
            with self._fold_folder(delta_ids[-1]).written_atomically() as staging_dir:
                append_parquet(
                    self._arrange(self._merged(snapshot_id, delta_ids)), staging_dir
                )

    def read(self) -> DataFrame:
        """Read the table with all committed changes merged in."""
        return self._merged(*self._parts(before=None))

    def changes(self, before: int) -> DataFrame:
        """Return the unmerged snapshot and changes preceding batch ``before``, so callers can filter first."""
        return self._changes(*self._parts(before))

    def changes_as_sql(self) -> str | None:
        """Return a subquery that reads the latest snapshot and later batches directly from their files."""
        snapshot_id, delta_ids = self._parts(before=None)
        sources = (
            {}
            if snapshot_id is None
            else {str(snapshot_id): self._fold_folder(snapshot_id).uri}
        )
        if delta_ids:
            batch_id_expr = f"bigint(regexp_extract(_metadata.file_path, '{BatchLog.PREFIX}([0-9]+)/[^/]*$'))"
            sources[batch_id_expr] = (
                f"{self.log.folder.uri}/{BatchLog.PREFIX}{{{','.join(map(str, delta_ids))}}}"
            )
        selects = [
            f"SELECT *, {expr} AS batch_id FROM parquet.`{path}`"
            for expr, path in sources.items()
        ]
        return f"({' UNION ALL '.join(selects)})" if selects else None

    def _is_worth_folding(self) -> bool:
        snapshot_id, delta_ids = self._parts(before=None)
        delta_size = sum(self.log.folder_of(batch_id).size() for batch_id in delta_ids)
        return (
            snapshot_id is None
            or delta_size >= self.FOLD_AT_SHARE * self._fold_folder(snapshot_id).size()
        )

    def _parts(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot's ID and the IDs of the batches written after it."""

        def filter_before(batch_ids: list[int]) -> list[int]:
            return [
                batch_id
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]

        snapshot_id = max(
            filter_before(self._folds.numbered(self.FOLD_PREFIX)), default=None
        )
        return snapshot_id, filter_before(self.log.batch_ids(after=snapshot_id))

    def _changes(self, snapshot_id: int | None, delta_ids: list[int]) -> DataFrame:
        delta_df = self.log.read(delta_ids)
        if snapshot_id is None:
            return delta_df
        snapshot_df = read_parquet(self._fold_folder(snapshot_id), self.schema)
        return delta_df.unionByName(
            snapshot_df.withColumn("batch_id", F.lit(snapshot_id))
        )

    def _merged(self, snapshot_id: int | None, delta_ids: list[int]) -> DataFrame:
        changes_df = self._changes(snapshot_id, delta_ids)
        return (self._merge(changes_df) if delta_ids else changes_df).select(
            *self.schema.names
        )

    def _fold_folder(self, batch_id: int) -> Folder:
        return self._folds / f"{self.FOLD_PREFIX}{batch_id}"
