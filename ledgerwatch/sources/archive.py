"""Partitioned Parquet transaction tables and their catalog registration."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerwatch.folders import Folder
from ledgerwatch.schemas import TRANSACTION
from ledgerwatch.sources.parquet import (
    append_parquet,
    rebalance_by_partition,
    empty_dataframe,
    read_parquet,
    nullify_invalid_partition_values,
)

DATE_PARTITION_COLUMNS = ("txn_date",)
HOUR_PARTITION_COLUMNS = ("txn_date", "txn_hour")

_DATE_PREFIX = "txn_date="
_REPLACED = "_replaced"
_SWITCHING = "_switching"
_ADDED = "_added"
_ABANDONED = "_abandoned"
_PARTITIONS_PER_STATEMENT = 100


class Archive:
    """A transaction table partitioned by date, or by date and hour. Also used for the quarantine.

    Partition values that are null, empty or invalid in a directory name go to the default partition
    and are read back as null. An archive is written by a single stream or by batch jobs, never both.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: tuple[str, ...] = HOUR_PARTITION_COLUMNS,
        schema: StructType = TRANSACTION,
    ) -> None:
        self.folder = folder
        self.partition_by = partition_by
        self.schema = schema

    @classmethod
    def open(cls, folder: Folder) -> "Archive":
        """Open the archive in ``folder``, inferring its partition columns from the directory layout."""
        if not is_archive(folder):
            raise FileNotFoundError(f"{folder.path} holds no archive")
        return cls(
            folder,
            (
                HOUR_PARTITION_COLUMNS
                if _has_matching_paths(folder, f"{_DATE_PREFIX}*/txn_hour=*")
                else DATE_PARTITION_COLUMNS
            ),
        )

    def read(self) -> DataFrame:
        """Read all rows. If a partition swap is uncommitted, return the data from before the swap."""
        swap_dir = self.folder / _SWITCHING
        if not swap_dir.exists():
            return read_parquet(self.folder, self.schema)
        backup_dates = self._dates_in(swap_dir)
        unchanged_dates = (
            self._dates_in(self.folder)
            - backup_dates
            - self._dates_in(swap_dir / _ADDED)
        )
        return self._read_dates(self.folder, unchanged_dates).unionByName(
            self._read_dates(swap_dir, backup_dates)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files: one per partition, or several for a large partition."""
        self._require_batch_written()
        self.recover()
        append_parquet(df.select(*self.schema.names), self.folder, self.partition_by)

    def dates_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition dates in ``df``. Collects only one value per date partition."""
        return [
            date for (date,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def is_among(self, dates: Iterable[str | None]) -> Column:
        """Return a predicate that matches the given partition ``dates`` and allows partition pruning."""
        return F.coalesce(self.partition_by[0], F.lit("")).isin(
            [date or "" for date in dates]
        )

    @contextmanager
    def replacing_dates(self) -> Iterator["Archive"]:
        """Yield a staging archive whose date partitions overwrite the matching ones here on success.

        Other partitions are untouched. Replaced partitions are retained in a numbered directory under
        ``_replaced``. The final rename commits the swap. If the job fails before then, `read` returns
        the previous data, and the next write or `register` call rolls the swap back.
        """
        self._require_batch_written()
        self.recover()
        with self.folder.staging() as staging_dir:
            yield Archive(staging_dir, self.partition_by, self.schema)
            self._switch_to(staging_dir)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        sanitized_df = nullify_invalid_partition_values(
            df.select(*self.schema.names), self.partition_by
        )
        writer = rebalance_by_partition(
            sanitized_df, self.partition_by
        ).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option("path", self.folder.path)

    def register(self, table: str) -> None:
        """Register the archive and its current partitions in the catalog as ``table``."""
        spark = self.folder.spark
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        expected = TableDescription(column_types, self.partition_by, self.folder.uri)
        if not spark.catalog.tableExists(table):
            _create_table(spark, table, expected)
        actual = describe_table(spark, table)
        if actual != expected:
            raise ValueError(f"table {table} already exists as {actual}")
        self.folder.create()
        self.recover()
        repair_table(spark, table)

    def add_partitions(
        self, table: str, partitions: Sequence[Sequence[str | None]]
    ) -> None:
        """Add the given partitions to the registered ``table`` without running full partition discovery."""
        specs = [
            ", ".join(
                f"{name} = {_sql_string_literal(value)}"
                for name, value in zip(self.partition_by, values)
            )
            for values in partitions
        ]
        for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                f"PARTITION ({spec})"
                for spec in specs[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.folder.spark.sql(
                f"ALTER TABLE {quote_table_name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def _dates_in(self, folder: Folder) -> set[str]:
        return {
            name
            for name in folder.children()
            if name.startswith(f"{self.partition_by[0]}=")
        }

    def _read_dates(self, folder: Folder, dates: set[str]) -> DataFrame:
        if not dates:
            return empty_dataframe(folder.spark, self.schema)
        paths = [
            (folder / re.sub(r"([{}\[\]*?\\])", r"\\\1", name)).path for name in dates
        ]
        reader = folder.spark.read.schema(self.schema).option("basePath", folder.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _switch_to(self, staging_dir: Folder) -> None:
        dates = self._dates_in(staging_dir)
        swap_dir = self.folder / _SWITCHING
        manifest_dir = staging_dir / _SWITCHING
        if not dates:
            return
        new_dates = dates - self._dates_in(self.folder)
        manifest_dir.create()
        for name in new_dates:
            (manifest_dir / _ADDED / name).create()
        manifest_dir.publish_as(swap_dir)
        try:
            for name in sorted(dates):
                if name not in new_dates:
                    (self.folder / name).publish_as(swap_dir / name)
                (staging_dir / name).publish_as(self.folder / name)
            self._close(swap_dir)
        finally:
            self.recover()

    def recover(self) -> None:
        """Roll back an uncommitted partition swap. Safe to retry if interrupted."""
        swap_dir = self.folder / _SWITCHING
        if not swap_dir.exists():
            return
        backup_dates = self._dates_in(swap_dir)
        (swap_dir / _ABANDONED).create()
        for name in backup_dates | self._dates_in(swap_dir / _ADDED):
            if (self.folder / name).exists():
                (self.folder / name).publish_as(swap_dir / _ABANDONED / name)
            if name in backup_dates:
                (swap_dir / name).publish_as(self.folder / name)
        self._close(swap_dir)

    def _close(self, swap_dir: Folder) -> None:
        replaced_dir = self.folder / _REPLACED
        replaced_dir.create()
        swap_dir.publish_as(
            replaced_dir / str(max(replaced_dir.numbered(""), default=0) + 1)
        )

    def _require_batch_written(self) -> None:
        # Readers of a streaming file sink use its metadata log and would miss files from other writers.
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(f"{self.folder.path} is written by a stream")


def is_archive(folder: Folder) -> bool:
    return _has_matching_paths(folder, f"{_DATE_PREFIX}*")


def quote_table_name(table: str) -> str:
    """Quote an optionally qualified table name for use in SQL."""
    return ".".join(
        f"`{part.strip('`').replace('`', '``')}`" for part in table.split(".")
    )


def _has_matching_paths(folder: Folder, pattern: str) -> bool:
    return any(base_dir.count(pattern) for base_dir in (folder, folder / _SWITCHING))


def _sql_string_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


@dataclass(frozen=True)
class TableDescription:
    """Catalog metadata for a table: column types by name, partition columns and location."""

    columns: dict[str, str]
    partition_by: tuple[str, ...]
    location: str


def describe_table(spark: SparkSession, table: str) -> TableDescription:
    """Return the catalog metadata for ``table``."""
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
    )
    metadata = json.loads(metadata_df.first()[0])
    return TableDescription(
        columns={
            column["name"]: column["type"]["name"] for column in metadata["columns"]
        },
        partition_by=tuple(metadata.get("partition_columns", ())),
        location=Folder(spark, metadata["location"]).uri,
    )


def get_table_ddl(spark: SparkSession, table: str) -> str:
    """Return the CREATE TABLE statement for ``table``."""
    return spark.sql(
        "SHOW CREATE TABLE IDENTIFIER(:table)", args={"table": table}
    ).first()[0]


def repair_table(spark: SparkSession, table: str) -> None:
    """Register partitions that were written directly to the table's location."""
    spark.catalog.recoverPartitions(table)


def _create_table(
    spark: SparkSession, table: str, description: TableDescription
) -> None:
    # On a streaming sink's directory, CREATE TABLE ignores the declared partition columns and infers
    # them. Create the table on an empty directory instead, then set its real location.
    columns = ", ".join(
        f"{name} {dtype}" for name, dtype in description.columns.items()
    )
    with Folder(spark, description.location).staging() as empty_dir:
        empty_dir.create()
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(description.partition_by)}) LOCATION :location",
            args={"table": table, "location": empty_dir.uri},
        )
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
            args={"table": table, "location": description.location},
        )
