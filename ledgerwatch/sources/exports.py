"""Read CSV exports from files or a table as numbered lines (``schemas.EXPORT_LINE``)."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, literal_path
from ledgerwatch.functions.positions import row_index_in_partition
from ledgerwatch.operators.exports import (
    ExportLines,
    parse_file_lines,
    parse_table_lines,
)
from ledgerwatch.schemas import EXPORT_LINE
from ledgerwatch.sources.parquet import (
    UNLIMITED_FILE_AGE_OPTIONS,
    empty_dataframe,
    read_parquet,
    stream_parquet,
)


class ExportSource(Protocol):
    """A batch and streaming source of CSV exports."""

    def read(self) -> ExportLines:
        """Read all exports as numbered lines."""

    def read_stream(self) -> DataFrame:
        """Return a stream whose micro-batches represent complete exports, with each export appearing once."""

    def numbered(self, batch_df: DataFrame) -> ExportLines:
        """Return the numbered lines for one micro-batch from `read_stream`."""


@dataclass(frozen=True)
class ExportFiles:
    """A UTF-8 CSV file, or a directory of them. A record with quoted line breaks is returned as one line.

    Large files are read in parallel splits. Move a file into the directory only once it is fully written.
    """

    folder: Folder

    def read(self) -> ExportLines:
        return self.numbered(
            self._located(self.folder.spark.read.text(self.folder.path))
        )

    def read_stream(self) -> DataFrame:
        reader = self.folder.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        return self._located(reader.text(self.folder.stream_path()))

    def numbered(self, batch_df: DataFrame) -> ExportLines:
        # A split has no more lines than bytes, so line numbers increase monotonically within a file, with gaps.
        line_no = F.col("split_start") + row_index_in_partition() + 1
        return parse_file_lines(
            batch_df.select("file_name", line_no.alias("line_no"), "line_text")
        )

    @staticmethod
    def _located(text_df: DataFrame) -> DataFrame:
        return text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )


@dataclass(frozen=True)
class ExportTable:
    """A Parquet table of numbered lines. All lines of an export must be appended together."""

    folder: Folder

    def read(self) -> ExportLines:
        return parse_table_lines(read_parquet(self.folder, EXPORT_LINE))

    def read_stream(self) -> DataFrame:
        # Micro-batches get no predicate pushdown, so stream only the file paths and batch-read those files.
        return stream_parquet(self.folder, EXPORT_LINE).select("_metadata.file_path")

    def numbered(self, batch_df: DataFrame) -> ExportLines:
        spark = batch_df.sparkSession
        paths = [literal_path(uri) for (uri,) in batch_df.distinct().collect()]
        return parse_table_lines(
            spark.read.schema(EXPORT_LINE).parquet(*paths)
            if paths
            else empty_dataframe(spark, EXPORT_LINE)
        )
