"""Archive maintenance: file statistics, compaction, partition reloads and audit extracts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.functions.times import timestamp_ntz_literal
from ledgerwatch.operators.frames import cached, union_all
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.operators.transactions import (
    decode_raw,
    has_null,
    normalize,
    archive_partition_date,
    with_txn_time,
)
from ledgerwatch.schemas import EXPORT_RECORD
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.archive import Archive
from ledgerwatch.sources.stores import SnapshotTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files do not match the originals."""


def preview(table: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary rows, with the table's total row count in ``table_rows``."""
    return table.limit(count).withColumn("table_rows", table.agg(F.count("*")).scalar())


def file_stats(archive: Archive) -> DataFrame:
    """Return each partition's row count, file count and size in bytes, without reading any data columns."""
    grouped_by_file = archive.read().groupBy(
        *archive.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        grouped_by_file.count()
        .groupBy(*archive.partition_by)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )


def space_saving(archive: Archive, raw_messages: DataFrame) -> DataFrame:
    """Compare the size of the archive files with the size of the raw message payloads, per date."""
    sized_df = raw_messages.withColumn("payload_bytes", F.octet_length("payload"))
    payload_sizes_df = decode_raw(sized_df).select(
        archive_partition_date(), "payload_bytes"
    )
    return (
        union_all([payload_sizes_df, file_stats(archive)])
        .groupBy("txn_date")
        .agg(
            F.zeroifnull(F.sum("payload_bytes")).alias("payload_bytes"),
            F.zeroifnull(F.sum("total_bytes")).alias("archive_bytes"),
        )
        .withColumn("saved_share", 1 - F.try_divide("archive_bytes", "payload_bytes"))
    )


def compact(
    archive: Archive,
    source: Archive | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str | None]:
    """Compact each partition into ``ceil(total_bytes / target_bytes)`` files and return the rewritten dates.

    Dates that are already compact are skipped. The new files replace the old ones only after every
    partition's row count has been validated. Concurrent writes to ``archive`` are not supported.

    A streaming sink's directory must not be modified in place. Pass it as ``source`` instead, and the
    dates that have gained rows since the last run are compacted into ``archive``.
    """
    partition_cols = archive.partition_by
    archive.folder.create()
    with archive.replacing_dates() as staging:
        target_file_count = F.ceil(F.col("total_bytes") / target_bytes)
        stats_df = checkpointed(
            file_stats(source or archive).withColumn("files_wanted", target_file_count)
        )
        if source:
            pending_df = _row_count_diff(stats_df, archive).where(F.col("surplus") > 0)
        else:
            pending_df = stats_df.where(F.col("file_count") > F.col("files_wanted"))
        dates = archive.dates_of(pending_df)
        if dates:
            date_filter = archive.is_among(dates)
            df, stats_df = (source or archive).read().where(
                date_filter
            ), stats_df.where(date_filter)
            _in_target_files(df, stats_df, partition_cols).write.partitionBy(
                *partition_cols
            ).parquet(staging.folder.path)
            if (
                mismatch := _row_count_diff(stats_df, staging)
                .where(F.col("surplus") != 0)
                .first()
            ):
                raise CompactionError(f"row counts changed, for example in {mismatch}")
    return dates


def reload_days(archive: Archive, export_df: DataFrame, rejects: Folder) -> DataFrame:
    """Overwrite the date partitions present in ``export_df``, leaving all other partitions untouched.

    Records without a valid timestamp have no partition date. They are written to ``rejects`` and returned.
    """
    has_valid_time = F.col("txn_time").isNotNull()
    rejected_table = SnapshotTable(rejects, EXPORT_RECORD)
    with cached(
        with_txn_time(export_df)
    ) as records_df, archive.replacing_dates() as staging:
        rejected_table.replace(records_df.where(~has_valid_time))
        staging.append(normalize(records_df.where(has_valid_time)))
    return rejected_table.read()


def audit_extract(archive: Archive, start: datetime, end: datetime) -> DataFrame:
    """Return the archived rows with a valid timestamp in ``[start, end)``, adding a ``has_null`` flag.

    Only the partitions in that date range are read.
    """
    pruned_df = archive.read().where(
        F.col("txn_date").between(str(start.date()), str(end.date()))
    )
    is_in_range = (F.col("txn_time") >= timestamp_ntz_literal(start)) & (
        F.col("txn_time") < timestamp_ntz_literal(end)
    )
    return (
        with_txn_time(pruned_df)
        .where(is_in_range)
        .select(*pruned_df.columns, has_null().alias("has_null"))
    )


def _row_count_diff(stats_df: DataFrame, archive: Archive) -> DataFrame:
    """Return the row count in ``stats_df`` minus the row count in ``archive``, per partition."""
    negated_df = archive.read().select(
        *archive.partition_by, F.lit(-1).alias("row_count")
    )
    return (
        union_all([stats_df, negated_df])
        .groupBy(*archive.partition_by)
        .agg(F.sum("row_count").alias("surplus"))
    )


def _in_target_files(
    rows: DataFrame, stats_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Repartition ``rows`` so that all rows of an output file are in the same task."""
    # Use a struct as the join key so that null partition values match.
    partition_key = F.struct(*keys).alias("partition")
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "position"
    )
    file_count_lookup = LookupTable(
        stats_df.select(partition_key, "files_wanted"), "partition"
    )
    joined_df = file_count_lookup.attach(rows.select("*", partition_key, position_hash))
    num_partitions = max(
        stats_df.agg(F.sum("files_wanted")).first()[0],
        get_shuffle_partitions(rows.sparkSession),
    )
    return joined_df.repartition(
        num_partitions, *keys, F.pmod("position", "files_wanted")
    ).select(*rows.columns)
