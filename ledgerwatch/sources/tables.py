"""The bank's input tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.folders import Folder
from ledgerwatch.sources.archive import Archive, is_archive
from ledgerwatch.sources.exports import ExportTable
from ledgerwatch.sources.parquet import read_parquet
from ledgerwatch.sources.topics import FolderTopic

TOPIC_TABLES = ("raw_messages", "clean_messages", "invalid_messages")

TABLE_SCHEMAS = {
    "bank_transactions": schemas.HISTORY,
    "csv_lines": schemas.EXPORT_LINE,
    **dict.fromkeys(TOPIC_TABLES, schemas.MESSAGE),
    "alert_log": schemas.ALERT_LOG,
    "case_versions": schemas.CASE_VERSION,
    "fraud_labels": schemas.LABEL,
    "fraud_rules": schemas.RULE_SETTING,
}


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return read_parquet(table_folder(spark, data_dir, name), TABLE_SCHEMAS[name])


def read_history(folder: Folder) -> DataFrame:
    """Read transactions from an archive or from a table with the ``bank_transactions`` schema."""
    return (
        Archive.open(folder).read()
        if is_archive(folder)
        else read_parquet(folder, schemas.HISTORY)
    )


def recorded_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Return a table of recorded messages as a source topic."""
    return FolderTopic(table_folder(spark, data_dir, name))


def recorded_exports(spark: SparkSession, data_dir: str) -> ExportTable:
    """Return the ``csv_lines`` table as an export source."""
    return ExportTable(table_folder(spark, data_dir, "csv_lines"))
