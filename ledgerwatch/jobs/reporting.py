"""Job that publishes the standard reports as tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.operators.frames import union_labelled
from ledgerwatch.operators.reports import STANDING_REPORTS
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.parquet import append_parquet, read_parquet
from ledgerwatch.sources.stores import VersionedFolders


def publish_reports(alerts_df: DataFrame, target: Folder) -> DataFrame:
    """Write all standard reports as one new version and return each report's ``row_count``.

    Publishing is atomic: if any report fails, readers continue to see the previous version.
    """
    # Spark pins a table's file list when it is opened. Checkpoint other sources, which could change between reports.
    snapshot_df = alerts_df if alerts_df.inputFiles() else checkpointed(alerts_df)
    reports = {
        name: build_report(snapshot_df)
        for name, build_report in STANDING_REPORTS.items()
    }
    versions = VersionedFolders(target)
    with versions.draft() as staging:
        write_tasks = [
            partial(append_parquet, report_df, staging / name)
            for name, report_df in reports.items()
        ]
        run_concurrently(alerts_df.sparkSession, *write_tasks)
    current_version = versions.current()
    row_counts = {
        name: read_parquet(current_version / name, report_df.schema).agg(
            F.count("*").alias("row_count")
        )
        for name, report_df in reports.items()
    }
    return union_labelled(row_counts, "report_name")


def read_report(target: Folder, name: str) -> DataFrame:
    """Read the named report from the latest published version."""
    return target.spark.read.parquet((VersionedFolders(target).current() / name).path)
