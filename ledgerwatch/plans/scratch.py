"""Isolated scratch environments for queries that write data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.folders import Folder, scratch_folder
from ledgerwatch.jobs.monitors import Monitor
from ledgerwatch.jobs.system import System
from ledgerwatch.settings import (
    DEFAULT_LIMITS,
    AVAILABLE_NOW,
    ALL_AVAILABLE_NOW,
    Limits,
    ResourceNames,
    Settings,
)
from ledgerwatch.sources.stores import SnapshotTable
from ledgerwatch.sources.tables import read_table, recorded_topic
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.replay import replay


def scratch_catalog_names(root: Folder) -> ResourceNames:
    """Return catalog table names that are unique to the given scratch folder."""
    return ResourceNames(
        archive_table=f"{root.name}_archive", quarantine_table=f"{root.name}_quarantine"
    )


def scratch_system(
    spark: SparkSession,
    data_dir: str,
    *topic_names: str,
    limits: Limits = DEFAULT_LIMITS,
) -> System:
    """Create a system with available-now triggers and its own scratch folder and catalog names.

    Topics in ``topic_names`` (raw, clean or invalid) read recorded messages from ``data_dir``.
    """
    root = scratch_folder(spark, "system")
    topics = {
        name: recorded_topic(spark, data_dir, f"{name}_messages")
        for name in topic_names
    }
    return System(
        root, Settings(limits, ALL_AVAILABLE_NOW, scratch_catalog_names(root)), **topics
    )


def run_monitor(
    system: System, monitor_factory: Callable[[System], Monitor]
) -> DataFrame:
    """Run a monitor on all available messages in the system's topics and return its output."""
    monitor = monitor_factory(system)
    system.run(monitor.stream(AVAILABLE_NOW))
    return monitor.read()


def run_monitor_in_chunks(
    spark: SparkSession,
    data_dir: str,
    monitor_factory: Callable[[System], Monitor],
    instalments: int = 2,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replay the clean topic in chunks, restarting the monitor for each, and return its output."""
    root = scratch_folder(spark, "system")
    clean_topic = FolderTopic(root / "feed")
    system = System(root, Settings(limits), clean=clean_topic)
    monitor = monitor_factory(system)
    for _ in replay(
        read_table(spark, data_dir, "clean_messages"),
        "received_at",
        clean_topic.folder,
        instalments,
    ):
        system.run(monitor.stream(AVAILABLE_NOW))
    return monitor.read()


def write_and_read_back(df: DataFrame, folder_label: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back with its declared schema."""
    table = SnapshotTable(scratch_folder(df.sparkSession, folder_label), df.schema)
    table.replace(df)
    return table.read()
