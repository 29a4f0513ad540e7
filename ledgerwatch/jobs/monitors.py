"""Optional streams that run alongside the core pipeline, each with its own output."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.jobs.system import System
from ledgerwatch.operators.baselines import compute_baselines
from ledgerwatch.operators.transactions import decode_routed
from ledgerwatch.schemas import CORE_FIELDS
from ledgerwatch.settings import TriggerConfig
from ledgerwatch.sources.stores import BatchLog, SnapshotTable
from ledgerwatch.streaming import detection, ingest, tables
from ledgerwatch.streaming.runner import Stream
from ledgerwatch.vocabulary import SUSPICIOUS_AMOUNT


class Monitor(NamedTuple):
    """A factory that builds a stream from a trigger config, and a reader for that stream's output."""

    stream: Callable[[TriggerConfig], Stream]
    read: Callable[[], DataFrame]


def quality(system: System) -> Monitor:
    """Build a monitor that raises data quality alerts on the raw topic."""
    alert_log = BatchLog(system.table("quality_alerts"), detection.QUALITY_ALERT)
    build_stream = partial(
        detection.quality_stream,
        system.raw,
        alert_log,
        system.checkpoint("quality_rules"),
    )
    return Monitor(build_stream, alert_log.read)


def unique(system: System) -> Monitor:
    """Build a monitor that deduplicates clean transactions into a separate topic."""
    topic = system.topic(system.settings.names.unique_topic)
    checkpoint = system.checkpoint("dedupe")
    lateness_days = system.settings.lateness_days
    build_stream = partial(
        ingest.dedupe_stream,
        system.clean,
        topic,
        checkpoint,
        lateness_days=lateness_days,
    )
    return Monitor(
        build_stream, lambda: decode_routed(topic.read()).select(*CORE_FIELDS)
    )


def daily_amounts(system: System) -> Monitor:
    """Build a monitor for the daily amount rule, which writes to the same alert store as the core rules."""
    build_stream = partial(
        detection.daily_amount_stream,
        system.clean,
        system.alerts.sink(SUSPICIOUS_AMOUNT),
        system.checkpoint("daily_amount_rule"),
        limits=system.settings.limits,
        lateness_days=system.settings.lateness_days,
    )
    return Monitor(
        build_stream,
        lambda: system.alerts.current().where(F.col("fraud_type") == SUSPICIOUS_AMOUNT),
    )


def patterns(system: System) -> Monitor:
    """Build a monitor that alerts on amounts that deviate from the customer's most recent amounts."""
    alert_log = BatchLog(system.table("pattern_alerts"), detection.PATTERN_ALERT)
    checkpoint = system.checkpoint("pattern_rule")
    limits = system.settings.limits
    build_stream = partial(
        detection.pattern_stream, system.clean, alert_log, checkpoint, limits=limits
    )
    return Monitor(build_stream, alert_log.read)


def deviations(system: System) -> Monitor:
    """Build a monitor that alerts on amounts that deviate from the baselines saved by `store_baselines`."""
    alert_log = BatchLog(system.table("deviation_alerts"), detection.DEVIATION_ALERT)
    baselines = _baseline_table(system)
    checkpoint = system.checkpoint("baseline_rule")
    limits = system.settings.limits
    build_stream = partial(
        detection.baseline_stream,
        system.clean,
        baselines,
        alert_log,
        checkpoint,
        limits=limits,
    )
    return Monitor(build_stream, alert_log.read)


def velocity(system: System) -> Monitor:
    """Build a monitor that records ten-minute windows in which a customer had unusually many transactions."""
    table = tables.VelocityTable(system.table("velocity_windows"))
    limits = system.settings.limits
    lateness_days = system.settings.lateness_days
    return Monitor(
        partial(table.stream, system.clean, limits=limits, lateness_days=lateness_days),
        table.read,
    )


def sessions(system: System) -> Monitor:
    """Build a monitor that groups each customer's activity into sessions."""
    table = tables.SessionTable(system.table("sessions"))
    return Monitor(partial(table.stream, system.clean), table.read)


def daily_close(system: System) -> Monitor:
    """Build a monitor that finalizes each customer's daily totals after a one-day grace period."""
    totals_folder = system.table("daily_totals")
    late_folder = system.table("late_messages")
    table = tables.DailyCloseTable(
        totals_folder, late_folder, limits=system.settings.limits
    )
    return Monitor(partial(table.stream, system.clean), table.read)


def throughput(system: System) -> Monitor:
    """Build a monitor that tracks messages and bytes per minute for each topic."""
    table = tables.ThroughputTable(system.table("topic_throughput"))
    topics = {
        "raw_messages": system.raw,
        "clean_messages": system.clean,
        "invalid_messages": system.invalid,
    }
    return Monitor(partial(table.stream, topics), table.read)


MONITORS: dict[str, Callable[[System], Monitor]] = {
    "quality": quality,
    "unique": unique,
    "daily-amounts": daily_amounts,
    "patterns": patterns,
    "deviations": deviations,
    "velocity": velocity,
    "sessions": sessions,
    "daily-close": daily_close,
    "throughput": throughput,
}


def store_baselines(system: System, history_df: DataFrame) -> None:
    """Compute and save each customer's amount baselines. A running `deviations` monitor picks them up."""
    _baseline_table(system).replace(
        compute_baselines(history_df, system.settings.limits)
    )


def _baseline_table(system: System) -> SnapshotTable:
    return SnapshotTable(system.table("baselines"), detection.BASELINE)
