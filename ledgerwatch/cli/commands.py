"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from argparse import Namespace
from collections import ChainMap
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.folders import Folder
from ledgerwatch.jobs import archive_care, monitors
from ledgerwatch.jobs.alert_refresh import LedgerAlerts
from ledgerwatch.jobs.backfill import backfill as backfill_history
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.jobs.reporting import publish_reports
from ledgerwatch.jobs.system import System
from ledgerwatch.models import fraud, live_scores
from ledgerwatch.operators import alerts, cases, messages, quality
from ledgerwatch.operators.exports import export_records
from ledgerwatch.plans.catalog import named_queries
from ledgerwatch.session import build_session
from ledgerwatch.settings import Settings
from ledgerwatch.sources.archive import Archive, get_table_ddl
from ledgerwatch.sources.exports import ExportFiles
from ledgerwatch.sources.parquet import read_parquet
from ledgerwatch.sources.stores import BatchLog
from ledgerwatch.sources.tables import read_history
from ledgerwatch.streaming.cases import JudgedCases, LiveCases
from ledgerwatch.streaming.tables import CaseTable

TOPICS = ("raw", "clean", "invalid")


class Call:
    """Context for a single CLI invocation. The Spark session is created lazily."""

    def __init__(self, options: Namespace, settings: Settings) -> None:
        self.options = options
        self.settings = settings

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(
            f"ledgerwatch {self.options.command}", dict(self.options.conf)
        )

    @cached_property
    def system(self) -> System:
        return System(self.folder("root"), self.settings)

    def folder(self, option: str) -> Folder:
        return Folder(self.spark, getattr(self.options, option))

    def emit(self, df: DataFrame) -> None:
        """Write ``df`` to a new Parquet folder if ``--output`` is set; otherwise print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=False)


VIEWS: dict[str, Callable[[System], DataFrame]] = {
    "archive": lambda system: system.archive.read(),
    "quarantine": lambda system: system.quarantine.read(),
    "alerts": lambda system: system.alerts.current(),
    "alert-log": lambda system: system.alerts.log(),
    "new-cases": lambda system: cases.as_cases(system.alerts.current()),
    "cases": lambda system: _case_table(system).read(),
    "latest-cases": lambda system: cases.latest_alerted_cases(
        _live_cases(system).read()
    ),
    "recent-cases": lambda system: cases.filter_alerted_since(
        _live_cases(system).read(), datetime.now(UTC).date()
    ),
    "judged-cases": lambda system: _labelled_cases(system).read(),
    "scores": lambda system: _scores(system).read(),
    "set-aside": lambda system: system.counted_days.set_aside.read(),
    "reconciliation": System.reconcile,
    "verification": System.verify,
    "quarantine-reasons": lambda system: quality.quarantine_reasons(
        system.invalid.read()
    ),
    "offset-gaps": lambda system: messages.offset_gaps(
        _read_topic_messages(system, TOPICS)
    ),
    "key-drift": lambda system: messages.key_drift(system.raw.read()),
    "ingest-delays": lambda system: messages.ingest_delays(system.raw.read()),
    "health": lambda system: system.health.read(),
}


def run(call: Call) -> None:
    """Run the full pipeline, from CSV exports to alerts."""
    call.system.run_all(ExportFiles(call.folder("exports")))


def load(call: Call) -> None:
    """Publish records from CSV exports to the raw topic."""
    call.system.run(call.system.loading(ExportFiles(call.folder("exports"))))


def archive(call: Call) -> None:
    """Stream the raw topic into the archive."""
    call.system.run(call.system.archiving())


def split(call: Call) -> None:
    """Route messages from the raw topic to the clean and invalid topics."""
    call.system.run(call.system.splitting())


def detect(call: Call) -> None:
    """Quarantine invalid messages, and raise alerts from clean ones."""
    call.system.run(*call.system.detecting())


def monitor(call: Call) -> None:
    """Run optional monitoring streams alongside the core streams."""
    selected_monitors = [
        monitors.MONITORS[name](call.system)
        for name in dict.fromkeys(call.options.monitors)
    ]
    call.system.run(
        *[job.stream(call.settings.paces.monitors) for job in selected_monitors]
    )


def follow_cases(call: Call) -> None:
    """Stream case versions from a folder and upsert them into the case table."""
    call.system.run(
        _case_table(call.system).stream(
            call.folder("versions"), call.settings.paces.monitors
        )
    )


def open_cases(call: Call) -> None:
    """Maintain a case for each alert raised by the two streaming rules."""
    streams = _live_cases(call.system).streams(
        call.system.clean, call.settings.paces.monitors, call.settings.limits
    )
    call.system.run(*streams)


def follow_verdicts(call: Call) -> None:
    """Resolve historical cases using reviewer labels streamed from a folder."""
    table = _labelled_cases(call.system)
    if call.options.history:
        table.open(
            read_parquet(call.folder("history"), schemas.HISTORY), call.settings.limits
        )
    call.system.run(table.stream(call.folder("labels"), call.settings.paces.monitors))


def train_live(call: Call) -> None:
    """Train and save the model that scores live transactions."""
    history_df = read_history(call.folder("history"))
    labels_df = read_parquet(call.folder("labels"), schemas.LABEL)
    live_scores.train(
        history_df, labels_df, call.system.root / "models", call.settings.limits
    )


def score_live(call: Call) -> None:
    """Predict the fraud probability of each transaction on the clean topic."""
    system = call.system
    trigger = call.settings.paces.amount_rule
    limits = call.settings.limits
    models_dir = system.root / "models"
    checkpoint = system.checkpoint("scores")
    system.run(
        live_scores.scoring_stream(
            system.clean, models_dir, _scores(system), checkpoint, trigger, limits
        )
    )


def baselines(call: Call) -> None:
    """Store per-customer amount baselines for the deviations monitor."""
    monitors.store_baselines(call.system, read_history(call.folder("history")))


def peek(call: Call) -> None:
    """Show the first messages and the size of each topic partition."""
    call.emit(
        messages.first_messages(
            _read_topic_messages(call.system, call.options.topics),
            call.options.messages,
        )
    )


def show(call: Call) -> None:
    """Show or export a streaming output table or a data quality check."""
    name = call.options.table
    call.emit(
        VIEWS[name](call.system)
        if name in VIEWS
        else monitors.MONITORS[name](call.system).read()
    )


def sql(call: Call) -> None:
    """Run a Spark SQL statement over the archive, the quarantine and the alerts."""
    call.emit(call.system.sql(call.options.statement))


def reports(call: Call) -> None:
    """Publish the seven standard reports from the pipeline's alerts or an alert table."""
    if call.options.alerts:
        alerts_df = read_parquet(call.folder("alerts"), schemas.ALERT)
    else:
        alerts_df = call.system.alerts.current()
    call.emit(publish_reports(alerts_df, call.folder("target")))


def backfill(call: Call) -> None:
    """Validate historical transactions and overwrite the quarantine and alert tables with the results."""
    history_df = read_history(call.folder("history"))
    target_dir = call.folder("target")
    call.emit(
        alerts.rule_totals(
            backfill_history(
                history_df, target_dir, call.options.rules, call.settings.limits
            )
        )
    )


def register(call: Call) -> None:
    """Register an archive as a catalog table, or refresh its partitions."""
    Archive.open(call.folder("archive")).register(call.options.table)
    print(get_table_ddl(call.spark, call.options.table))


def files(call: Call) -> None:
    """Count the rows, files and bytes in each archive partition."""
    table = Archive.open(call.folder("archive"))
    call.emit(archive_care.file_stats(table).orderBy(*table.partition_by))


def compact(call: Call) -> None:
    """Compact an archive's small files into larger ones."""
    source = Archive.open(call.folder("archive"))
    if call.options.into:
        dates = archive_care.compact(
            Archive(call.folder("into"), source.partition_by), source
        )
    else:
        dates = archive_care.compact(source)
    print(f"{len(dates)} dates rewritten")


def reload(call: Call) -> None:
    """Overwrite the archive partitions for the dates present in CSV exports."""
    table = Archive.open(call.folder("archive"))
    rejected_df = archive_care.reload_days(
        table, _read_export_records(call), call.folder("rejects")
    )
    print(f"{rejected_df.count()} records rejected")


def extract(call: Call) -> None:
    """Extract all archived transactions in a time range."""
    table = Archive.open(call.folder("archive"))
    call.emit(archive_care.audit_extract(table, call.options.start, call.options.end))


def merge(call: Call) -> None:
    """Upsert corrected CSV exports into a table with one row per transaction."""
    ledger = Ledger(call.folder("ledger"))
    if call.options.history:
        ledger.load_history(read_parquet(call.folder("history"), schemas.HISTORY))
    if call.options.alerts:
        ledger_alerts = LedgerAlerts(
            ledger, call.folder("alerts"), call.settings.limits
        )
        if call.options.history:
            ledger_alerts.raise_all()
        ledger_alerts.merge(_read_export_records(call))
    else:
        ledger.merge(_read_export_records(call))
    call.emit(ledger.read().groupBy("origin").count())


def score(call: Call) -> None:
    """Score recent transactions for fraud, after training a new model if labels are given."""
    history_df = read_parquet(call.folder("history"), schemas.HISTORY)
    models_dir = call.folder("models")
    since = call.options.since
    limits = call.settings.limits
    if call.options.labels:
        labels_df = read_parquet(call.folder("labels"), schemas.LABEL)
        call.emit(
            fraud.train_and_score(history_df, labels_df, since, models_dir, limits)
        )
    else:
        call.emit(fraud.score(history_df, since, models_dir, limits))


def query(call: Call) -> None:
    """Run a predefined query on a data folder."""
    named_query = named_queries()[call.options.name]
    params = dict(ChainMap(*reversed(call.options.param)))
    if unknown_params := params.keys() - (named_query.defaults.keys() - {"limits"}):
        raise SystemExit(
            f"{call.options.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if "limits" in named_query.defaults:
        params["limits"] = call.settings.limits
    call.emit(named_query.run(call.spark, call.options.data, **params))


def queries(call: Call) -> None:
    """List the predefined queries."""
    for name, named_query in named_queries().items():
        print(f"{name:35} {named_query.purpose}")


def describe(call: Call) -> None:
    """Describe a predefined query's output and parameters."""
    named_query = named_queries()[call.options.name]
    print(named_query.description, end="\n\n")
    for name, default in named_query.defaults.items():
        print(
            "--set limits.NAME=VALUE"
            if name == "limits"
            else f"--param {name}=VALUE (default: {default})"
        )


def _case_table(system: System) -> CaseTable:
    return CaseTable(system.table("cases"))


def _live_cases(system: System) -> LiveCases:
    return LiveCases(system.table("live_cases"))


def _labelled_cases(system: System) -> JudgedCases:
    return JudgedCases(system.table("judged_cases"))


def _scores(system: System) -> BatchLog:
    return BatchLog(system.table("fraud_scores"), live_scores.SCORED_MESSAGE)


def _read_topic_messages(system: System, topics: Iterable[str]) -> DataFrame:
    return messages.union_topics(
        {name: getattr(system, name).read() for name in topics}
    )


def _read_export_records(call: Call) -> DataFrame:
    return export_records(ExportFiles(call.folder("exports")).read())
