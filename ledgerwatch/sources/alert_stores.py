"""Alert stores for the streaming rules, backed by Parquet or a JDBC database.

Transaction alerts are written once. Daily customer alerts get a new version whenever the day's
data changes; the latest version supersedes earlier ones and may mark the alert as withdrawn.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.operators.alerts import sorted_by_time
from ledgerwatch.operators.frames import greatest_per_key, union_all
from ledgerwatch.operators.lookup import LookupTable
from ledgerwatch.schemas import ALERT_DETAIL, ALERT_VERSION, LONG, record
from ledgerwatch.sources.archive import quote_table_name
from ledgerwatch.sources.database import DatabaseView
from ledgerwatch.sources.parquet import empty_dataframe
from ledgerwatch.sources.stores import BatchLog, BatchSink, MergingTable
from ledgerwatch.vocabulary import DAILY_RULES

DATABASE_ROW = record(
    ALERT_VERSION, batch_id=LONG, attempt=LONG, row_no=LONG, shard=LONG
)
DATABASE_TIMEOUT_SECONDS = 15
DATABASE_CONNECTIONS = 16
DATABASE_SHARDS = 1024

_DAILY_ALERT_KEY = ("fraud_type", "customer_id", "txn_date")


class AlertStore(Protocol):
    """Storage interface for alerts raised by the streaming rules."""

    def sink(self, rule: str) -> BatchSink:
        """Return the sink for ``schemas.ALERT_VERSION`` rows from the single stream that applies ``rule``."""

    def log(self) -> DataFrame:
        """Return the audit log: every version of every alert, with its ``batch_id``."""

    def current(self) -> DataFrame:
        """Return the active alerts as ``schemas.ALERT_DETAIL`` rows."""


@dataclass(frozen=True)
class FolderAlertStore:
    """Parquet alert store partitioned by rule and batch. Old batches are compacted into time-sorted files.

    If ``view`` is set, active alerts are exposed as a catalog view with that name. The view references
    only committed files and is replaced after every write, so it never exposes a partial write.
    """

    folder: Folder
    view: str = ""
    _publishing: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def sink(self, rule: str) -> BatchSink:
        return (
            _PublishingSink(self._table(rule), self.publish_view)
            if self.view
            else self._table(rule)
        )

    def compact(self) -> None:
        """Compact all batches now. On failure, readers continue to use the existing files."""
        for rule in self._rules():
            self._table(rule).fold()
        if self.view:
            self.publish_view()

    def publish_view(self) -> None:
        columns = ", ".join(ALERT_VERSION.names)
        null_columns = ", ".join(
            f"CAST(NULL AS {col.dataType.simpleString()}) AS {col.name}"
            for col in ALERT_VERSION
        )
        with self._publishing:
            sources = filter(None, map(self._current_as_sql, self._rules()))
            versions = " UNION ALL ".join(
                [
                    f"SELECT {null_columns}",
                    *[f"SELECT {columns} FROM {s}" for s in sources],
                ]
            )
            self.folder.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_table_name(self.view)} AS "
                f"SELECT {', '.join(ALERT_DETAIL.names)} FROM ({versions}) WHERE NOT is_withdrawn"
            )

    def log(self) -> DataFrame:
        logs = [
            BatchLog(self._folder_of(rule), ALERT_VERSION).read()
            for rule in self._rules()
        ]
        return union_all(logs or [self._nothing()])

    def current(self) -> DataFrame:
        tables = [self._table(rule).read() for rule in self._rules()]
        return _active_alerts(union_all(tables or [self._nothing()]))

    def _table(self, rule: str) -> MergingTable:
        merge = _latest_per_day if rule in DAILY_RULES else lambda versions: versions
        return MergingTable(
            self._folder_of(rule), ALERT_VERSION, merge, arrange=sorted_by_time
        )

    def _current_as_sql(self, rule: str) -> str | None:
        """Return a subquery for the latest version of each of the rule's alerts, or None if it has none."""
        changes_sql = self._table(rule).changes_as_sql()
        if changes_sql is None or rule not in DAILY_RULES:
            return changes_sql
        row_number_sql = "row_number() OVER (PARTITION BY customer_id, txn_date ORDER BY batch_id DESC)"
        return f"(SELECT * FROM (SELECT *, {row_number_sql} AS place FROM {changes_sql}) WHERE place = 1)"

    def _rules(self) -> list[str]:
        names = self.folder.children()
        return [
            name.removeprefix("rule=") for name in names if name.startswith("rule=")
        ]

    def _folder_of(self, rule: str) -> Folder:
        return self.folder / f"rule={rule}"

    def _nothing(self) -> DataFrame:
        return empty_dataframe(self.folder.spark, record(ALERT_VERSION, batch_id=LONG))


@dataclass(frozen=True)
class _PublishingSink:
    table: MergingTable
    publish: Callable[[], None]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write(rows, batch_id)
        self.publish()


@dataclass(frozen=True)
class DatabaseAlertStore:
    """An append-only ``table`` in an analytics database, written by the executors over JDBC.

    ``options`` are passed to Spark's JDBC connector and must include ``url``. A failed batch may leave
    a partial write, and a retried task may insert duplicates. Each row therefore carries a ``row_no``
    and the ``attempt`` that wrote it. Readers select each batch's latest attempt and deduplicate its
    rows. Reads are partitioned by ``shard``; the ``numPartitions`` option sets the number of parallel
    connections.

    If ``view`` is set, active alerts are exposed as a database view with that name.
    """

    spark: SparkSession
    table: str
    options: Mapping[str, str] = field(repr=False)
    view: str = ""

    def sink(self, rule: str) -> BatchSink:
        # Create the table before the streams start, so their first batches don't race to create it.
        self._save(empty_dataframe(self.spark, DATABASE_ROW), "ignore")
        if self.view:
            self._create_view()
        return self

    def write(self, rows: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast(LONG),
            "attempt": F.lit(time.time_ns()),
            "row_no": F.monotonically_increasing_id(),
            "shard": F.floor(F.rand(seed=batch_id) * DATABASE_SHARDS),
        }
        alerts_df = checkpointed(
            rows.select(*ALERT_VERSION.names).withColumns(metadata_columns)
        )
        if not alerts_df.isEmpty():
            self._save(alerts_df, "append")

    def log(self) -> DataFrame:
        partition_options = {
            "partitionColumn": "shard",
            "lowerBound": 0,
            "upperBound": DATABASE_SHARDS,
        }
        # The table keeps growing, so checkpoint one read to give both sides of the join the same snapshot.
        raw_df = checkpointed(
            self.spark.read.format("jdbc")
            .options(**partition_options | self._options)
            .load()
        )
        latest_df = raw_df.groupBy("fraud_type", "batch_id").agg(
            F.max("attempt").alias("attempt")
        )
        deduped_df = (
            LookupTable(latest_df, *latest_df.columns)
            .attach(raw_df)
            .dropDuplicates([*latest_df.columns, "row_no"])
        )
        return deduped_df.select(*ALERT_VERSION.names, "batch_id")

    def current(self) -> DataFrame:
        log_df = self.log()
        is_daily = F.col("fraud_type").isin(*DAILY_RULES)
        return _active_alerts(
            log_df.where(~is_daily).unionByName(_latest_per_day(log_df.where(is_daily)))
        )

    def _create_view(self) -> None:
        """Create a database view equivalent to `current`. Avoids window functions, which some databases lack."""
        view = DatabaseView(self.spark, self.view, self._options)
        rule, batch, attempt, withdrawn = map(
            view.quoted, ("fraud_type", "batch_id", "attempt", "is_withdrawn")
        )

        def select_list(*names: str) -> str:
            return ", ".join(f"a.{name}" for name in map(view.quoted, names))

        def join_condition(*names: str) -> str:
            return " AND ".join(
                f"a.{name} = b.{name}" for name in map(view.quoted, names)
            )

        raw_sql = f"(SELECT {', '.join(map(view.comparable, DATABASE_ROW))} FROM {self.table})"
        latest_sql = f"(SELECT {rule}, {batch}, MAX({attempt}) AS {attempt} FROM {raw_sql} w GROUP BY {rule}, {batch})"
        log_sql = (
            f"(SELECT DISTINCT {select_list(*ALERT_VERSION.names, 'batch_id', 'row_no')} "
            f"FROM {raw_sql} a JOIN {latest_sql} b ON {join_condition('fraud_type', 'batch_id', 'attempt')})"
        )
        newer_versions_sql = (
            f"SELECT 1 FROM {log_sql} b WHERE b.{rule} IN ({', '.join(map(repr, DAILY_RULES))}) "
            f"AND {join_condition(*_DAILY_ALERT_KEY)} AND b.{batch} > a.{batch}"
        )
        view.create(
            f"SELECT {select_list(*ALERT_DETAIL.names)} FROM {log_sql} a "
            f"WHERE NOT a.{withdrawn} AND NOT EXISTS ({newer_versions_sql})"
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._options).mode(mode).save()

    @property
    def _options(self) -> dict[str, object]:
        defaults = {
            "queryTimeout": DATABASE_TIMEOUT_SECONDS,
            "numPartitions": DATABASE_CONNECTIONS,
        }
        return {"dbtable": self.table, **defaults, **self.options}


def _latest_per_day(versions: DataFrame) -> DataFrame:
    return greatest_per_key(versions, _DAILY_ALERT_KEY, ["batch_id"])


def _active_alerts(versions: DataFrame) -> DataFrame:
    return versions.where(~F.col("is_withdrawn")).select(*ALERT_DETAIL.names)
