"""Streaming tests for micro-batch boundaries, restarts, failures and late data."""

import shutil
from datetime import UTC, datetime
from time import sleep
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerwatch import vocabulary as words
from ledgerwatch.functions.times import DAY
from ledgerwatch.jobs import monitors
from ledgerwatch.jobs.system import System
from ledgerwatch.plans import cases as case_plans
from ledgerwatch.plans import ingest, learning, live, sql, topics
from ledgerwatch.plans.scratch import (
    run_monitor_in_chunks,
    scratch_catalog_names,
    scratch_system,
)
from ledgerwatch.schemas import CASE_VERSION, LABEL
from ledgerwatch.session import preferring
from ledgerwatch.settings import (
    AVAILABLE_NOW,
    ALL_AVAILABLE_NOW,
    Limits,
    TriggerConfig,
    Paces,
    Settings,
)
from ledgerwatch.sources.stores import BatchLog
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming import detection
from ledgerwatch.streaming.cases import JudgedCases, LiveCases
from ledgerwatch.streaming.drills import FailOnceSink
from ledgerwatch.streaming.health import HealthLog
from ledgerwatch.streaming.runner import run_streams
from ledgerwatch.streaming.tables import CaseTable, DailyCloseTable
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.rows import (
    MILLION,
    START_TIME,
    Producer,
    append_parquet_file,
    time_after_start,
    collect_column,
    list_data_files,
    create_df,
    raw_payload,
    txn,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_messages=1)


@pytest.fixture
def raw(folder) -> Producer:
    return Producer(folder / "raw", raw_payload)


@pytest.fixture
def clean(folder) -> Producer:
    return Producer(folder / "clean")


def create_system(folder, producers: dict, **overrides) -> System:
    """Create a system with a daily limit of two transactions and isolated catalog names."""
    defaults = {
        "paces": ALL_AVAILABLE_NOW,
        "limits": Limits(daily_count=2),
        "names": scratch_catalog_names(folder),
    }
    input_topics = {name: producer.topic for name, producer in producers.items()}
    return System(folder / "system", Settings(**defaults | overrides), **input_topics)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.mark.parametrize(
    ("make_monitor", "statement"),
    [
        (monitors.quality, live.STREAM_QUALITY_ALERTS_SQL),
        (monitors.unique, ingest.STREAM_DEDUPE_MESSAGES_SQL),
        (monitors.velocity, live.STREAM_VELOCITY_WINDOWS_SQL),
        (monitors.sessions, live.STREAM_ACTIVITY_SESSIONS_SQL),
        (monitors.daily_close, live.STREAM_DAILY_CLOSE_SQL),
        (monitors.throughput, topics.STREAM_TOPIC_THROUGHPUT_SQL),
    ],
    ids=["quality", "unique", "velocity", "sessions", "daily_close", "throughput"],
)
def test_out_of_order_batches_match_reference_sql(
    spark, odd_bank, make_monitor, statement
):
    monitor = make_monitor(scratch_system(spark, odd_bank, "raw", "clean", "invalid"))
    batches = []
    run_streams(
        monitor.stream(ONE_FILE_PER_BATCH),
        watcher=lambda _, completed: batches.extend(completed),
    )
    assert len(batches) == 3
    assert_matches_sql(monitor.read().drop("batch_id"), odd_bank, statement)


def test_recent_amount_state_persists_across_batches(spark, odd_bank):
    alerts_df = run_monitor_in_chunks(spark, odd_bank, monitors.patterns, instalments=6)
    assert_matches_sql(
        alerts_df.drop("batch_id"), odd_bank, live.STREAM_PATTERN_ANOMALIES_SQL
    )


def test_fraud_job_emits_both_alert_types_with_processing_time_on_count_alerts(
    spark, odd_bank
):
    started_at = utc_now()
    alerts_df = live.detect_fraud_stream(spark, odd_bank)
    is_count_alert = F.col("fraud_type") == words.HIGH_TRANSACTION_COUNT
    timestamps = collect_column(alerts_df.where(is_count_alert), "fraud_timestamp")
    assert timestamps and all(
        started_at <= datetime.fromisoformat(ts) <= utc_now() for ts in timestamps
    )
    masked_df = alerts_df.withColumn(
        "fraud_timestamp", F.when(~is_count_alert, F.col("fraud_timestamp"))
    )
    assert_matches_sql(masked_df, odd_bank, live.LIVE_ALERTS_WITHOUT_CLOCK_SQL)


def test_count_alert_versions_increase_to_final_count(spark, odd_bank):
    versions_pdf = (
        live.stream_count_alert_updates(spark, odd_bank)
        .orderBy("batch_id")
        .toArrow()
        .to_pandas()
    )
    by_alert = versions_pdf.groupby(["customer_id", "txn_date", "fraud_type"])
    assert (
        by_alert.size().max() > 1
        and (by_alert["transaction_count"].diff().dropna() > 0).all()
    )
    assert (by_alert["fraud_timestamp"].nunique() == by_alert.size()).all()
    final_counts = [
        (*key, count) for key, count in by_alert["transaction_count"].last().items()
    ]
    assert_rows_equal(
        final_counts, run_sql(odd_bank, live.RESUME_COUNT_RULE_AFTER_STOP_SQL)[1]
    )


def test_fraud_job_quarantines_all_invalid_messages(spark, odd_bank):
    system = scratch_system(spark, odd_bank, "clean", "invalid")
    system.run(*system.detecting())
    statement = f"WITH {sql.INVALID} SELECT {sql.ARCHIVE_COLUMNS} FROM invalid"
    assert_matches_sql(system.quarantine.read(), odd_bank, statement)


def test_amount_and_count_rules_write_to_same_jdbc_table(folder, clean):
    # Spark bundles embedded Derby, so no database server is needed.
    jdbc_options = {"url": f"jdbc:derby:memory:{folder.name};create=true"}
    system = create_system(folder, {"clean": clean}, alert_database=jdbc_options)
    for amounts, expected_types in (
        ([5.0], []),
        ([6.0, 2e8], [words.HIGH_AMOUNT, words.HIGH_TRANSACTION_COUNT]),
    ):
        clean.send(*map(txn, amounts))
        system.run(*system.detecting())
        assert (
            sorted(collect_column(system.alerts.current(), "fraud_type"))
            == expected_types
        )


def test_counts_persist_across_restarts_and_only_updated_days_are_rewritten(
    folder, clean
):
    system = create_system(
        folder, {"clean": clean}, paces=Paces.uniform(ONE_FILE_PER_BATCH)
    )
    for batches in ([[0, 0], [0], [0]], [[4], [5], [0]], []):
        for days in batches:
            clean.send(*[txn(time=time_after_start(days=day)) for day in days])
        system.run(*system.detecting())
    assert_rows_equal(
        system.alerts.log().select("batch_id", "transaction_count"),
        [(1, 3), (2, 4), (5, 5)],
    )
    assert collect_column(system.alerts.current(), "transaction_count") == [5]


def test_count_rule_with_allowed_lateness_counts_each_message_or_records_rejection_reason(
    folder, clean
):
    system = create_system(folder, {"clean": clean}, lateness_days=1)
    cutoff = time_after_start(days=2)
    runs = [
        (
            START_TIME,
            [
                START_TIME,
                time_after_start(hours=1),
                time_after_start(hours=1, seconds=1),
                "2037-01-01 00:00:00",
                "no time",
            ],
        ),
        (cutoff, [cutoff]),
        (cutoff, [START_TIME]),
        (
            time_after_start(days=2, microseconds=1),
            [START_TIME, time_after_start(days=1)],
        ),
    ]
    for received_at, event_times in runs:
        clean.send(
            *[txn(time=event_time) for event_time in event_times],
            received_at=received_at,
        )
        system.run(system.counting())
    assert collect_column(system.alerts.current(), "transaction_count") == [3]
    daily_counts = system.counted_days
    expected_rejections = [(2, "future"), (3, "future"), (4, "unusable"), (7, "late")]
    assert_rows_equal(
        daily_counts.set_aside.read().select("msg_offset", "outcome"),
        expected_rejections,
    )
    assert sorted(
        collect_column(
            daily_counts.read().where("outcome = 'counted'"), "transaction_count"
        )
    ) == [1, 1, 3]
    assert daily_counts.clock.read([3]).count() == 2


def test_live_case_ids_are_stable_across_updates_and_restarts(folder, clean):
    table, snapshots = LiveCases(folder / "cases"), []
    for records in (
        [txn(2e8), txn(2e8), txn(1.0)],
        [txn(1.0, time_after_start(hours=1))],
        [],
    ):
        clean.send(*records)
        run_streams(*table.streams(clean.topic, AVAILABLE_NOW, Limits(daily_count=2)))
        snapshots.append(
            {case.case_id: case.transaction_count for case in table.read().collect()}
        )
    assert [sorted(snapshot.values()) for snapshot in snapshots] == [
        [1, 1, 3],
        [1, 1, 4],
        [1, 1, 4],
    ]
    assert snapshots[0].keys() == snapshots[2].keys()


def test_live_case_reports_match_reference_sql(spark, bank):
    reports_df = case_plans.report_live_cases(spark, bank).drop("case_id")
    assert (
        assert_matches_sql(
            reports_df, bank, case_plans.LIVE_CASE_REPORTS_WITHOUT_IDS_SQL
        )
        > 10
    )


def test_newer_label_updates_case_status_and_stale_label_is_ignored(spark, folder):
    table = JudgedCases(folder / "cases")
    labels_dir = folder / "feed"
    table.open(
        create_df(
            spark, [txn(6e7, transaction_id=txn_id) for txn_id in ("a", "b", "b")]
        )
    )
    for txn_id, is_fraud, day, status in (
        ("a", 1, 2, "CONFIRMED"),
        ("a", 0, 3, "IN_REVIEW"),
        ("b", 0, 1, "DISMISSED"),
    ):
        stale_label = {"transaction_id": "a", "is_fraud": 1, "labelled_at": START_TIME}
        label = {
            "transaction_id": txn_id,
            "is_fraud": is_fraud,
            "labelled_at": time_after_start(days=day),
        }
        append_parquet_file(labels_dir.path, [label, stale_label], LABEL)
        run_streams(table.stream(labels_dir, AVAILABLE_NOW))
        assert_rows_equal(
            table.read().select("covered_ids", "investigation_status"), [(2, status)]
        )


def test_live_scores_cover_all_usable_messages_and_match_fraud_rate(spark, bank):
    scores = {
        row[:2]: row.fraud_score
        for row in learning.score_live_transactions(spark, bank).collect()
    }
    segment_expr = "hour(txn_time) // 6, amount > 1e8"
    _, history = run_sql(
        bank,
        f"""WITH {sql.USABLE}, {sql.VERDICTS}
        SELECT ({segment_expr}), count(*), avg(verdict) FROM usable JOIN verdicts USING (transaction_id) GROUP BY 1""",
    )
    _, messages = run_sql(
        bank,
        f"""WITH {sql.LIVE}
        SELECT ({segment_expr}), list((partition_no, msg_offset)) FROM live WHERE {sql.IS_CLEAN} GROUP BY 1""",
    )
    assert scores.keys() == {
        message_id for _, message_ids in messages for message_id in message_ids
    }
    for segment, labelled_count, fraud_rate in history:
        segment_scores = [
            scores[message_id] for message_id in dict(messages).get(segment, [])
        ]
        if (sample_size := min(labelled_count, len(segment_scores))) >= 50:
            assert sum(segment_scores) / len(segment_scores) == pytest.approx(
                fraud_rate, abs=0.05 + sample_size**-0.5
            )


def test_slow_watcher_receives_every_batch(spark, folder, clean):
    batch_ids = []

    def record_and_block(stream, batches) -> None:
        batch_ids.extend(batch.batchId for batch in batches)
        for query in spark.streams.active:
            query.awaitTermination()

    for _ in range(12):
        clean.send(txn())
    stream = detection.amount_rule_stream(
        clean.topic,
        Mock(write=lambda *_: sleep(0.2)),
        folder / "at",
        ONE_FILE_PER_BATCH,
    )
    with preferring(spark, {"spark.sql.streaming.numRecentProgressUpdates": "5"}):
        run_streams(stream, watcher=record_and_block)
    assert batch_ids == list(range(12))


@pytest.mark.parametrize(
    ("make_monitor", "windows"), [(monitors.daily_amounts, 1), (monitors.velocity, 2)]
)
def test_monitors_evict_state_after_allowed_lateness_but_keep_alerts(
    folder, clean, make_monitor, windows
):
    system = create_system(
        folder, {"clean": clean}, lateness_days=1, records_health=True
    )
    monitor = make_monitor(system)
    for day, records in (
        (0, [txn(2e8)] * 11),
        (9, [txn(time=time_after_start(days=9))]),
        (9, [txn(2e8)]),
    ):
        clean.send(*records, received_at=time_after_start(days=day))
        system.run(monitor.stream(AVAILABLE_NOW))
    assert collect_column(monitor.read(), "transaction_count") == [11] * windows
    assert (
        system.health.read().orderBy(F.desc("batch_id")).first().state_rows == windows
    )


@pytest.mark.parametrize(
    ("make_monitor", "windows"), [(monitors.daily_amounts, 1), (monitors.velocity, 2)]
)
def test_future_dated_events_raise_alerts_without_making_other_events_late(
    folder, clean, make_monitor, windows
):
    system = create_system(folder, {"clean": clean}, lateness_days=1)
    monitor = make_monitor(system)
    future_txns = [
        txn(2e8, time_after_start(hours=2), "two hours fast"),
        txn(2e8, time_after_start(days=900), "years fast"),
    ]
    for records in (
        future_txns,
        [txn(customer="between", amount=1, time="no time")],
        [txn(2e8, customer="on time")],
    ):
        clean.send(*records * 11)
        system.run(monitor.stream(AVAILABLE_NOW))
    expected_customers = ["on time", "two hours fast", "years fast"]
    assert sorted(collect_column(monitor.read(), "customer_id")) == sorted(
        expected_customers * windows
    )


def test_deduplicates_within_allowed_lateness_without_dropping_old_transactions(
    folder, clean
):
    monitor = monitors.unique(create_system(folder, {"clean": clean}, lateness_days=1))
    for event_times in (
        [START_TIME, START_TIME],
        [START_TIME, "1970-01-01 00:00:00", "no time"],
    ):
        clean.send(*[txn(time=event_time) for event_time in event_times])
        run_streams(monitor.stream(AVAILABLE_NOW))
    assert sorted(collect_column(monitor.read(), "txn_timestamp")) == [
        "1970-01-01 00:00:00",
        str(START_TIME),
        "no time",
    ]


def test_deduplication_state_expires_after_allowed_lateness(folder, clean):
    system = create_system(
        folder, {"clean": clean}, lateness_days=1 / DAY, records_health=True
    )
    monitor = monitors.unique(system)
    for delay_seconds, amounts in ((0, [1, 2, 3]), (3.1, [1])):
        sleep(delay_seconds)
        clean.send(*map(txn, amounts))
        system.run(monitor.stream(AVAILABLE_NOW))
    assert sorted(collect_column(monitor.read(), "amount")) == [1, 1, 2, 3]
    assert system.health.read().orderBy(F.desc("batch_id")).first().state_rows == 2


@pytest.mark.parametrize(
    "make_stream", [detection.count_rule_stream, detection.daily_amount_stream]
)
def test_batch_replayed_after_failed_write_is_counted_once(folder, clean, make_stream):
    store = create_system(folder, {}).alerts
    sink = FailOnceSink(store.sink(words.SUSPICIOUS_AMOUNT), batch_id=1)
    limits = Limits(daily_count=0)
    for _ in range(3):
        clean.send(txn(2e8))
    with pytest.raises(StreamingQueryException, match="did not confirm batch 1"):
        run_streams(
            make_stream(
                clean.topic, sink, folder / "checkpoint", ONE_FILE_PER_BATCH, limits
            )
        )
    run_streams(
        make_stream(
            clean.topic, sink, folder / "checkpoint", ONE_FILE_PER_BATCH, limits
        )
    )
    assert_rows_equal(
        store.log().select("batch_id", "transaction_count"), [(0, 1), (1, 2), (2, 3)]
    )


def test_replayed_batch_is_excluded_from_its_own_history(folder, clean):
    alert_log = BatchLog(folder / "alerts", detection.PATTERN_ALERT)
    sink = FailOnceSink(alert_log, batch_id=1)
    clean.send(*map(txn, [100.0, 110.0] * 4))
    clean.send(txn(100.0), txn(110.0))
    clean.send(txn(500.0))
    with pytest.raises(StreamingQueryException):
        run_streams(
            detection.pattern_stream(
                clean.topic, sink, folder / "checkpoint", ONE_FILE_PER_BATCH
            )
        )
    run_streams(
        detection.pattern_stream(
            clean.topic, sink, folder / "checkpoint", ONE_FILE_PER_BATCH
        )
    )
    assert_rows_equal(
        alert_log.read().select("amount", "history_sd"), [(500.0, (250 / 9) ** 0.5)]
    )


def test_lost_checkpoint_raises_instead_of_silently_dropping_alerts(folder, clean):
    sink = create_system(folder, {}).alerts.sink(words.HIGH_AMOUNT)
    clean.send(txn(2e8))
    run_streams(
        detection.amount_rule_stream(
            clean.topic, sink, folder / "checkpoint", AVAILABLE_NOW
        )
    )
    with pytest.raises(
        StreamingQueryException, match="written from another checkpoint"
    ):
        run_streams(
            detection.amount_rule_stream(
                clean.topic, sink, folder / "new_checkpoint", AVAILABLE_NOW
            )
        )


def test_daily_amount_alert_is_raised_updated_retracted_and_raised_again(folder, clean):
    monitor = monitors.daily_amounts(create_system(folder, {"clean": clean}))
    for millions, expected_totals in (
        (60, []),
        (60, [120e6]),
        (5, [125e6]),
        (-25, []),
        (1, [101e6]),
    ):
        clean.send(txn(millions * MILLION))
        run_streams(monitor.stream(AVAILABLE_NOW))
        assert collect_column(monitor.read(), "total_amount") == expected_totals


def test_deduplicates_across_restarts_regardless_of_amount_format(folder, clean):
    monitor = monitors.unique(create_system(folder, {"clean": clean}))
    for amounts in (["5", "-0.0", "NaN", "n/a"], ["5.0", "0", "nan", None, "6"]):
        clean.send(*map(txn, amounts))
        run_streams(monitor.stream(AVAILABLE_NOW))
    assert_rows_equal(
        monitor.read().select("amount"),
        [(5.0,), (0.0,), (float("nan"),), (None,), (6.0,)],
    )


def test_message_arriving_at_daily_cutoff_is_recorded_as_late(folder, clean):
    table = DailyCloseTable(folder / "totals", folder / "late")
    clean.send(
        txn(1.0),
        txn(time="2037-01-01 00:00:00", customer="wild"),
        received_at=time_after_start(hours=47.999),
    )
    clean.send(txn(2.0), received_at=time_after_start(hours=48))
    run_streams(table.stream(clean.topic, ONE_FILE_PER_BATCH))
    assert_rows_equal(
        table.read().where("customer_id = 'c1'"),
        [("c1", START_TIME.date(), 1, 1.0, 1, False)],
    )
    assert collect_column(table.late_messages.read(), "amount") == [2.0]


def test_new_baselines_apply_from_next_batch(spark, folder, clean):
    system = create_system(folder, {"clean": clean})
    monitor = monitors.deviations(system)
    for baseline_amounts in ([100.0, 110.0], [490.0, 510.0]):
        monitors.store_baselines(
            system, create_df(spark, map(txn, baseline_amounts * 5))
        )
        clean.send(txn(500.0), txn(500.0, customer="unknown"))
        run_streams(monitor.stream(AVAILABLE_NOW))
    assert_rows_equal(monitor.read().select("customer_id", "batch_id"), [("c1", 0)])


def test_stale_case_version_is_ignored(folder):
    table = CaseTable(folder / "cases")
    versions_dir = folder / "feed"
    for version_no, status in ((1, words.OPEN), (3, None), (2, words.IN_REVIEW)):
        version = {
            "case_id": 1,
            "version_no": version_no,
            "investigation_status": status,
        }
        append_parquet_file(versions_dir.path, [version], CASE_VERSION)
        run_streams(table.stream(versions_dir, AVAILABLE_NOW))
    assert_rows_equal(
        table.read().select("version_no", "investigation_status"), [(3, None)]
    )


def test_archive_appends_across_restarts_and_ignores_uncommitted_files(
    spark, folder, raw
):
    system = create_system(folder, {"raw": raw})
    for hour in (0, 7):
        raw.send(txn(time=time_after_start(hours=hour)))
        system.run(system.archiving())
    data_file = min(list_data_files(system.archive.folder))
    shutil.copy(data_file, data_file.with_name("part-never-committed.parquet"))
    system.run(system.archiving())
    assert sorted(
        collect_column(spark.table(system.settings.names.archive_table), "txn_hour")
    ) == ["00", "07"]


def test_streaming_archive_table_is_repaired_only_at_startup_and_exposes_all_rows(
    spark, folder, raw
):
    system = create_system(
        folder, {"raw": raw}, paces=Paces.uniform(TriggerConfig(0.1))
    )
    system.archive.register = register_spy = Mock(wraps=system.archive.register)
    stream, counts = system.archiving(), []
    query = stream.start()
    try:
        for event_time in (
            START_TIME,
            START_TIME,
            time_after_start(hours=7),
            None,
            "it's\\${x} :a",
        ):
            raw.send(txn(time=event_time))
            query.processAllAvailable()
            stream.on_commit(query.recentProgress)
            counts.append(
                (
                    register_spy.call_count,
                    spark.table(system.settings.names.archive_table).count(),
                )
            )
    finally:
        query.stop()
    assert counts == [(1, row_count) for row_count in range(1, 6)]
    assert_rows_equal(
        spark.table(system.settings.names.archive_table), system.archive.read()
    )


def test_streams_tolerate_malformed_and_extreme_values(spark, folder, raw):
    # Synthetic edge cases: strings that are invalid as directory names, and extreme dates and amounts.
    event_times = [
        "20\x0024-12-01 1\x00",
        "._COPYING_",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    records = [
        txn(amount, event_time)
        for event_time in event_times
        for amount in ("", 1.7e308, -1.7e308, 5e-324)
    ] * 4
    system = create_system(folder, {"raw": raw})
    monitors.store_baselines(system, create_df(spark, records))
    all_monitors = [make_monitor(system) for make_monitor in monitors.MONITORS.values()]
    raw.send(*records)
    system.run(system.archiving(), system.splitting())
    system.run(
        *system.detecting(),
        *[monitor.stream(AVAILABLE_NOW) for monitor in all_monitors],
    )
    assert sorted(collect_column(system.archive.read(), "txn_timestamp")) == sorted(
        event_times * 16
    )
    assert sorted(collect_column(system.quarantine.read(), "txn_timestamp")) == sorted(
        event_times * 4
    )
    assert collect_column(monitors.sessions(system).read(), "transaction_count") == [
        12,
        12,
    ]


def test_route_failure_stops_job_and_restart_writes_no_duplicates(
    folder, raw, tmp_path
):
    system = create_system(
        folder, {"raw": raw}, paces=Paces.uniform(TriggerConfig(0.1))
    )
    raw.send(txn(), txn(""))
    (tmp_path / "not_a_folder").touch()
    failing_system = System(
        system.root,
        system.settings,
        raw.topic,
        invalid=FolderTopic(folder / "not_a_folder"),
    )
    with pytest.raises(StreamingQueryException, match="DeliveryError"):
        failing_system.run(failing_system.archiving(), failing_system.splitting())
    assert folder.spark.streams.active == []
    system = create_system(folder, {"raw": raw})
    system.run(system.archiving(), system.splitting())
    assert_rows_equal(system.reconcile(), [("2024-12-01", 2, 2, 1, 1, 0)])


def test_running_streams_consume_new_messages_and_all_stop_when_one_stops(
    spark, folder, raw
):
    system = create_system(
        folder, {"raw": raw}, paces=Paces.uniform(TriggerConfig(0.1))
    )

    def send_message_then_stop(stream, batches) -> None:
        if stream.name == "amount_rule" and batches[-1].batchId == 0:
            raw.send(txn(3e8))
        elif stream.name == "amount_rule":
            spark.streams.active[0].stop()

    raw.send(txn(2e8))
    run_streams(system.splitting(), *system.detecting(), watcher=send_message_then_stop)
    assert spark.streams.active == []
    assert sorted(collect_column(system.alerts.current(), "amount")) == [2e8, 3e8]


def test_health_log_records_batch_size_backlog_state_rows_and_delay(folder, clean):
    system = create_system(
        folder,
        {"clean": clean},
        paces=Paces.uniform(ONE_FILE_PER_BATCH),
        records_health=True,
    )
    started_at = utc_now()
    for batches in (["ab", "bcd"], ["e"]):
        for customers in batches:
            clean.send(
                *[txn(customer=customer) for customer in customers],
                received_at=utc_now(),
            )
        restarted_system = System(system.root, system.settings, clean=clean.topic)
        restarted_system.run(restarted_system.detecting()[0])
    health_df = system.health.read()
    metrics_df = health_df.select(
        "batch_id", "input_rows", "backlog_messages", "state_rows"
    )
    assert_rows_equal(metrics_df, [(0, 2, 3, 2), (1, 3, 0, 4), (2, 1, 0, 5)])
    elapsed = (utc_now() - started_at).total_seconds()
    for batch in health_df.collect():
        assert 0 < batch.duration_ms / 1000 <= batch.max_delay_seconds < elapsed


def test_compaction_preserves_all_batches_when_health_logs_share_folder(folder, clean):
    system = create_system(folder, {"clean": clean})
    count_log, amount_log = (
        HealthLog(folder / "health", fold_every=2) for _ in range(2)
    )
    for size in (1, 2, 3):
        clean.send(*[txn()] * size)
        count_stream, amount_stream, _ = system.detecting()
        run_streams(count_stream, watcher=count_log.record)
        run_streams(amount_stream, watcher=amount_log.record)
    expected = [
        (name, size - 1, size, 0)
        for name in ("count_rule", "amount_rule")
        for size in (1, 2, 3)
    ]
    assert_rows_equal(
        count_log.read().select(
            "stream_name", "batch_id", "input_rows", "backlog_messages"
        ),
        expected,
    )
    assert len(count_log.read().inputFiles()) == 4


def test_health_metrics_account_for_all_messages_in_each_core_stream(spark, odd_bank):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}_messages)"
        for name in ("raw", "clean", "invalid")
    )
    [(n_raw, n_clean, n_invalid)] = run_sql(odd_bank, f"SELECT {count_subqueries}")[1]
    expected = dict(
        archive=n_raw,
        split=n_raw,
        amount_rule=n_clean,
        count_rule=n_clean,
        quarantine=n_invalid,
    )
    started_at = utc_now()
    health_df = topics.stream_health_metrics(spark, odd_bank)
    elapsed = (utc_now() - started_at).total_seconds()
    assert_rows_equal(
        health_df.groupBy("stream_name").sum("input_rows"), expected.items()
    )
    assert min(collect_column(health_df.groupBy("stream_name").count(), "count")) >= 3
    for batch in health_df.orderBy("batch_id").collect():
        expected[batch.stream_name] -= batch.input_rows
        assert batch.backlog_messages == expected[batch.stream_name]
        assert 0 < batch.delay_in_run_seconds < elapsed < batch.max_delay_seconds
