"""End-to-end tests for the CLI commands and settings."""

import pytest

from ledgerwatch.cli.parser import build_parser, load_settings, main
from ledgerwatch.jobs.alert_refresh import LedgerAlerts
from ledgerwatch.jobs.corrections import Ledger
from ledgerwatch.operators.transactions import normalize
from ledgerwatch.schemas import HISTORY, RAW_PAYLOAD
from ledgerwatch.settings import TriggerConfig
from ledgerwatch.sources.archive import DATE_PARTITION_COLUMNS, Archive
from tests.compare import assert_rows_equal
from tests.rows import (
    append_parquet_file,
    time_after_start,
    collect_column,
    create_df,
    txn,
)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its ``--output`` as a DataFrame."""

    def run(*args):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        main([*map(str, args), "--output", str(output_path)])
        return spark.read.parquet(str(output_path))

    return run


def command(*args) -> None:
    main(list(map(str, args)))


def write_export(path, *records: dict):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            ",".join(cells)
            for cells in [RAW_PAYLOAD.names, *(row.values() for row in records)]
        )
    )
    return path


def parse_settings(*args):
    return load_settings(
        build_parser().parse_args(["detect", "--root", "unused", *map(str, args)])
    )


def test_pipeline_ingests_each_export_exactly_once(result_of, tmp_path, caplog):
    options = ["--root", tmp_path / "bank", "--set", "limits.daily_count=2"]
    write_export(tmp_path / "exports" / "a.csv", txn(2e8), txn(""), txn())
    command("run", tmp_path / "exports", "--once", *options)
    write_export(tmp_path / "exports" / "b.csv", txn())
    for _ in range(2):
        command("run", tmp_path / "exports", "--once", *options)
    assert (
        "split: batch 0 took 3 rows" in caplog.text
        and "split: batch 2" not in caplog.text
    )
    tables = ("transaction_raw", "bank_transaction_invalid", "FRAUD_ALERTS")
    query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {table}) AS {table}" for table in tables
    )
    assert_rows_equal(result_of("sql", query, *options), [(4, 1, 2)])
    assert_rows_equal(
        result_of("show", "reconciliation", *options), [("2024-12-01", 4, 4, 3, 1, 0)]
    )
    assert_rows_equal(
        result_of("show", "verification", *options), [("2024-12-01", 4, True, True)]
    )
    assert collect_column(result_of("show", "quarantine", *options), "txn_hour") == [
        "00"
    ]
    assert collect_column(
        result_of("show", "quarantine-reasons", *options), "null_fields"
    ) == [["amount"]]
    cases = result_of("show", "new-cases", *options).select(
        "fraud_type", "transaction_count"
    )
    assert_rows_equal(cases, [("HIGH_AMOUNT", 1), ("HIGH_TRANSACTION_COUNT", 3)])
    row_counts = dict(result_of("reports", tmp_path / "reports", *options).collect())
    assert (len(row_counts), row_counts["multi_rule_customers"]) == (7, 1)


def test_stages_and_monitors_run_as_separate_jobs(result_of, tmp_path, odd_bank):
    settings_path = tmp_path / "bank.toml"
    settings_path.write_text(
        'partition_by_hour = false\n[names]\narchive_table = "a"\nquarantine_table = "q"'
    )
    options = ["--root", tmp_path / "bank", "--settings", settings_path]
    command(
        "load",
        write_export(tmp_path / "a.csv", txn(9e9), txn(-5.0), txn("")),
        "--once",
        *options,
    )
    command("baselines", f"{odd_bank}/bank_transactions.parquet", *options)
    for job in (
        ["archive"],
        ["split"],
        ["detect"],
        ["monitor", "quality", "daily-amounts", "deviations"],
    ):
        command(*job, "--once", *options)
    command("follow-cases", f"{odd_bank}/case_versions.parquet", "--once", *options)
    expected_counts = {
        "archive": 3,
        "alerts": 2,
        "quality": 2,
        "deviations": 1,
        "cases": 65,
    }
    expected_counts |= {"offset-gaps": 0, "key-drift": 6, "ingest-delays": 1}
    assert {
        table: result_of("show", table, *options).count() for table in expected_counts
    } == expected_counts
    assert collect_column(
        result_of("peek", "raw", "--messages", 1, *options), "partition_messages"
    ) == [3]
    command("compact", tmp_path / "bank/tables/a", "--into", tmp_path / "compacted")
    assert result_of("files", tmp_path / "compacted").first()[:3] == (
        "2024-12-01",
        3,
        1,
    )


def test_archive_maintenance_commands(spark, result_of, folder, tmp_path, capsys):
    archive = Archive(folder / "archive", DATE_PARTITION_COLUMNS)
    for _ in range(2):
        archive.append(
            normalize(create_df(spark, [txn(1.0), txn(2.0, time_after_start(days=1))]))
        )
    path = archive.folder.path
    command(
        "reload",
        path,
        write_export(tmp_path / "a.csv", txn(3e8, time_after_start(days=1))),
        tmp_path / "rejects",
    )
    command("compact", path)
    command("register", path, "looked_after")
    stdout = capsys.readouterr().out
    assert "1 dates rewritten" in stdout and "PARTITIONED BY (txn_date)" in stdout
    assert sorted(collect_column(spark.table("looked_after"), "amount")) == [
        1.0,
        1.0,
        3e8,
    ]
    assert collect_column(
        result_of("extract", path, "2024-12-02", "2024-12-02 09:00"), "amount"
    ) == [3e8]
    totals = result_of(
        "backfill", path, tmp_path / "backfill", "--rules", "SUSPICIOUS_AMOUNT"
    )
    assert_rows_equal(totals, [("SUSPICIOUS_AMOUNT", "HIGH", 1, 1)])


def test_merge_upserts_corrections(result_of, tmp_path):
    append_parquet_file(
        tmp_path / "history",
        [txn(transaction_id=txn_id) for txn_id in ("t1", "t2")],
        HISTORY,
    )
    corrections = write_export(
        tmp_path / "a.csv", txn(transaction_id="t2"), txn(transaction_id="t3")
    )
    origin_counts = result_of(
        "merge", tmp_path / "ledger", corrections, "--history", tmp_path / "history"
    )
    assert_rows_equal(origin_counts, [("history", 1), ("updated", 1), ("inserted", 1)])


def test_merge_updates_alerts_idempotently(folder, tmp_path):
    append_parquet_file(
        tmp_path / "history",
        [txn(2e8, transaction_id=txn_id) for txn_id in ("t1", "t2", "t3")],
        HISTORY,
    )
    amounts = {"t1": 5, "t2": 3e8, "t4": 4e8}
    corrections = write_export(
        tmp_path / "a.csv",
        *[txn(amount, transaction_id=txn_id) for txn_id, amount in amounts.items()],
    )
    merge_args = [
        "merge",
        tmp_path / "ledger",
        corrections,
        "--alerts",
        tmp_path / "alerts",
    ]
    command(*merge_args, "--history", tmp_path / "history")
    command(*merge_args)
    alerts = LedgerAlerts(Ledger(folder / "ledger"), folder / "alerts")
    expected_changes = [("t1", "withdrawn"), ("t2", "changed"), ("t4", "raised")]
    assert_rows_equal(
        alerts.trail().select("transaction_id", "change_kind"), expected_changes
    )
    assert_rows_equal(
        alerts.current().select("transaction_id", "value"),
        [("t2", 3e8), ("t3", 2e8), ("t4", 4e8)],
    )


def test_pipeline_exposes_cases_verdicts_scores_and_alert_view(
    spark, result_of, odd_bank, tmp_path
):
    overrides = [
        f"--set=names.{name}=served_{name}"
        for name in ("archive_table", "quarantine_table", "alert_view")
    ]
    options = ["--root", tmp_path / "bank", *overrides]
    history, labels = (
        f"{odd_bank}/{table}.parquet" for table in ("bank_transactions", "fraud_labels")
    )
    command(
        "run", write_export(tmp_path / "a.csv", txn(2e8), txn()), "--once", *options
    )
    command("train-live", history, labels, *options)
    for job in (
        ["open-cases"],
        ["score-live"],
        ["follow-verdicts", labels, "--history", history],
    ):
        command(*job, "--once", *options)
    assert collect_column(spark.sql("SELECT * FROM served_alert_view"), "amount") == [
        2e8
    ]
    assert [
        result_of("show", table, *options).count()
        for table in ("latest-cases", "scores", "set-aside")
    ] == [1, 2, 0]
    assert "CONFIRMED" in collect_column(
        result_of("show", "judged-cases", *options), "investigation_status"
    )


def test_score_requires_trained_model(result_of, odd_bank, tmp_path):
    score_args = [
        "score",
        f"{odd_bank}/bank_transactions.parquet",
        tmp_path,
        "--since",
        "2024-12-24",
    ]
    with pytest.raises(FileNotFoundError):
        result_of(*score_args)
    scores_df = result_of(*score_args, "--labels", f"{odd_bank}/fraud_labels.parquet")
    assert_rows_equal(result_of(*score_args), scores_df)


def test_queries_are_listed_and_run_by_name(spark, odd_bank, capsys):
    command("queries")
    command("query", "top_alerted_customers", odd_bank, "--rows", 2)
    stdout = capsys.readouterr().out
    assert (
        "Report the ten customers with the most alerts" in stdout and "|busy" in stdout
    )


def test_query_accepts_parameters_and_limit_overrides(result_of, odd_bank):
    date_range_args = ["--param", "first=2024-05-01", "--param", "last=2024-05-02"]
    days = collect_column(
        result_of("query", "alert_volume_spikes", odd_bank, *date_range_args),
        "alert_date",
    )
    assert set(map(str, days)) == {"2024-05-01", "2024-05-02"}
    alerts = result_of(
        "query",
        "suspicious_daily_amount_alerts",
        odd_bank,
        "--set",
        "limits.daily_total=1e9",
    )
    assert min(collect_column(alerts, "total_amount")) > 1e9


def test_query_describes_parameters_and_rejects_unknown_ones(capsys):
    command("describe", "recent_case_report")
    assert "--param as_of=VALUE (default: 2024-09-30)" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="has no parameter since"):
        command("query", "recent_case_report", "unused", "--param", "since=2024-01-01")


def test_default_streaming_triggers():
    triggers = parse_settings().paces
    assert (triggers.archive, triggers.split) == (
        TriggerConfig(30, 5000),
        TriggerConfig(30, 5000),
    )
    assert (triggers.amount_rule, triggers.quarantine, triggers.count_rule) == (
        TriggerConfig(20),
        TriggerConfig(30),
        TriggerConfig(60),
    )


def test_set_overrides_settings_file_and_once_keeps_only_batch_limits(tmp_path):
    # The broker address and password are dummy values.
    lines = [
        "[limits]",
        "amount = 5",
        "daily_count = 7",
        "[paces.split]",
        "max_messages = 9",
    ]
    lines += ["[kafka]", 'kafka.bootstrap.servers = "broker.invalid:9092"']
    (tmp_path / "bank.toml").write_text("\n".join(lines))
    overrides = [
        "limits.amount=6e7",
        "lateness_days=3",
        "alert_database.password=made-up",
    ]
    override_args = [f"--set={setting}" for setting in overrides]
    settings = parse_settings(
        "--settings", tmp_path / "bank.toml", "--once", *override_args
    )
    assert (
        settings.limits.amount,
        settings.limits.daily_count,
        settings.lateness_days,
    ) == (6e7, 7, 3)
    assert (settings.paces.split, settings.paces.archive) == (
        TriggerConfig(None, 9),
        TriggerConfig(),
    )
    assert settings.kafka == {"kafka.bootstrap.servers": "broker.invalid:9092"}
    assert settings.alert_database == {"password": "made-up"} and "made-up" not in repr(
        settings
    )


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [
        ("limits.amuont=5", "unknown setting amuont"),
        ("limits.amount=much", "amount must be a number"),
        ("limits=5", "must be a section"),
        ("paces.split.max_messages=-1", "must not be negative"),
        ("lateness_days=3 days", "must be a positive number"),
        ("lateness_days", "is not NAME=VALUE"),
    ],
)
def test_invalid_setting_fails_fast(setting, complaint, capsys):
    with pytest.raises(SystemExit):
        command("detect", "--root", "unused", "--set", setting)
    assert complaint in capsys.readouterr().err
