"""The arguments of each command, and the program's entry point."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any

import ledgerwatch
from ledgerwatch.cli import commands
from ledgerwatch.jobs.backfill import LIVE_RULES
from ledgerwatch.jobs.monitors import MONITORS
from ledgerwatch.plans.catalog import named_queries
from ledgerwatch.settings import ALL_AVAILABLE_NOW, Settings, apply_overrides
from ledgerwatch.vocabulary import ALL_RULES

Command = Callable[[commands.Call], None]
AddCommand = Callable[..., ArgumentParser]

_ROOT_HELP = "the folder with the system's tables, checkpoints and folder topics"
_EXPORTS_HELP = "a CSV file, or a folder of them"
_HISTORY_HELP = "a Parquet table of transactions"

_REPEATABLE = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises, so the process ends with an error."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        settings = load_settings(options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(ledgerwatch.__name__).setLevel(logging.INFO)
    options.action(commands.Call(options, settings))


def load_settings(options: Namespace) -> Settings:
    """The defaults, then the settings file, then each ``--set``."""
    settings = Settings(paces=ALL_AVAILABLE_NOW) if options.once else Settings()
    from_file = (
        [tomllib.loads(options.settings.read_text("utf-8"))] if options.settings else []
    )
    for changes in (*from_file, *options.set):
        settings = apply_overrides(settings, changes)
    return (
        replace(settings, paces=settings.paces.draining()) if options.once else settings
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerwatch", description=ledgerwatch.__doc__)
    parser.add_argument("--version", action="version", version=ledgerwatch.__version__)
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        purpose = inspect.getdoc(action)
        command = choices.add_parser(
            action.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        command.set_defaults(action=action, once=False)
        for add_options in (*option_groups, _settings_options):
            add_options(command)
        return command

    _add_stream_commands(add)
    _add_alert_commands(add)
    _add_archive_commands(add)
    _add_query_commands(add)
    return parser


def _add_stream_commands(add: AddCommand) -> None:
    add(commands.run, _stream_options).add_argument("exports", help=_EXPORTS_HELP)
    add(commands.load, _stream_options).add_argument("exports", help=_EXPORTS_HELP)
    add(commands.archive, _stream_options)
    add(commands.split, _stream_options)
    add(commands.detect, _stream_options)
    add(commands.monitor, _stream_options).add_argument(
        "monitors", nargs="+", choices=MONITORS
    )
    add(commands.follow_cases, _stream_options).add_argument(
        "versions", help="a folder of Parquet files"
    )
    add(commands.baselines, _root_option).add_argument(
        "history", help=f"{_HISTORY_HELP}, or an archive"
    )
    add(commands.open_cases, _stream_options)
    add(commands.score_live, _stream_options)

    verdicts = add(commands.follow_verdicts, _stream_options)
    verdicts.add_argument("labels", help="a folder of Parquet files")
    verdicts.add_argument(
        "--history", help=f"{_HISTORY_HELP} to open the cases from, on the first run"
    )

    train = add(commands.train_live, _root_option)
    train.add_argument("history", help=f"{_HISTORY_HELP}, or an archive")
    train.add_argument("labels", help="a Parquet table of verdicts to learn from")

    peek = add(commands.peek, _root_option, _result_options)
    peek.add_argument("topics", nargs="+", choices=commands.TOPICS)
    peek.add_argument(
        "--messages", type=int, default=10, help="how many of each partition"
    )

    add(commands.show, _root_option, _result_options).add_argument(
        "table", choices=commands.VIEWS | MONITORS
    )
    add(commands.sql, _root_option, _result_options).add_argument("statement")


def _add_alert_commands(add: AddCommand) -> None:
    reports = add(commands.reports, _result_options)
    source = reports.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help=_ROOT_HELP)
    source.add_argument("--alerts", help="a Parquet table of alerts")
    reports.add_argument(
        "target", help="the folder that gets a new edition of the reports"
    )

    backfill = add(commands.backfill, _result_options)
    backfill.add_argument("history", help=f"{_HISTORY_HELP}, or an archive")
    backfill.add_argument(
        "target", help="the folder of the quarantine and the alert table"
    )
    backfill.add_argument("--rules", nargs="+", choices=ALL_RULES, default=LIVE_RULES)

    score = add(commands.score, _result_options)
    score.add_argument("history", help=_HISTORY_HELP)
    score.add_argument("models", help="the folder of the saved models")
    score.add_argument(
        "--since", type=date.fromisoformat, required=True, help="the first day to score"
    )
    score.add_argument("--labels", help="a Parquet table of verdicts to learn from")


def _add_query_commands(add: AddCommand) -> None:
    add(commands.queries)
    add(commands.describe, _query_argument)

    query = add(commands.query, _query_argument, _result_options)
    query.add_argument("data", help="the folder with the bank's tables")
    query.add_argument(
        "--param",
        type=_setting,
        help="one parameter, such as last=2025-01-31",
        **_REPEATABLE,
    )


def _add_archive_commands(add: AddCommand) -> None:
    add(commands.register, _archive_argument).add_argument(
        "table", help="the name in the catalog"
    )
    add(commands.files, _archive_argument, _result_options)

    compact = add(commands.compact, _archive_argument)
    compact.add_argument(
        "--into",
        help="another archive to keep the large files in; a stream's needs one",
    )

    reload = add(commands.reload, _archive_argument)
    reload.add_argument("exports", help=_EXPORTS_HELP)
    reload.add_argument("rejects", help="the folder for records without a valid time")

    extract = add(commands.extract, _archive_argument, _result_options)
    extract.add_argument(
        "start", type=datetime.fromisoformat, help="the first moment, in UTC"
    )
    extract.add_argument(
        "end", type=datetime.fromisoformat, help="the first moment to leave out"
    )

    merge = add(commands.merge, _result_options)
    merge.add_argument("ledger", help="the folder of the table")
    merge.add_argument("exports", help=_EXPORTS_HELP)
    merge.add_argument("--history", help=f"{_HISTORY_HELP} to start the table from")
    merge.add_argument(
        "--alerts",
        help="a folder in which to keep the table's alerts; give it from the start",
    )


def _root_option(command: ArgumentParser) -> None:
    command.add_argument("--root", required=True, help=_ROOT_HELP)


def _stream_options(command: ArgumentParser) -> None:
    _root_option(command)
    command.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )


def _archive_argument(command: ArgumentParser) -> None:
    command.add_argument("archive", help="the folder of an archive or a quarantine")


def _query_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the queries command"
    )


def _result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )


def _settings_options(command: ArgumentParser) -> None:
    command.add_argument("--settings", type=Path, help="a TOML file of settings")
    command.add_argument(
        "--set",
        type=_setting,
        help="one setting, such as limits.amount=5e7",
        **_REPEATABLE,
    )
    command.add_argument("--conf", type=_pair, help="one Spark setting", **_REPEATABLE)


def _pair(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _setting(text: str) -> dict[str, Any]:
    """A line of TOML, in which text needs no quotes."""
    name, value = _pair(text)
    try:
        return tomllib.loads(text)
    except tomllib.TOMLDecodeError:
        return tomllib.loads(f"{name}='''{value}'''")
