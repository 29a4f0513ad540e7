"""Tests for CSV export parsing against Python's csv module. The malformed lines are synthetic."""

import csv
import gzip
import json
import os
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwatch.operators import exports as operators
from ledgerwatch.operators.exports import export_messages, export_records
from ledgerwatch.schemas import CORE_FIELDS, EXPORT_LINE
from ledgerwatch.session import preferring
from ledgerwatch.settings import AVAILABLE_NOW
from ledgerwatch.sources.exports import ExportFiles, ExportTable
from ledgerwatch.sources.topics import FolderTopic
from ledgerwatch.streaming.ingest import load_stream
from ledgerwatch.streaming.runner import run_streams
from tests.compare import assert_rows_equal
from tests.rows import collect_column, create_df


def read_export_messages(folder) -> list[dict]:
    return [
        json.loads(payload)
        for payload in collect_column(
            export_messages(ExportFiles(folder).read()), "payload"
        )
    ]


def test_messages_match_python_csv_reader(folder, tmp_path):
    cells = ["", " ", "a", "a,b", '"', 'say "hi"', '","', "\\", "تهران", ",", "#x"]
    for name, quoting in (
        ("plain.csv", csv.QUOTE_MINIMAL),
        ("quoted.csv", csv.QUOTE_ALL),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, quoting=quoting).writerows(
                [["x", "y, z", ""], *product(cells, repeat=3)]
            )
    expected = []
    for path in tmp_path.iterdir():
        expected += csv.DictReader(path.read_text("utf-8").splitlines())
    assert sorted(read_export_messages(folder), key=str) == sorted(expected, key=str)


def test_columns_are_mapped_by_per_file_header(folder, tmp_path):
    (tmp_path / "a.csv").write_text(
        "transaction_id,amount,currency\nt1,,IRR\n\nt2\nt3,3,IRR,surplus\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"timestamp,Amount,transaction_id\r\nnow,4, t4\r\n")
    )
    (tmp_path / "only_header.csv").write_text("transaction_id,amount\n")
    assert_rows_equal(
        export_records(ExportFiles(folder).read()).select(*CORE_FIELDS),
        [
            ("t1", None, None, "", "IRR", None),
            ("t2", None, None, None, None, None),
            ("t3", None, None, "3", "IRR", None),
            (" t4", None, None, None, None, "now"),
        ],
    )


def test_duplicate_column_name_or_unbalanced_quote_drops_no_records(folder, tmp_path):
    (tmp_path / "a.csv").write_text('id,id,note\n1,2,"open\n3,4,5" nail\n')
    assert read_export_messages(folder) == [
        {"id": "1", "note": '"open'},
        {"id": "3", "note": '5" nail'},
    ]


def test_header_and_line_order_are_preserved_across_splits(spark, folder, tmp_path):
    ids = [f"t{i}" for i in range(2000)]
    (tmp_path / "large.csv").write_text("\n".join(["transaction_id", *ids]))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        exports = ExportFiles(folder / "large.csv").read()
        assert exports.lines.rdd.getNumPartitions() > 5
        assert (
            collect_column(export_records(exports).orderBy("line_no"), "transaction_id")
            == ids
        )


def test_late_arriving_export_with_old_mtime_is_ingested(folder, tmp_path):
    exports = folder / "exports"
    raw_topic = FolderTopic.create(folder / "raw")
    exports.create()
    for name, file_times in (("new", None), ("old", (1e9, 1e9))):
        file = tmp_path / "exports" / f"{name}.csv"
        file.write_text(f"id\n{name}\n")
        os.utime(file, file_times)
        run_streams(
            load_stream(
                ExportFiles(exports), raw_topic, folder / "checkpoint", AVAILABLE_NOW
            )
        )
    assert sorted(collect_column(raw_topic.read(), "payload")) == [
        b'{"id":"new"}',
        b'{"id":"old"}',
    ]


def test_file_is_scanned_once_for_header_and_quotes_and_once_for_records(
    folder, tmp_path
):
    (tmp_path / "a.csv").write_text("id\n" + "t\n" * 99)
    raw_topic = FolderTopic.create(folder / "raw")
    batches = []
    stream = load_stream(
        ExportFiles(folder / "a.csv"), raw_topic, folder / "checkpoint", AVAILABLE_NOW
    )
    run_streams(
        stream, watcher=lambda _, completed_batches: batches.extend(completed_batches)
    )
    assert [batch.numInputRows for batch in batches] == [
        2 * 100
    ] and raw_topic.read().count() == 99


def test_table_files_are_ingested_once_regardless_of_name_or_first_line_number(
    folder, tmp_path
):
    exports = folder / "exports"
    raw_topic = FolderTopic.create(folder / "raw")
    exports.create()
    names = ["a1", "a[1]", "a* {b,c} %20+"]
    for start, (name, num_rows) in enumerate(
        [*[(name, 2) for name in names], ("empty", 0)], 5
    ):
        lines = pa.table(
            {
                "file_name": [name] * 2,
                "line_no": [start + 1, start],
                "line_text": [f'"{name}"', "id"],
            }
        )
        pq.write_table(lines[:num_rows], tmp_path / "exports" / f"{name}.parquet")
        run_streams(
            load_stream(
                ExportTable(exports), raw_topic, folder / "checkpoint", AVAILABLE_NOW
            )
        )
    assert sorted(
        json.loads(payload)["id"]
        for payload in collect_column(raw_topic.read(), "payload")
    ) == sorted(names)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_fields_match_python_csv_reader_across_splits(
    spark, folder, tmp_path, as_if_huge, ending
):
    cells = ["", "a", "two\nlines", "\n", "\n\n,", '"\n"', ',"\n', 'x\n",y\n']
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [["x", "y\nz", "w"], *product(cells, repeat=3)]
        )
    (tmp_path / "b.csv").write_text("x\none line\n")
    with open(tmp_path / "a.csv", newline="") as file:
        expected = [*csv.DictReader(file), {"x": "one line"}]
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert sorted(read_export_messages(folder), key=str) == sorted(
            expected, key=str
        )


@pytest.mark.parametrize("broken_every", [1, 20_000])
def test_only_lines_near_split_boundaries_are_shuffled(
    spark, folder, tmp_path, monkeypatch, broken_every
):
    def rejoin_spy(lines):
        shuffled_row_counts.append(lines.count())
        return original_rejoin(lines)

    shuffled_row_counts = []
    original_rejoin = operators._rejoined
    monkeypatch.setattr(operators, "_rejoined", rejoin_spy)
    monkeypatch.setattr(operators, "MAX_RECORD_LINES", 10)
    rows = [
        [f"{i:05}", "plain" if i % broken_every else "three\nshort\nlines"]
        for i in range(20_000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([["id", "note"], *rows])
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            sorted(
                [message["id"], message["note"]]
                for message in read_export_messages(folder)
            )
            == rows
        )
    assert sum(shuffled_row_counts) < 200


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [("1m", "10000"), ("1k", "7")])
def test_malformed_file_parsing_is_independent_of_splits(
    spark, folder, tmp_path, monkeypatch, split_bytes, batch_rows
):
    monkeypatch.setattr(operators, "MAX_RECORD_LINES", 4)
    rng = Random(4)
    tokens = ['"', '"', '""', ',"', '",', ",", "é", "\n", "\n", "\n", "x\n" * 11]
    lines = []
    for name in ("a.csv", "b.csv", "c.csv"):
        text = '"x\ny",z\n' + "".join(rng.choices(tokens, k=4000)) + "end"
        (tmp_path / name).write_text(text, "utf-8")
        lines += [
            {"file_name": name, "line_no": i, "line_text": line}
            for i, line in enumerate(text.split("\n"))
        ]
    expected = operators._rejoined(create_df(spark, lines, EXPORT_LINE)).orderBy(
        "file_name", "line_no"
    )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with preferring(spark, spark_conf):
        actual = ExportFiles(folder).read().lines.orderBy("file_name", "line_no")
        assert collect_column(actual, "line_text") == collect_column(
            expected, "line_text"
        )


def test_lines_are_not_merged_when_quoted_field_exceeds_max_record_lines(
    folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(operators, "MAX_RECORD_LINES", 10)
    notes = ['"stray', *map(str, range(100)), '5" nail']
    (tmp_path / "a.csv").write_text("\n".join(["note", *notes]))
    assert sorted(
        message["note"] for message in read_export_messages(folder)
    ) == sorted(notes)
