"""A small banking dataset of edge cases and malformed records.

All data is synthetic, including the corrupted amounts, timestamps and payloads. The data is
skewed: one customer has a third of the rows, and one transaction is delivered 150 times.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from ledgerwatch import vocabulary as words
from ledgerwatch.schemas import CORE_FIELDS, RAW_PAYLOAD
from ledgerwatch.sources.tables import TABLE_SCHEMAS
from tests.rows import (
    MILLION,
    append_parquet_file,
    alert,
    raw_payload,
    routed_payload,
    txn,
)

EDGE_CASE_VALUES = {
    "transaction_id": [None, "", "  ", "shared", " t7"],
    "customer_id": [None, "", " ", "C1", "c1 "],
    "transaction_type": [None, "", " ", "transfer", "Fee"],
    "currency": [None, "", " ", "irr", "EUR"],
    "merchant": [None, "", " ", 'Café "Nun", Ltd', "m" * 3000],
    "txn_location": [None, "", " ", " ÖSTVIK ", "östvik"],
    "amount": [
        *(
            None,
            "",
            " ",
            "n/a",
            "1,000",
            "۱۲۳",
            "5 IRR",
            "\t5",
            "NaN",
            "nan",
            "Infinity",
            "-Infinity",
        ),
        *(
            "+inf",
            "-0.0",
            "0",
            " 5.5 ",
            ".5",
            "5.",
            "0.125",
            "-0.125",
            "1e8",
            "100000000.25",
            "-2.5E8",
        ),
    ],
    "txn_timestamp": [
        *(
            None,
            "",
            "  ",
            "yesterday",
            "2024-02-30 00:00:00",
            "2024/12/21 10:00:00",
            "2024-12-21",
        ),
        *(
            "2024-12-21T10:00:00",
            "2024-12-21 24:00:00",
            "2024-12-21 10:00:60",
            " 2024-12-21 10:00:00",
        ),
        *(
            "2024-12-21 10:00:00.5",
            "۱۴۰۳-۱۰-۰۱ ۱۰:۰۰:۰۰",
            "a=b%2Fc:d* ?[",
            "..",
            "_hidden {x}",
            "null",
        ),
        *(
            "1969-12-31 23:59:59",
            "1970-01-01 00:00:00",
            "2037-05-05 05:05:05",
            "2024-03-10 02:30:00",
        ),
        *("20\x0024-12-21 1\x00", "._COPYING_"),
    ],
}

EDGE_CASE_PAYLOADS = [
    *(None, b"", b" ", b"null", b"7", b'"text"', b"{}", b"[]", b"not json"),
    b'[{"transaction_id": "in a list"}]',
    b'{"transaction_id": "cut", "customer_id": "c1", "amount": "2',
    b'{"Amount": "200000000", "body": {"amount": "200000000"}, "note": null, "": 1}',
]

_BUSY_DAYS = [
    datetime(2024, *day)
    for day in ((11, 1), (11, 3), (11, 8), (12, 21), (12, 22), (12, 24))
]


def write_edge_case_dataset(folder: Path) -> str:
    rng = Random(7)
    history = _generate_transactions(rng, "t")
    corrected = _generate_transactions(rng, "q")
    tables = {
        "bank_transactions": history,
        "csv_lines": _generate_export_lines(rng, history),
        "raw_messages": _generate_messages(
            rng, _generate_transactions(rng, "r"), raw_payload
        ),
        "clean_messages": _generate_messages(rng, corrected, routed_payload),
        "invalid_messages": _generate_messages(
            rng, rng.sample(corrected, 200), routed_payload
        ),
        "alert_log": _alerts(rng),
        "case_versions": _generate_case_versions(rng),
        "fraud_labels": _generate_labels(rng, history),
        "fraud_rules": _make_rule_settings(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(
                folder / f"{name}.parquet", rows[part::3], TABLE_SCHEMAS[name]
            )
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        append_parquet_file(folder / f"{name}.parquet", [], schema)
    return str(folder)


def _generate_customer_id(rng: Random) -> str:
    return "busy" if rng.random() < 0.45 else f"c{rng.randrange(30)}"


def _generate_transactions(rng: Random, id_prefix: str) -> list[dict]:
    def make_valid_txn() -> dict:
        large_amount = rng.choice([9, 10, 18, 20, 90, 95, 100, 101, 450]) * MILLION
        time_offset = timedelta(
            hours=rng.choice([-1, 0, 8, 9]), minutes=rng.randrange(60)
        )
        return txn(
            float(
                large_amount if rng.random() < 0.2 else rng.randrange(1, 2000) * 1000
            ),
            rng.choice(_BUSY_DAYS) + time_offset,
            _generate_customer_id(rng),
            transaction_id=f"{id_prefix}{rng.randrange(20_000)}",
            transaction_type=rng.choice(words.TRANSACTION_TYPES),
            merchant=rng.choice(["market", f"shop {rng.randrange(12)}"]),
            txn_location=rng.choice(["Norby", "Norby", "Östvik"]),
        )

    rows = [make_valid_txn() for _ in range(1300)]
    for name, values in EDGE_CASE_VALUES.items():
        for value in values:
            rows += [
                make_valid_txn() | {name: value},
                make_valid_txn() | {"amount": "3e8", name: value},
            ]
    undated_txn = txn(5.0, "", "c2", transaction_id="undated")
    return (
        rows
        + rng.sample(rows, 40)
        + [make_valid_txn() | {"amount": "950000.0"}] * 150
        + [undated_txn] * 101
    )


def _generate_export_lines(rng: Random, history: list[dict]) -> list[dict]:
    def format_csv_line(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator="", quoting=rng.choice([0, 0, csv.QUOTE_ALL])
        ).writerow(values)
        return buffer.getvalue()

    def build_export(headers: list[str], records: list[dict]) -> list[str]:
        names = [
            dict(zip(RAW_PAYLOAD.names, CORE_FIELDS)).get(header, header)
            for header in headers
        ]
        return [format_csv_line(headers)] + [
            format_csv_line([record.get(name) for name in names]) for record in records
        ]

    updated_records = [
        record | {"amount": "77.0"} for record in rng.sample(history, 60)
    ]
    exports = {
        "a.csv": build_export(RAW_PAYLOAD.names, history[::2])
        + ["", "short,c1", "long,c1,Fee,2e8,IRR,now,x", ",,,,,"],
        "b.csv": build_export(
            ["merchant", *reversed(RAW_PAYLOAD.names)],
            _generate_transactions(rng, "n")[::2] + history[::3],
        ),
        "c.csv": build_export(
            [name for name in RAW_PAYLOAD.names if name != "currency"], history[:30]
        ),
        "d.csv": build_export(RAW_PAYLOAD.names, []),
        "e.csv": build_export(RAW_PAYLOAD.names, updated_records),
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in exports.items()
        for line_no, text in enumerate(lines, rng.choice([1, 5]))
    ]


def _generate_messages(rng: Random, records: list[dict], encode) -> list[dict]:
    numeric_amount_payload = json.dumps(
        json.loads(encode(txn())) | {"amount": 2.5e8, "channel": "app"}
    ).encode()
    payloads = [
        *map(encode, records),
        *EDGE_CASE_PAYLOADS,
        numeric_amount_payload,
        numeric_amount_payload.replace(b"250000000.0", b"1e400"),
    ]
    arrival_seconds = [0, 0.25, 61, 86_400]
    offsets = rng.sample(range(65_000, 65_000 + len(payloads) * 2), len(payloads))
    return [
        {
            "msg_offset": offset,
            "partition_no": rng.choice([0, 0, 0, 1, 7]),
            "received_at": rng.choice(_BUSY_DAYS)
            + timedelta(seconds=rng.choice(arrival_seconds)),
            "payload": payload,
        }
        for offset, payload in zip(offsets, payloads)
    ]


def _alerts(rng: Random) -> list[dict]:
    def make_alert() -> dict:
        day = datetime(2024, 1, 1) + timedelta(days=rng.randrange(-5, 290))
        return alert(
            rng.choice([_generate_customer_id(rng), _generate_customer_id(rng), ""]),
            rng.choice(
                [words.HIGH_AMOUNT] * 3
                + [words.HIGH_TRANSACTION_COUNT] * 2
                + ["high_amount"]
            ),
            rng.choice([0.0, 100.5e6, 101.5e6, rng.randrange(100, 120) * 1e6]),
            transaction_id=f"t{rng.randrange(5)}",
            transaction_type=rng.choice(["Transfer", "transfer", ""]),
            fraud_timestamp=rng.choice(
                [str(day), str(day), f"{day}.123", "", "soon", "2024-13-01"]
            ),
            batch_id=rng.randrange(40),
        )

    rows = [make_alert() for _ in range(500)]
    non_finite_alerts = [
        alert(amount=float(value), transaction_type=value) for value in ("nan", "inf")
    ]
    return rows + rows[:50] + non_finite_alerts


def _generate_case_versions(rng: Random) -> list[dict]:
    def make_version(case_id: int, version_no: int) -> dict:
        alert_time = datetime(2024, 9, 23) + timedelta(days=rng.randrange(-60, 4))
        return {
            "case_id": case_id,
            "version_no": version_no,
            "account_id": rng.choice(
                [_generate_customer_id(rng)] * 5 + [None, "", "stranger"]
            ),
            "fraud_type": rng.choice(words.ALL_RULES[:3]),
            "transaction_count": rng.choice([None, 1, 150]),
            "total_amount": rng.choice([None, -5.0, 2e8, float("nan")]),
            "alert_timestamp": rng.choice([alert_time] * 5 + [None]),
            "investigation_status": rng.choice(
                [
                    None,
                    "open",
                    words.OPEN,
                    words.IN_REVIEW,
                    words.CONFIRMED,
                    words.DISMISSED,
                ]
            ),
            "updated_at": datetime(2024, 6, 20)
            + timedelta(hours=12 * rng.randrange(290)),
        }

    rows = [
        make_version(case_id, version_no)
        for case_id in range(1, 80)
        for version_no in rng.sample(range(9), case_id % 5)
    ]
    rows += [
        make_version(0, version_no) | {"alert_timestamp": datetime(2024, 9, 23)}
        for version_no in range(100)
    ]
    return rows + rng.sample(rows, 30)


def _generate_labels(rng: Random, history: list[dict]) -> list[dict]:
    ids = [
        record["transaction_id"] or "unknown" for record in rng.sample(history, 250)
    ] + ["", "shared"]
    return [
        {
            "transaction_id": transaction_id,
            "is_fraud": rng.choice([0, 0, 1, None, 2]),
            "labelled_at": datetime(2025, 1, rng.randrange(1, 3)),
        }
        for transaction_id in ids * 2
    ]


def _make_rule_settings() -> list[dict]:
    settings = [
        ("amount", None, 1e8, True),
        ("amount", "Transfer", 5e7, True),
        ("amount", "", -1.0, True),
        ("amount", "all", 0.0, True),
        ("daily_count", None, 100.0, True),
        ("daily_count", "Fee", -1.0, True),
        ("daily_total", "Deposit", 1e8, True),
        ("daily_total", "Deposit", 1e8, True),
        ("daily_total", None, 0.0, False),
        ("amount", None, 0.0, None),
        ("amount", None, None, True),
        ("amount", None, float("-inf"), True),
        ("weekly_total", None, 0.0, True),
    ]
    columns = ("metric_name", "transaction_type", "threshold", "is_enabled")
    return [
        {
            "rule_id": rule_id,
            "fraud_type": setting[0].upper(),
            **dict(zip(columns, setting)),
        }
        for rule_id, setting in enumerate(settings)
    ]
