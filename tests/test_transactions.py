"""Tests for decoding, encoding and validating transactions. The malformed payloads are synthetic."""

import json
import math

from ledgerwatch.operators.transactions import (
    decode_raw,
    decode_routed,
    encode,
    normalize,
    split,
)
from ledgerwatch.schemas import CORE_FIELDS, MESSAGE, TRANSACTION
from ledgerwatch.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.odd_bank import EDGE_CASE_PAYLOADS
from tests.rows import collect_column, create_df, raw_payload, txn


def decode_payloads(spark, payloads):
    messages_df = create_df(
        spark, [{"payload": payload} for payload in payloads], MESSAGE
    )
    return decode_raw(messages_df).select(*CORE_FIELDS)


def test_truncated_or_non_object_payload_decodes_to_one_null_row(spark):
    full_payload = raw_payload(txn())
    payloads = [
        full_payload[:length] for length in range(len(full_payload))
    ] + EDGE_CASE_PAYLOADS
    assert_rows_equal(decode_payloads(spark, payloads), [(None,) * 6] * len(payloads))


def test_decode_ignores_unknown_keys_and_accepts_numeric_amount(spark):
    payload = b'{"note": {"currency": "EUR"}, "amount": 2.5E8, "timestamp": "2024-12-01 07:05:00"}'
    row = normalize(decode_payloads(spark, [payload])).first()
    assert (row.amount, row.currency, row.txn_date, row.txn_hour) == (
        2.5e8,
        None,
        "2024-12-01",
        "07",
    )


def test_encode_decode_round_trip(spark, odd_bank):
    transactions_df = normalize(
        read_table(spark, odd_bank, "bank_transactions")
    ).select(*TRANSACTION.names)
    assert_rows_equal(
        decode_routed(encode(transactions_df)).select(*TRANSACTION.names),
        transactions_df,
    )


def test_encode_writes_numeric_amount_and_omits_null_fields(spark):
    message = json.loads(
        encode(normalize(create_df(spark, [txn("250000000.0", currency=None)])))
        .first()
        .payload
    )
    assert message["amount"] == 2.5e8
    assert set(message) == set(TRANSACTION.names) - {"currency"}


def test_split_rejects_only_null_core_fields_and_unparseable_amounts(spark):
    invalid_rows = [txn(merchant=field) | {field: None} for field in CORE_FIELDS] + [
        txn("", merchant="no amount")
    ]
    edge_cases = [
        {"amount": "-5"},
        {"amount": "NaN"},
        {"currency": ""},
        {"txn_timestamp": "soon"},
        {},
        {},
    ]
    valid_rows = [txn(merchant="passes") | overrides for overrides in edge_cases]
    clean_df, invalid_df = split(create_df(spark, invalid_rows + valid_rows))
    assert collect_column(clean_df, "merchant") == ["passes"] * len(valid_rows)
    assert collect_column(invalid_df, "merchant") == [*CORE_FIELDS, "no amount"]


def test_double_overflow_parses_as_infinity_from_number_or_string(spark):
    payloads = [
        b'{"amount": %s}' % literal
        for literal in (b"1e400", b'"1e400"', b"-1e400", rb'"\"Infinity\""')
    ]
    assert collect_column(normalize(decode_payloads(spark, payloads)), "amount") == [
        math.inf,
        math.inf,
        -math.inf,
        None,
    ]
