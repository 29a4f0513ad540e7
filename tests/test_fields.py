"""Tests for amount and timestamp parsing. The malformed inputs are synthetic."""

import math
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch.functions.aggregates import money_sum
from ledgerwatch.functions.fields import is_blank, parse_amount, parse_time
from ledgerwatch.schemas import DOUBLE, TEXT, record
from tests.compare import assert_rows_equal
from tests.rows import create_df

few_examples = settings(max_examples=12, deadline=None, derandomize=True)


def parse_texts(spark, parser, texts):
    return create_df(
        spark, [{"text": text} for text in texts], record(text=TEXT)
    ).select("text", parser("text"))


def test_parse_amount(spark):
    numbers = {
        "1250000.0": 1.25e6,
        " 5 ": 5.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-2.5E8": -2.5e8,
        "1e400": math.inf,
    }
    non_finite = {
        "NaN": math.nan,
        " nan": math.nan,
        "INF": math.inf,
        "-infinity": -math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,000",
        "۱۲۳",
        "5 IRR",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "--5",
        "e5",
        ".",
    ]
    expected = numbers | non_finite | dict.fromkeys(invalid)
    assert_rows_equal(parse_texts(spark, parse_amount, expected), expected.items())


@few_examples
@given(st.lists(st.text("0123456789.eE+- ", max_size=6), min_size=150, max_size=200))
def test_parse_amount_matches_python_float(spark, texts):
    def try_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert_rows_equal(
        parse_texts(spark, parse_amount, texts),
        [(text, try_float(text)) for text in texts],
    )


def test_parse_time_matches_strptime_on_single_character_mutations(spark):
    def try_strptime(text):
        try:
            is_well_formed = re.fullmatch(
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
            )
            return (
                datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if is_well_formed else None
            )
        except ValueError:
            return None

    texts = {
        valid[:i] + replacement + valid[i + 1 :]
        for valid in ("2024-02-29 23:59:59", "0001-10-10 02:30:00")
        for i in range(len(valid) + 1)
        for replacement in ("", *"0123469 -+:.TZ\n\t۲")
    }
    assert_rows_equal(
        parse_texts(spark, parse_time, texts),
        [(text, try_strptime(text)) for text in texts],
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " x ": False}
    assert_rows_equal(parse_texts(spark, is_blank, expected), expected.items())


def test_money_sum_avoids_floating_point_error_at_threshold(spark):
    amounts = [99_999_999.0] + [0.01] * 100
    df = create_df(
        spark, [{"amount": amount} for amount in amounts], record(amount=DOUBLE)
    ).coalesce(1)
    naive_total, money_total = df.agg(F.sum("amount"), money_sum("amount")).first()
    assert naive_total > 1e8 and money_total == 1e8
