import csv
import io
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, transform

from gessolake.functions.clock import clock_minutes, format_time_of_day, weekday_number
from gessolake.functions.csv_line import parse_value, split_fields, unquote
from gessolake.functions.text import (
    compose_accents,
    fold_case_and_spaces,
    has_digit,
    is_numeric,
)
from gessolake.sources.schemas import ID, PRICE
from tests.support import frame


def evaluate_expression(spark, column_fn, inputs):
    input_df = frame(spark, "text string", [(text,) for text in inputs])
    return dict(input_df.select("text", column_fn(col("text"))).collect())


def fields(line):
    return transform(split_fields(line), lambda field: unquote(field))


def test_clock_minutes(spark):
    expected = {
        "12:00:AM": 0,
        "12:00:PM": 720,
        "05:30 pm": 1050,
        "13:00:PM": 780,
        "00:30AM": 30,
        "11:59 at night, PM": 1439,
    }
    invalid_times = [
        "13:00:AM",
        "00:10:PM",
        "24:00:PM",
        "9:30:AM",
        "10:60:AM",
        "05:00PM\n",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_times)
    assert evaluate_expression(spark, clock_minutes, expected) == expected


def test_strict_clock_minutes_rejects_invalid_text_but_allows_null(spark):
    def parse_strict(text):
        return clock_minutes(text, strict=True)

    assert evaluate_expression(spark, parse_strict, ["01:00:AM", None]) == {
        "01:00:AM": 60,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="unreadable clock text: closed"):
        evaluate_expression(spark, parse_strict, ["closed"])


def test_format_time_of_day(spark):
    expected = {"0": "00:00:00", "1439": "23:59:00", None: None}
    assert (
        evaluate_expression(
            spark, lambda text: format_time_of_day(text.cast("int")), expected
        )
        == expected
    )


def test_weekday_ignores_case_but_not_spaces(spark):
    expected = {"Sunday": 0, "SATURDAY": 6, "Monday ": None, "Mon": None, None: None}
    assert evaluate_expression(spark, weekday_number, expected) == expected


def test_is_numeric(spark):
    expected = dict.fromkeys(["75001", "1,200", "$5", "1e5", " -$1,0.e+3 ", ".5"], True)
    expected |= dict.fromkeys(
        ["Nan", "Infinity", "1d", ".", "7 Quay", "5\n", "５", "", None], False
    )
    assert evaluate_expression(spark, is_numeric, expected) == expected


def test_has_digit_matches_only_ascii_digits(spark):
    expected = {"7 Quay": True, "５": False, "": False, None: None}
    assert evaluate_expression(spark, has_digit, expected) == expected


def test_normalises_case_and_whitespace(spark):
    expected = {" A\t\r\nB ": "a b", "É\u00a0": "é\u00a0", "\n": "", None: None}
    assert evaluate_expression(spark, fold_case_and_spaces, expected) == expected


def test_compose_accents_matches_nfc_normalisation(spark):
    inputs = [
        "plain",
        "e\u0301",
        "A\u030a\u0323",
        "\u212b",
        "\u1112\u1161\u11ab",
        "ﬁ 🌙",
    ]
    expected = {text: unicodedata.normalize("NFC", text) for text in inputs} | {
        None: None
    }
    assert evaluate_expression(spark, compose_accents, expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('ab ,"\\\t🌙'), min_size=2), min_size=20), st.booleans()
)
def test_csv_writer_output_round_trips(spark, records, quote_all):
    def to_csv_line(record):
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {
        to_csv_line(record): [field or None for field in record] for record in records
    }
    assert evaluate_expression(spark, fields, expected) == expected


def test_malformed_quoting_returns_null(spark):
    # These lines are intentionally malformed.
    expected = dict.fromkeys(['a"b,c', '"a"b,c', '"a,b', ' "a",b', '"""', '"a" ,b'])
    assert evaluate_expression(spark, fields, expected) == expected


def test_long_field_is_not_truncated(spark):
    text = 'a"b,' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert evaluate_expression(spark, fields, [line]) == {line: ["1", text]}


def test_parse_value_validates_numeric_format_and_range(spark):
    expected_ids = {"007": 7, "-9223372036854775808": -(2**63)}
    expected_ids |= dict.fromkeys(
        ["9223372036854775808", "+1", " 1", "1.0", "-", "1\n"]
    )
    assert (
        evaluate_expression(spark, lambda text: parse_value(text, ID), expected_ids)
        == expected_ids
    )
    expected_prices = {
        "5": Decimal(5),
        "-0.5": Decimal("-0.5"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
    }
    expected_prices |= dict.fromkeys(["1.234", "5.", ".5", "1e2", "1" + "0" * 16])
    assert (
        evaluate_expression(
            spark, lambda text: parse_value(text, PRICE), expected_prices
        )
        == expected_prices
    )
