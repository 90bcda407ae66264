"""Field rules on hand-written odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightstats.functions import (
    blank_to_null,
    clean_text,
    clock_hour,
    is_header_value,
    is_valid_airport,
    label,
    parse_date,
    parse_decimal,
    parse_int,
    unquote,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_values_become_null(spark):
    values = ["", "   ", "\t", " \t \x00", " a ", "null", None]
    assert one_column(spark, values, blank_to_null) == [None, None, None, None, " a ", "null", None]


def test_missing_includes_the_text_null_and_is_tested_before_unquoting(spark):
    values = ["null", '""', '"null"', " ", '"ATL"', "A\"TL"]
    assert one_column(spark, values, clean_text) == [None, "", "null", None, "ATL", 'A"TL']


@pytest.mark.parametrize("value", ['"ATL"', '"ATL', 'ATL"', '"A"TL"'])
def test_unquote_removes_every_quote_when_quoted_at_an_end(spark, value):
    assert one_column(spark, [value], unquote) == ["ATL"]


def test_unquote_keeps_inner_quotes_of_unquoted_values(spark):
    assert one_column(spark, ['A"TL', " ATL "], unquote) == ['A"TL', " ATL "]


def test_decimals_are_strict(spark):
    good = ["-5.00", "0", "30", "0.50", '"1.00"']
    bad = ["+1", "1e0", ".5", "1.", "NaN", "null", " 3.00", "N/A", "-", "", None, "1,5"]
    assert one_column(spark, good, parse_decimal) == [-5.0, 0.0, 30.0, 0.5, 1.0]
    assert one_column(spark, bad, parse_decimal) == [None] * len(bad)


def test_integers_must_fit(spark):
    values = ["19790", "-3", "2147483648", "1.0", "12a", '"20"']
    assert one_column(spark, values, parse_int) == [19790, -3, None, None, None, 20]


def test_dates_must_be_real_calendar_dates(spark):
    values = ["2008-01-05", "2008/01/05", "2008-02-30", "08-01-2008", "2008-1-5", " 2008-01-05",
              "2008-02-29", '"2008-03-01"']
    assert one_column(spark, values, parse_date) == [
        dt.date(2008, 1, 5), None, None, None, None, None, dt.date(2008, 2, 29), dt.date(2008, 3, 1)
    ]


def test_header_marker_quoted_or_not(spark):
    values = ["AirlineID", '"AirlineID"', "19790", None, "null"]
    assert one_column(spark, values, is_header_value) == [True, True, False, False, False]


def test_valid_airports_have_three_characters_and_keep_case(spark):
    values = ["ATL", "abc", "AT", "KATL", None, " AT"]
    assert one_column(spark, values, is_valid_airport) == [True, True, False, False, False, True]


def test_clock_hour(spark):
    values = ["0000", "0959", "2400", "2459", "2500", "1260", "930", "09:30", None]
    assert one_column(spark, values, clock_hour) == [0, 9, 0, 0, None, None, None, None, None]


def test_labels_spell_missing_parts(spark):
    df = spark.createDataFrame([("ATL", None), ("ATL", "BUF")], "a string, b string")
    assert [r[0] for r in df.select(label("a", "b")).collect()] == ["ATL-null", "ATL-BUF"]
