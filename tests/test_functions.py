"""Tests for column expressions, using Python's arithmetic, parsers and whitespace handling as the reference."""

import csv
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from pennant.functions.dates import as_instant, date_from_parts
from pennant.functions.fields import (
    AMOUNT_TYPE,
    parse_iso_or_us_date,
    parse_field_sql,
    split_fields,
)
from pennant.functions.money import percent
from pennant.functions.text import has_text
from tests.helpers import table


def test_has_text_matches_python_strip(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    texts = [None, "", " \t ", " x", "~x", *characters]
    actual = (
        table(spark, "tag string", zip(texts)).select("tag", has_text("tag")).collect()
    )
    assert dict(actual) == {text: bool(text and text.strip()) for text in texts}


@pytest.mark.parametrize("places", [0, 1])
def test_percent_rounds_exact_ratio_half_to_even(spark, places):
    parts = [
        "0",
        "0.01",
        "-0.01",
        "0.03",
        "1",
        "3",
        "5",
        "-5",
        "7",
        "1000000000000000.01",
        "999999999999999.99",
    ]
    totals = [
        "0",
        "8",
        "-8",
        "20",
        "3",
        "2000",
        "1600000000000000",
        "16000000000000000",
    ]
    pairs = [
        (part, total)
        for part, total in product(parts, totals)
        if len(part) < 10 or len(total) > 10
    ]
    df = table(spark, "part decimal(28,2), whole decimal(28,2)", pairs)
    for part, total, actual in df.select(
        "*", percent("part", "whole", places)
    ).collect():
        expected = (
            float(round(100 * Fraction(part) / Fraction(total), places))
            if total
            else None
        )
        assert repr(actual) == repr(expected), (part, total)


def test_split_fields_matches_csv_reader(spark):
    fields = ["", "a", " a ", '""', '"a,b"', '"say ""hi"""', '""""', "back\\"]
    lines = [",".join(combination) for combination in product(fields, repeat=3)]
    actual = (
        table(spark, "line string", zip(lines))
        .select("line", split_fields("line"))
        .collect()
    )
    assert dict(actual) == dict(zip(lines, csv.reader(lines), strict=True))


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"7": 7, "+5": 5, "-007": -7, "2147483647": 2**31 - 1},
            [" 7", "7 ", "12.5", "2147483648", "1e3"],
        ),
        (
            "double",
            {"1.5E6": 1.5e6, "-2": -2.0, ".5": 0.5},
            ["NaN", "Infinity", "1d", "$3.10", "0x10"],
        ),
        (
            AMOUNT_TYPE,
            {"1.2": Decimal("1.2"), "-3": Decimal(-3)},
            ["1.234", "1.", "1e3", "1" * 17],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "2025-01-05 ", "2025"],
        ),
        ("string", {" ": " ", "NULL": "NULL"}, []),
    ],
)
def test_parse_field_returns_null_for_malformed_values(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    actual = table(spark, "field string", zip(expected)).selectExpr(
        "field", parse_field_sql("field", data_type)
    )
    assert dict(actual.collect()) == expected


def test_invalid_dates_parse_to_null(spark):
    leap_day = date(2000, 2, 29)
    expected = {
        "02/29/2000": leap_day,
        "2000-02-29": leap_day,
        "02/29/2001": None,
        "2/9/2000": None,
        "soon": None,
    }
    assert (
        dict(
            table(spark, "day string", zip(expected))
            .select("day", parse_iso_or_us_date("day"))
            .collect()
        )
        == expected
    )

    parts_df = table(
        spark,
        "y int, m int, d int",
        [(2000, 2, 29), (2001, 2, 29), (999, 1, 1), (2002, None, 1)],
    )
    actual = dict(parts_df.select("y", date_from_parts("y", "m", "d")).collect())
    assert actual == {2000: leap_day, 2001: None, 999: None, 2002: None}


def test_as_instant_uses_utc_in_session_timezone_dst_gap(spark):
    df = table(spark, "at timestamp_ntz", [("2025-03-09 02:30:00.000001",)])
    assert (
        df.select(F.unix_micros(as_instant("at"))).first()[0] == 1_741_487_400_000_001
    )
