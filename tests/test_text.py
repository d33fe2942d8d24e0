"""Tests for parsing IDs, amounts, dates and periods from strings. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from marginbook.functions.periods import (
    validate_periods,
    period_to_month,
    month_to_period,
)
from marginbook.functions.text import to_amount, parse_date, to_id
from tests.support import make_df


def assert_converts(spark, expression, expected):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", expression).collect()) == expected


def test_parses_ids(spark):
    valid = {"12": 12, " \t+0012\n": 12, "-3": -3, "0" * 40 + "7": 7} | {
        str(n): n for n in (2**63 - 1, -(2**63))
    }
    invalid = [
        None,
        "",
        " ",
        "1.5",
        "1.",
        "1e3",
        "1 2",
        "12L",
        "１２",
        "\x0012",
        "--1",
        str(2**63),
    ]
    assert_converts(spark, to_id("text"), valid | dict.fromkeys(invalid))


def test_parses_amounts(spark):
    valid = {
        " 12 ": "12",
        "\x0b.5\x0c": "0.5",
        "12.": "12",
        "+1.e3": "1000",
        "2.5E-2": "0.025",
        "-0.000000005": "-0.00000001",
        "0.00000000499999999999999999999999999999999999999": "0",
        "9999999999999999.999999994": "9999999999999999.99999999",
        "0e99999999999": "0",
        "7e-99999999999": "0",
        "1" + "0" * 60 + "e-60": "1",
        "0." + "0" * 59 + "1e60": "1",
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1,000",
        "NaN",
        "Infinity",
        "12d",
        "１２",
        "1.2.3",
        "0x10",
    ]
    too_large = ["1e16", "1e99999999999", "9999999999999999.999999995", "9" * 300]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid + too_large
    )
    assert_converts(spark, to_amount("text"), expected)


def test_parses_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29 ", "2024-02-29 a\nb"],
        date(2024, 2, 29),
    )
    invalid = [
        None,
        "",
        "2025-02-29",
        "2025-2-3",
        "2025-02",
        " 2025-02-03",
        "2025-02-03T10:00",
        "2025-02-03\n",
    ]
    invalid += ["0000-01-01", "0000-00-00"]
    assert_converts(spark, parse_date("text"), valid | dict.fromkeys(invalid))


def test_computes_previous_period(spark):
    valid = {"2025-01": "2024-12", "2025-12": "2025-11", "0001-01": "0000-12"}
    invalid = [
        None,
        "",
        "2025-13",
        "2025-00",
        "2025/03",
        "2025-3",
        "2025-03\n",
        "2025-03-01",
        "２０２５-03",
    ]
    assert_converts(
        spark,
        month_to_period(period_to_month("text") - 1),
        valid | dict.fromkeys(invalid),
    )


def test_validates_requested_periods():
    assert validate_periods(["2025-02", "2024-12", "2025-02"]) == ["2024-12", "2025-02"]
    with pytest.raises(ValueError, match="2025-13"):
        validate_periods(["2025-13"])
