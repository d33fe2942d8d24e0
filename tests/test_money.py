"""Tests that compare money arithmetic with exact fractions."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from marginbook.functions.money import (
    TOTAL_TYPE,
    add,
    divide,
    prorate_to_cents,
    multiply,
    total,
    exclude_vat,
)
from tests.support import make_df, round_half_up


def generate_amounts(seed, count, max_integer_digits):
    """Generate random amounts of varying magnitude, with up to `max_integer_digits` digits before the decimal point."""
    rng = random.Random(seed)
    bounds = (10 ** rng.randint(1, max_integer_digits + 8) for _ in range(count))
    return [Decimal(f"{rng.randrange(1 - bound, bound)}e-8") for bound in bounds]


def evaluate_expression(spark, expression, rows, data_type="decimal(24,8)"):
    ddl = ", ".join(f"{name} {data_type}" for name in "abcd"[: len(rows[0])])
    return [
        value for (value,) in make_df(spark, ddl, rows).select(expression).collect()
    ]


def test_multiply_rounds_once_to_eight_decimal_places(spark):
    edge_cases = [
        ("0.00000001", "0.5"),
        ("-0.00000003", "0.5"),
        ("0.00000001", "0.49999999"),
        ("9e15", "0.00000007"),
    ]
    pairs = [
        *zip(generate_amounts(1, 400, 16), generate_amounts(2, 400, 10)),
        *((Decimal(a), Decimal(b)) for a, b in edge_cases),
    ]
    pairs += [(b, a) for a, b in pairs]
    assert evaluate_expression(spark, multiply("a", "b", TOTAL_TYPE), pairs) == [
        round_half_up(Fraction(a) * Fraction(b)) for a, b in pairs
    ]


def test_divide_rounds_once_to_eight_decimal_places(spark):
    edge_cases = [
        ("4.99999999", "1e9"),
        ("5", "1e9"),
        ("-0.00000001", "2"),
        ("9999999999999999", "0.00000001"),
    ]
    pairs = [
        *zip(generate_amounts(3, 400, 16), generate_amounts(4, 400, 16)),
        *((Decimal(a), Decimal(b)) for a, b in edge_cases),
    ]
    expected = [
        round_half_up(Fraction(a) / Fraction(b)) if b else None for a, b in pairs
    ]
    assert evaluate_expression(spark, divide("a", "b", TOTAL_TYPE), pairs) == expected


def test_null_is_zero_in_sums_and_propagates_in_products(spark):
    expression = F.array(
        add("a", "b"),
        multiply("a", "b"),
        divide("b", "a"),
        exclude_vat("a", Decimal("0.13")),
    )
    assert evaluate_expression(spark, expression, [(None, 2), (0, 2)]) == [
        [2, None, None, None],
        [2, 0, None, 0],
    ]


def test_multiply_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate_expression(spark, multiply("a", "b"), [("1e8", "1e8")])


def test_nested_sums_preserve_eight_decimal_places(spark):
    rows = [("9999999999999999.99999999",), ("0.00000002",)]
    assert evaluate_expression(spark, add(*[total("a")] * 9), rows) == [
        Decimal("90000000000000000.00000009")
    ]


def test_proration_is_exact_when_products_exceed_38_digits(spark):
    rows = list(
        zip(
            generate_amounts(5, 400, 14),
            generate_amounts(6, 400, 9),
            generate_amounts(7, 400, 14),
            generate_amounts(8, 400, 9),
        )
    )
    rows = [(a, b, c, abs(d) + abs(b) + 1) for a, b, c, d in rows]
    half_cent_ties = [
        ("0.005", 1, 0, 1),
        ("-0.005", 1, 0, 1),
        ("0.015", 1, "0.01", 3),
        ("0.015", 1, "-0.01", 3),
    ]
    near_ties = [
        ("0.00000001", epsilon, half_cent, 1)
        for epsilon in ("1e-8", "-1e-8")
        for half_cent in ("0.005", "-0.005")
    ]
    beyond_64_bits = [("12345678901.23456789", 120000, 0, "0.00000007")]
    rows += [
        tuple(map(Decimal, row)) for row in half_cent_ties + near_ties + beyond_64_bits
    ]
    expected = [
        round_half_up(Fraction(a) * Fraction(b) / Fraction(d) + Fraction(c), 2)
        for a, b, c, d in rows
    ]
    prorated = prorate_to_cents([("a", F.col("b")), ("c", F.col("d"))], F.col("d"))
    assert evaluate_expression(spark, prorated, rows, "decimal(30,8)") == expected
