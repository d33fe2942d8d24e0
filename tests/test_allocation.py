"""Tests for allocating pool amounts to lines."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from marginbook.operators.allocation import allocate_pools
from marginbook.plans.discounts.limits import capped_discount_allocation
from marginbook.plans.forecast.stages import allocate_freight
from tests.support import (
    make_df,
    add_row_ids,
    round_half_up,
    collect_sorted_rows,
    stored,
)


def spread(spark, lines, pools):
    lines = make_df(spark, "row_id long, key string, qty decimal(24,8)", lines)
    pools = make_df(spark, "key string, amount decimal(24,8)", pools)
    allocation = allocate_pools(lines, pools, ["key"], share=F.col("amount"))
    return dict(
        allocation.onto(lines).select("row_id", "share").collect()
    ), collect_sorted_rows(allocation.leftover())


def test_rounding_remainder_goes_to_last_line_with_nonzero_quantity(spark):
    shares, _ = spread(
        spark,
        [(1, "a", 1), (2, "a", 1), (3, "a", 1), (4, "a", 0), (5, "a", None)],
        [("a", 100)],
    )
    third = Decimal("33.33333333")
    assert shares == {1: third, 2: third, 3: Decimal("33.33333334"), 4: 0, 5: 0}


def test_pools_with_no_lines_or_zero_total_quantity_are_unallocated(spark):
    shares, unallocated = spread(
        spark,
        [(1, "a", 2), (2, "a", -2), (3, None, 1)],
        [("a", 5), ("b", 6), (None, 7)],
    )
    assert shares == {1: 0, 2: 0, 3: 0}
    assert unallocated == [
        (None, "no_lines", "share", 7),
        ("a", "zero_qty", "share", 5),
        ("b", "no_lines", "share", 6),
    ]


def test_allocation_matches_exact_arithmetic_for_integer_and_fractional_quantities(
    spark, as_if_large
):
    rng = random.Random(3)

    def random_quantity(key):
        fraction = {"b": 0, "c": 50_000_000, "d": 33_333_333}.get(
            key, rng.randrange(10**8)
        )
        return (
            rng.randint(1, 9) + Decimal(rng.choice([0, fraction])).scaleb(-8)
        ) * rng.choice([1, 1, -1])

    lines = [
        (row_id, key, random_quantity(key))
        for row_id, key in enumerate(rng.choices("aaabcdefg", k=600))
    ]
    pools = {
        key: Decimal(rng.randint(-(10**12), 10**13)).scaleb(-8) for key in "abcdefg"
    }
    expected = {}
    for key, pool_amount in pools.items():
        qty_by_row_id = {
            row_id: Fraction(qty) for row_id, line_key, qty in lines if line_key == key
        }
        unit_rate = Fraction(
            round_half_up(Fraction(pool_amount) / sum(qty_by_row_id.values()))
        )
        shares = {
            row_id: round_half_up(unit_rate * qty)
            for row_id, qty in qty_by_row_id.items()
        }
        shares[max(qty_by_row_id)] += pool_amount - sum(shares.values())
        expected |= shares
    assert spread(spark, lines, pools.items()) == (expected, [])


def test_unallocated_freight_is_saved_and_reconciles_with_billed_total(
    spark, awkward_tables, location
):
    allocated = (
        allocate_freight(spark, awkward_tables, location)
        .agg(F.sum("freight"))
        .first()[0]
    )
    unallocated = stored(spark, location).agg(F.sum("amount")).first()[0]
    billed = (
        spark.read.parquet(f"{awkward_tables}/freight_bills.parquet")
        .agg(F.sum("amount"))
        .first()[0]
    )
    assert unallocated and allocated + unallocated == billed


def test_capped_allocation_redistributes_excess(spark, make_tables):
    key = {"period": "2025-01", "customer_id": "K"}
    sales = [
        {**key, "qty": qty, "gross_amount": gross}
        for qty, gross in [(1, 5), (1, 90), (2, 90)]
    ]
    for pool_amount, expected in [
        (65, [(1, 5, 0), (2, 20, 0), (3, 40, 0)]),
        (200, [(1, 5, 15), (2, 90, 15), (3, 90, 15)]),
    ]:
        pools = [{"pool_id": 1, **key, "kind": "cross", "amount": pool_amount}]
        tables = make_tables(
            ledger_lines=add_row_ids("row_id", sales), discount_pools=pools
        )
        assert (
            collect_sorted_rows(capped_discount_allocation(spark, tables)) == expected
        )
