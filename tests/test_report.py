"""Tests that compare the line-level report with hand-calculated values."""

from datetime import date
from decimal import Decimal

from marginbook.operators.report import REPORT_LABELS
from marginbook.plans.reports import lines
from marginbook.policy import (
    BAND_HIGH,
    BAND_LOW,
    BAND_MID,
    BAND_NEGATIVE,
    GENERIC,
    Policy,
)
from marginbook.sources.schemas import LEDGER_AMOUNT_COLUMNS
from tests.support import add_row_ids, collect_sorted_rows

# (factored base revenue, cost, expected margin, expected margin rate, expected band)
MARGIN_CASES = [
    (100, 50, "50", "0.5", BAND_HIGH),
    (100, 55, "45", "0.45", BAND_MID),
    (100, 70, "30", "0.3", BAND_MID),
    (100, 71, "29", "0.29", BAND_LOW),
    (100, 100, "0", "0", None),
    (100, 120, "-20", "-0.2", BAND_NEGATIVE),
    (100, -10, "110", "1.1", BAND_NEGATIVE),
    (100, None, "100", "1", BAND_HIGH),
    (0, 10, "-10", None, None),
    (None, None, "0", None, None),
    (-100, -60, "-40", "0.4", BAND_MID),
    (-100, -120, "20", "-0.2", BAND_NEGATIVE),
    (3, 1, "2", "0.66666667", BAND_HIGH),
    (1000000, "549999.99999999", "450000.00000001", "0.45", BAND_HIGH),
    (1000000, "700000.00000001", "299999.99999999", "0.3", BAND_LOW),
]


def report(spark, make_tables, rows, *columns):
    result = lines.profit_report(
        spark, make_tables(ledger_lines=add_row_ids("row_id", rows))
    )
    return [tuple(row) for row in result.select(*columns).collect()]


def test_margin_rate_and_band(spark, make_tables):
    rows = [
        {"base_revenue_factored": revenue, "cogs": cost}
        for revenue, cost, *_ in MARGIN_CASES
    ]
    expected = [
        (Decimal(margin), rate and Decimal(rate), band)
        for _, _, margin, rate, band in MARGIN_CASES
    ]
    assert (
        report(
            spark, make_tables, rows, "base_margin", "base_margin_rate", "margin_band"
        )
        == expected
    )


def test_band_thresholds_come_from_policy(spark, make_tables):
    tables = make_tables(
        ledger_lines=[{"row_id": 1, "base_revenue_factored": 100, "cogs": 50}]
    )
    assert collect_sorted_rows(
        lines.margin_band(spark, tables, Policy(mid_band_to=Decimal("0.5")))
    ) == [(1, BAND_MID)]


def test_unit_freight_is_zero_when_quantity_is_zero_or_null(spark, make_tables):
    cases = [
        (10, 3, "3.33333333"),
        (10, -4, "-2.5"),
        (10, 0, 0),
        (10, None, 0),
        (None, 5, 0),
        ("1e-8", 2, "1e-8"),
    ]
    rows = [{"freight": freight, "qty": qty} for freight, qty, _ in cases]
    assert report(spark, make_tables, rows, "unit_freight") == [
        (Decimal(unit_freight),) for *_, unit_freight in cases
    ]


def test_profit_does_not_double_count_freight_or_discounts(spark, make_tables):
    costs = {
        "cogs": 400,
        "selling_expense": 100,
        "surtax": 12,
        "admin_expense": 60,
        "finance_expense": 5,
    }
    row = {
        "restored_revenue": 1000,
        "freight": 7,
        "discount_total": 9,
        "is_void": 1,
        **costs,
    }
    assert report(
        spark, make_tables, [row], "other_expenses", "sales_profit", "profit"
    ) == [(77, 500, 423)]


def test_deduction_total_repeats_within_each_group_including_null_group(
    spark, make_tables
):
    deductions = [
        ("2025-01", 1),
        ("2025-01", None),
        ("2025-01", 2),
        ("2025-02", None),
        (None, 4),
        (None, 5),
    ]
    rows = [
        {"period": period, "product_class": GENERIC, "agri_deduction": value}
        for period, value in deductions
    ]
    assert report(spark, make_tables, rows, "agri_deduction_total") == [
        (3,),
        (3,),
        (3,),
        (0,),
        (9,),
        (9,),
    ]


def test_rows_are_ordered_by_date_and_item_with_nulls_first(
    spark, make_tables, as_if_large
):
    keys = [
        (day, item)
        for day in (None, date(2024, 5, 1), date(2025, 1, 1))
        for item in (None, "A", "a")
    ]
    rows = [{"invoice_date": day, "item_code": item} for day, item in reversed(keys)]
    assert report(spark, make_tables, rows, "invoice_date", "item_code") == keys


def test_view_maps_each_amount_column_to_its_label(spark, make_tables):
    amounts = {name: number for number, name in enumerate(LEDGER_AMOUNT_COLUMNS)}
    lines.publish_report(spark, make_tables(), view="report_under_test")
    lines.publish_report(
        spark,
        make_tables(ledger_lines=[{"row_id": 1, **amounts}]),
        view="report_under_test",
    )
    (row,) = spark.sql("SELECT * FROM report_under_test").collect()
    assert len(row) == 89
    assert {name: row[REPORT_LABELS[name]] for name in amounts} == amounts
