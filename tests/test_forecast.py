"""Tests for the forecast run and period close: saved output, preservation of unrelated data and failure recovery."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginbook.operators.discounts import CROSS_PERIOD_COLUMNS
from marginbook.operators.forecast import SHARED_COLUMNS
from marginbook.plans.forecast import close, sql
from marginbook.plans.forecast.close import (
    CloseMismatchError,
    PeriodClose,
    close_periods,
)
from marginbook.plans.forecast.run import (
    apply_cross_period,
    build_generic_lines,
    run_forecast,
)
from marginbook.plans.forecast.stages import build_shared_working_set
from marginbook.plans.reports.lines import REPORT_VIEW, open_report
from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources.inputs import read_ledger, read_table
from marginbook.sources.stored import open_ledger
from marginbook.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, add_row_ids, collect_sorted_rows, stored

BASE_SALE = {"period": "2025-01", "customer_id": "K", "item_code": "A"}
BASE_LEDGER_ROW = {
    "cperiod": "2025-01",
    "cinvoicecustid": "K",
    "material_code": "A",
    "drugstype": GENERIC,
    "nnum": 1,
}


@pytest.fixture
def tables(make_tables):
    """January has a specialty row, a provisional generic row and two generic lines; February has one line."""
    specialty_values = {"qty": 1, "restored_revenue": 500, "selling_expense": 7}
    return make_tables(
        ledger_lines=[
            {
                **BASE_SALE,
                "row_id": 900,
                "product_class": SPECIALTY,
                **specialty_values,
            },
            {**BASE_SALE, "row_id": 901, "product_class": GENERIC, "qty": 50},
            {**BASE_SALE, "row_id": 902, "product_class": "其他", "qty": 50, "cogs": 1},
            {
                **BASE_SALE,
                "row_id": 2**62 + 1,
                "period": "2024-12",
                "product_class": GENERIC,
                "qty": 50,
                "cogs": 2,
            },
        ],
        source_lines=[
            {
                **BASE_LEDGER_ROW,
                "id": 1,
                "norigmny1": 200,
                "ntotalincomemny": 226,
                "vdef__2": "2025-01-05 08:00",
            },
            {**BASE_LEDGER_ROW, "id": 2},
            {**BASE_LEDGER_ROW, "id": 2},
            {**BASE_LEDGER_ROW, "id": 3, "cperiod": "2025-02"},
            {**BASE_LEDGER_ROW, "id": 4, "cperiod": "2025/01"},
        ],
        base_prices=add_row_ids(
            "price_id",
            [
                {"period": p, "item_code": "A", "unit_base_price": v}
                for p, v in [("2024-12", 113), ("2025-01", 5)]
            ],
        ),
        discount_pools=[{**BASE_SALE, "pool_id": 1, "kind": "cross", "amount": 100}],
        item_costs=[
            {
                "cost_id": 1,
                "period": "2025-01",
                "item_code": "A",
                "unit_cost": 40,
                "agri_share": "0.5",
            }
        ],
        routine_fees=[
            {"entry_id": 1, "period": "2025-01", "item_code": "A", "amount": 10}
        ],
        fee_rates=[
            {"period": "2025-01", "surtax_rate": "0.01", "two_invoice_rate": "0.6"}
        ],
    )


def test_forecast_matches_hand_computed_results(spark, tables, location):
    result = run_forecast(spark, tables, location, periods=["2025-01"])
    third = Decimal("33.33333333")
    cogs = Decimal("39.8")
    assert collect_sorted_rows(
        result.select(
            "is_new", "line_id", "cross_total", "cogs", "selling_expense", "profit"
        )
    ) == [
        (False, 900, third, cogs, 7, Decimal("448.2")),
        (False, 902, None, 1, None, -1),
        (False, 2**62 + 1, None, 2, None, -2),
        (True, 1, third, cogs, 65, Decimal("93.2")),
        (True, 2, Decimal("33.33333334"), cogs, -55, Decimal("15.2")),
    ]
    ledger = stored(spark, location)
    assert ledger.select("row_id").distinct().count() == 5
    assert collect_sorted_rows(
        ledger.filter("source_id = '1'").selectExpr("string(tax_invoice_date)")
    ) == [("2025-01-05",)]
    assert collect_sorted_rows(
        stored(spark, location, "bad_period_lines").select("id")
    ) == [(4,)]


def test_forecast_rejects_period_without_source_lines(spark, tables):
    with pytest.raises(ValueError, match="2024-12"):
        run_forecast(spark, tables, periods=["2024-12"])


def test_forecast_updates_only_shared_columns_of_specialty_rows_and_is_idempotent(
    spark, awkward_tables, location
):
    run_forecast(spark, awkward_tables, location)
    input_df = read_ledger(spark, awkward_tables)
    first_run_df = stored(spark, location)
    preserved_columns = [
        name for name in input_df.columns if name not in SHARED_COLUMNS
    ]
    is_specialty = F.col("product_class") == SPECIALTY
    assert collect_sorted_rows(
        first_run_df.filter(is_specialty).select(preserved_columns)
    ) == collect_sorted_rows(input_df.filter(is_specialty).select(preserved_columns))
    run_forecast(spark, awkward_tables, location)
    assert collect_sorted_rows(stored(spark, location)) == collect_sorted_rows(
        first_run_df
    )


def test_working_set_unions_new_generic_and_stored_specialty_rows(spark, tables):
    working_set = build_shared_working_set(spark, tables).select(
        "posted_line_id", "product_class", "restored_revenue"
    )
    assert collect_sorted_rows(working_set) == [
        (None, SPECIALTY, 500),
        (1, GENERIC, 200),
        (2, GENERIC, 0),
        (3, GENERIC, 0),
    ]


def test_rebuilding_generic_lines_overwrites_only_input_periods(
    spark, tables, make_tables, location
):
    build_generic_lines(spark, tables, location)
    assert collect_sorted_rows(
        stored(spark, location, "bad_period_lines").select("id")
    ) == [(4,)]
    result = build_generic_lines(
        spark, make_tables(source_lines=[{**BASE_LEDGER_ROW, "id": 2}]), location
    )
    assert collect_sorted_rows(result.select("id", "period")) == [
        (2, "2025-01"),
        (3, "2025-02"),
    ]


def test_cross_period_write_back_preserves_other_columns_and_reconciles_pools(
    spark, awkward_tables, location
):
    first_run_rows = collect_sorted_rows(
        apply_cross_period(spark, awkward_tables, location)
    )
    stored_df = stored(spark, location)
    assert collect_sorted_rows(
        stored_df.drop(*CROSS_PERIOD_COLUMNS)
    ) == collect_sorted_rows(
        read_ledger(spark, awkward_tables).drop(*CROSS_PERIOD_COLUMNS)
    )
    (allocated,) = stored_df.selectExpr("sum(cross_total + catchup_total)").first()
    (unallocated,) = (
        stored(spark, location, "unspread_pools").selectExpr("sum(amount)").first()
    )
    pools = read_table(spark, awkward_tables, "discount_pools").filter(
        "kind IN ('cross', 'catchup')"
    )
    assert allocated + unallocated == pools.selectExpr("sum(amount)").first()[0]
    assert (
        collect_sorted_rows(apply_cross_period(spark, awkward_tables, location))
        == first_run_rows
    )


def test_interrupted_close_commits_periods_atomically_and_resumes(
    spark, tables, location
):
    interrupted = PeriodClose(spark, tables, location)
    assert PeriodClose(spark, tables, location).pending() == ["2025-01", "2025-02"]
    interrupted.save("2025-02")
    partially_closed_df = stored(spark, location)
    assert collect_sorted_rows(
        partially_closed_df.filter("posted_line_id IS NOT NULL").select("period")
    ) == [("2025-02",)]
    assert partially_closed_df.filter("row_id = 901").count() == 1

    resumed = PeriodClose(spark, tables, location)
    assert resumed.pending() == ["2025-01"]
    assert_matches_sql(resumed.finish(), sql.CLOSE_EFFECT, tables)
    assert len((open_ledger(spark, tables, location).folder / "data").names()) == 1
    assert spark.table(REPORT_VIEW).count() == 6
    assert collect_sorted_rows(
        open_report(spark.newSession(), location)
    ) == collect_sorted_rows(spark.table(REPORT_VIEW))


@pytest.mark.parametrize("culprit", ["writer", "calculation"])
def test_revenue_mismatch_aborts_close_before_any_period_is_committed(
    spark, tables, location, monkeypatch, culprit
):
    def zero_out_revenue(df):
        return df.withColumn("restored_revenue", F.lit(0).cast("decimal(24,8)"))

    original_write = VersionedTable._write_periods
    original_forecast = close.forecast_periods
    if culprit == "writer":
        monkeypatch.setattr(
            VersionedTable,
            "_write_periods",
            lambda table, df: original_write(table, zero_out_revenue(df)),
        )
    else:
        monkeypatch.setattr(
            close,
            "forecast_periods",
            lambda *args: zero_out_revenue(original_forecast(*args)),
        )
    with pytest.raises(CloseMismatchError, match="2025-01"):
        close_periods(spark, tables, location)
    assert collect_sorted_rows(stored(spark, location)) == collect_sorted_rows(
        read_ledger(spark, tables)
    )
    with pytest.raises(FileNotFoundError):
        open_report(spark, location)


def test_close_restarts_after_external_write_and_detects_missing_rows(
    spark, tables, location
):
    PeriodClose(spark, tables, location).save("2025-02")
    ledger = open_ledger(spark, tables, location)
    ledger.delete(ledger.read().filter("row_id = 902"))

    restarted = PeriodClose(spark, tables, location)
    assert restarted.pending() == ["2025-01", "2025-02"]
    for period in restarted.pending():
        restarted.save(period)
    assert ledger.read().filter("row_id = 902").isEmpty()
    ledger.delete(ledger.read().filter("row_id = 900"))
    with pytest.raises(CloseMismatchError, match="2025-01"):
        restarted.finish()
    assert ledger.latest().notes["close"] is None
