"""Audit checks on stored ledger amounts. Voided rows are included because the report includes them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import any_of, alias_columns
from marginbook.functions.money import TOTAL_TYPE, add, finish_totals, or_zero, total
from marginbook.functions.periods import date_to_month
from marginbook.operators.months import with_month
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.schemas import LEDGER_AMOUNT_COLUMNS
from marginbook.sources.sizes import is_underpartitioned

_SMALL_LEDGER_SCANS = 7


def ledger_footing_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row for each stored total that differs from the sum of its stored components."""
    expected_totals = _footings()
    check_structs = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                stored_value=name,
                expected_value=expected.cast("decimal(28,8)"),
            )
        )
        for name, expected in expected_totals.items()
    ]
    return finish_totals(
        read_ledger(spark, tables)
        .filter(
            any_of(
                or_zero(name) != expected for name, expected in expected_totals.items()
            )
        )
        .select("row_id", F.inline(F.array(*check_structs)))
        .withColumn("gap", or_zero("stored_value") - F.col("expected_value"))
        .filter(F.col("gap") != 0)
    )


def _footings() -> dict[str, Column]:
    return {
        "restored_revenue": add("net_amount", "net_amount_adj"),
        "base_revenue_total": add("base_revenue", "base_revenue_adj"),
        "markup_revenue_total": add("markup_revenue", "markup_revenue_adj"),
        "two_inv_away_total": add("two_inv_away_revenue", "two_inv_away_adj"),
        "two_inv_revenue_total": add("two_inv_away_total", "two_inv_home_revenue"),
        "cross_total": add("cross_item", "cross_shared"),
        "catchup_total": add("catchup_item", "catchup_shared"),
        "discount_total": add("cur_discount", "cross_total", "catchup_total"),
        "cogs": add("goods_cost", "freight") - or_zero("agri_deduction"),
        "routine_fee_total": add("routine_fee_subledger", "routine_fee_other"),
    }


def ledger_control_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute counts, min, max and sum for every amount column per period and product class.

    Compare the results before and after a run or migration to see which columns changed. Each row unpivots to 63
    values, so a ledger with too few row groups to parallelize is split into several scans by column.
    """
    ledger = read_ledger(spark, tables)
    value = F.col("value")
    num_scans = _SMALL_LEDGER_SCANS if is_underpartitioned(ledger) else 1
    scans = (
        ledger.unpivot(
            PERIOD_CLASS_KEYS,
            LEDGER_AMOUNT_COLUMNS[i::num_scans],
            "column_name",
            "value",
        )
        for i in range(num_scans)
    )
    return (
        reduce(DataFrame.union, scans)
        .groupBy(*PERIOD_CLASS_KEYS, "column_name")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                null_values=F.count_if(value.isNull()),
                zero_values=F.count_if(value == 0),
                negative_values=F.count_if(value < 0),
                min_value=F.min(value),
                max_value=F.max(value),
                total=F.sum(value).cast(TOTAL_TYPE),
            )
        )
    )


def revenue_cutoff_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize revenue booked outside the month of its invoice, shipment or tax invoice, grouped by month gap.

    `month_gap` is negative if the date precedes the period, and null if the date is missing.
    """
    month_gaps = {
        name: date_to_month(name) - F.col("month")
        for name in ("invoice_date", "ship_date", "tax_invoice_date")
    }
    agg_exprs = alias_columns(
        line_count=F.count("*"),
        invoices=F.count_distinct("invoice_id"),
        revenue=total("restored_revenue"),
    )
    id_columns = ["period", "invoice_id", "restored_revenue"]
    return finish_totals(
        with_month(read_ledger(spark, tables))
        .select(*id_columns, *alias_columns(**month_gaps))
        .unpivot(id_columns, list(month_gaps), "date_column", "month_gap")
        .filter(~F.equal_null("month_gap", F.lit(0)))
        .groupBy("period", "date_column", "month_gap")
        .agg(*agg_exprs)
    )
