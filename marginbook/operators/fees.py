"""Selling expense, and fees charged to each line at its period's forecast rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.measures import PERIOD_FEE_RATES
from marginbook.functions.money import AMOUNT_TYPE, add, or_zero, multiply
from marginbook.operators.allocation import Allocation, allocate_pools
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.policy import GENERIC

SELLING_COLUMNS = (
    "routine_fee_subledger",
    "routine_fee_other",
    "routine_fee_total",
    "selling_expense",
)
PERIOD_FEE_COLUMNS = tuple(
    name for fee, rate in PERIOD_FEE_RATES.items() for name in (rate, fee)
)


def allocate_routine_fees(
    lines: DataFrame, fee_entries: DataFrame, rank_column: str = "row_id"
) -> Allocation:
    """Allocate the sub-ledger's routine fees to generic lines by period and item."""
    generic_lines = lines.filter(F.col("product_class") == GENERIC)
    fees = fee_entries.withColumn("product_class", F.lit(GENERIC))
    keys = ["period", "product_class", "item_code"]
    return allocate_pools(
        generic_lines, fees, keys, rank_column, subledger_share=or_zero("amount")
    )


def with_selling_expense(
    lines: DataFrame, routine_fees: Allocation, catalog: DataFrame
) -> DataFrame:
    """Compute routine fees and selling expense for generic lines.

    Specialty drugs have a separate selling process, so all non-generic lines keep their stored values.
    """
    rates = broadcast_if_small(
        catalog.select("item_code", F.col("routine_rate").alias("catalog_rate"))
    )
    lines_with_fees = join_lookup(
        routine_fees.onto(lines), rates, ["item_code"]
    ).withColumn("fee_by_rate", or_zero(multiply("base_revenue", "catalog_rate")))
    measures = {
        "routine_rate": F.col("catalog_rate"),
        "routine_fee_subledger": F.col("subledger_share"),
        "routine_fee_other": F.col("fee_by_rate"),
        "routine_fee_total": add("subledger_share", "fee_by_rate").cast(AMOUNT_TYPE),
        "selling_expense": add(
            "subledger_share", "fee_by_rate", "two_inv_fee_final"
        ).cast(AMOUNT_TYPE),
    }
    is_generic = F.col("product_class") == GENERIC
    return lines_with_fees.withColumns(
        {
            name: F.when(is_generic, measure).otherwise(F.col(name))
            for name, measure in measures.items()
        }
    ).drop("catalog_rate", "subledger_share", "fee_by_rate")


def with_period_fees(lines: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Add the period's four rates and the resulting fees on restored revenue. A fee is null if its rate is missing."""
    rates = broadcast_if_small(fee_rates.select("period", *PERIOD_FEE_RATES.values()))
    fees = {
        fee: multiply("restored_revenue", rate)
        for fee, rate in PERIOD_FEE_RATES.items()
    }
    return join_lookup(lines, rates, ["period"]).withColumns(fees)
