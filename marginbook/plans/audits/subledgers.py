"""Reconcile ledger allocations against their source freight bills, fee entries and discount pools."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import finish_totals, or_zero, total
from marginbook.operators.discounts import (
    CUSTOMER_MONTH_KEYS,
    CUSTOMER_MONTH_ITEM_KEYS,
    filter_allocatable_pools,
)
from marginbook.policy import GENERIC, POOL_KINDS
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.stored import open_table

_ALL_KEYS = ("period", "product_class", "customer_id", "item_code")
_ROUTINE_FEES = "routine_fee_subledger"

# Maps each allocated ledger column to the keys used to allocate its subledger entries.
_ALLOCATION_KEYS = {
    "freight": ("period", "product_class"),
    _ROUTINE_FEES: ("period", "item_code"),
    **{f"{kind}_item": CUSTOMER_MONTH_ITEM_KEYS for kind in POOL_KINDS},
    **{f"{kind}_shared": CUSTOMER_MONTH_KEYS for kind in POOL_KINDS},
}


def reconcile_subledgers(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Save and return every key whose freight, routine fees or discount pools differ from the posted ledger amounts.

    `gap` is the subledger amount minus the posted amount. Null keys are retained so that unallocatable entries
    are reported and each column's gaps sum to the total difference between the subledger and the ledger.
    """
    allocation_structs = [
        F.struct(*_account_key_columns(F.lit(name), keys), or_zero(name).alias("share"))
        for name, keys in _ALLOCATION_KEYS.items()
    ]
    posted = (
        read_ledger(spark, tables)
        .select(
            F.equal_null("product_class", F.lit(GENERIC)).alias("is_generic"),
            F.inline(F.array(*allocation_structs)),
        )
        .filter(F.col("is_generic") | (F.col("column_name") != _ROUTINE_FEES))
    )
    amount = or_zero("amount").alias("amount")
    pool_column = F.concat(
        "kind", F.when(all_not_null("item_code"), "_item").otherwise("_shared")
    )
    pools = filter_allocatable_pools(read_table(spark, tables, "discount_pools"))
    subledger_dfs = [
        pools.select(
            *_account_key_columns(pool_column, CUSTOMER_MONTH_ITEM_KEYS), amount
        )
    ] + [
        read_table(spark, tables, table).select(
            *_account_key_columns(F.lit(name), _ALLOCATION_KEYS[name]), amount
        )
        for table, name in (
            ("freight_bills", "freight"),
            ("routine_fees", _ROUTINE_FEES),
        )
    ]
    agg_exprs = alias_columns(
        entry_count=F.count("amount"),
        line_count=F.count("share"),
        entered=total("amount"),
        posted=total("share"),
        gap=total("amount") - total("share"),
    )
    combined = posted.unionByName(
        reduce(DataFrame.union, subledger_dfs), allowMissingColumns=True
    )
    variance_table = open_table(spark, location, "subledger-gaps")
    variance_table.overwrite(
        finish_totals(
            combined.groupBy("column_name", *_ALL_KEYS)
            .agg(*agg_exprs)
            .filter(F.col("gap") != 0)
        )
    )
    return variance_table.read()


def _account_key_columns(column_name: Column, keys: tuple[str, ...]) -> list[Column]:
    """Return `column_name` and all key columns, using null for any key not in `keys`."""
    return alias_columns(
        column_name=column_name,
        **{
            key: key if key in keys else F.lit(None).cast("string") for key in _ALL_KEYS
        },
    )
