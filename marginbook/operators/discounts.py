"""On-invoice discounts, and off-invoice discount pools that are granted later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import (
    AMOUNT_TYPE,
    add,
    divide,
    or_zero,
    total,
    exclude_vat,
)
from marginbook.operators.allocation import (
    Allocation,
    allocate_pools,
    compute_allocation_terms,
)
from marginbook.policy import POOL_KINDS, DEFAULT_POLICY, Policy

ORDER = ("order_no",)
INVOICE_ITEM_KEYS = ("invoice_id", "item_code")
CUSTOMER_MONTH_KEYS = ("period", "customer_id")
CUSTOMER_MONTH_ITEM_KEYS = (*CUSTOMER_MONTH_KEYS, "item_code")

CURRENT_DISCOUNT_COLUMNS = (
    "cur_discount",
    "cur_discount_ex_tax",
    "base_revenue_pre_cross",
)
CROSS_PERIOD_COLUMNS = (
    *(
        f"{kind}_{suffix}"
        for kind in POOL_KINDS
        for suffix in ("item", "shared", "total", "ex_tax")
    ),
    "discount_total",
)


def order_totals(lines: DataFrame) -> DataFrame:
    """Sum offset expenses and quantity per order."""
    return _offset_totals(lines, ORDER, "order")


def invoice_item_totals(lines: DataFrame) -> DataFrame:
    """Sum offset expenses and quantity per invoice and item."""
    return _offset_totals(lines, INVOICE_ITEM_KEYS, "invoice_item")


def _offset_totals(lines: DataFrame, keys: tuple[str, ...], prefix: str) -> DataFrame:
    return (
        lines.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            total("offset_amount").cast(AMOUNT_TYPE).alias(f"{prefix}_offset"),
            total("qty").cast(AMOUNT_TYPE).alias(f"{prefix}_qty"),
        )
    )


def allocate_offsets(lines: DataFrame, rank_column: str = "row_id") -> Allocation:
    """Allocate offset expenses across lines with the same invoice and item.

    Most invoices list an item only once, in which case the line keeps its own offset. Excluding those
    single-line groups keeps the allocation terms much smaller than the ledger.
    """
    offset = F.nullif("offset_amount", F.lit(0))
    entries = lines.filter(all_not_null(*INVOICE_ITEM_KEYS)).select(
        *INVOICE_ITEM_KEYS, "qty", rank_column, *alias_columns(cur_discount=offset)
    )
    terms = compute_allocation_terms(
        entries, INVOICE_ITEM_KEYS, ["cur_discount"], rank_column, min_lines=2
    )
    return Allocation(terms, INVOICE_ITEM_KEYS, ["cur_discount"], rank_column)


def with_current_discount(
    lines: DataFrame, offsets: Allocation, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each line's share of its invoice offset, and the base revenue net of that discount."""
    is_standalone = F.isnull("cur_discount_pool") & (F.col("qty") != 0)
    per_unit = F.when(is_standalone, divide("offset_amount", "qty")).otherwise(
        F.col("cur_discount_per_unit")
    )
    return (
        offsets.onto(lines, keep=["cur_discount_pool", "cur_discount_per_unit"])
        .withColumns(
            {
                "cur_discount_per_unit": or_zero(per_unit).cast(AMOUNT_TYPE),
                "cur_discount": F.when(
                    is_standalone, or_zero("offset_amount")
                ).otherwise(F.col("cur_discount")),
            }
        )
        .withColumn("cur_discount_ex_tax", exclude_vat("cur_discount", policy.vat_rate))
        .withColumn(
            "base_revenue_pre_cross",
            (or_zero("base_revenue") - F.col("cur_discount_ex_tax")).cast(AMOUNT_TYPE),
        )
        .drop("cur_discount_pool")
    )


def filter_allocatable_pools(pools: DataFrame) -> DataFrame:
    """Return the cross-period and catch-up pools. Other kinds are never allocated."""
    return pools.filter(F.col("kind").isin(*POOL_KINDS))


def allocate_item_pools(
    lines: DataFrame, pools: DataFrame, rank_column: str = "row_id"
) -> Allocation:
    """Allocate pools that have an item code to lines with the same period, customer and item."""
    return _allocate_discount_pools(
        lines,
        pools.filter(all_not_null("item_code")),
        CUSTOMER_MONTH_ITEM_KEYS,
        rank_column,
        "item",
    )


def allocate_shared_pools(
    lines: DataFrame, pools: DataFrame, rank_column: str = "row_id"
) -> Allocation:
    """Allocate pools that have no item code to all lines with the same period and customer."""
    return _allocate_discount_pools(
        lines,
        pools.filter(~all_not_null("item_code")),
        CUSTOMER_MONTH_KEYS,
        rank_column,
        "shared",
    )


def _allocate_discount_pools(
    lines: DataFrame,
    pools: DataFrame,
    keys: tuple[str, ...],
    rank_column: str,
    suffix: str,
) -> Allocation:
    amounts = {
        f"{kind}_{suffix}": F.when(F.col("kind") == kind, or_zero("amount"))
        for kind in POOL_KINDS
    }
    return allocate_pools(
        lines, filter_allocatable_pools(pools), keys, rank_column, **amounts
    )


def with_discount_totals(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each pool kind's total (item + shared), with and without tax, and the overall `discount_total`."""
    totals = {
        f"{kind}_total": add(f"{kind}_item", f"{kind}_shared").cast(AMOUNT_TYPE)
        for kind in POOL_KINDS
    }
    ex_tax_totals = {
        f"{kind}_ex_tax": exclude_vat(f"{kind}_total", policy.vat_rate)
        for kind in POOL_KINDS
    }
    grand_total = {"discount_total": add("cur_discount", *totals).cast(AMOUNT_TYPE)}
    return lines.withColumns(totals).withColumns(ex_tax_totals | grand_total)


def with_cross_period_discounts(
    lines: DataFrame,
    item_pools: Allocation,
    shared_pools: Allocation,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add each line's shares of the cross-period and catch-up pools, and the discount totals."""
    return with_discount_totals(shared_pools.onto(item_pools.onto(lines)), policy)
