"""Cost of sales: goods cost, minus the agricultural produce deduction, plus freight."""

from pyspark.sql import DataFrame

from marginbook.functions.money import AMOUNT_TYPE, add, or_zero, multiply
from marginbook.operators.allocation import Allocation, allocate_pools
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.operators.winners import select_top_per_key
from marginbook.policy import DEFAULT_POLICY, Policy

COST_COLUMNS = (
    "unit_cost",
    "goods_cost",
    "agri_base",
    "agri_deduction",
    "freight_pool",
    "freight",
    "cogs",
)


def get_latest_costs(item_costs: DataFrame) -> DataFrame:
    """Return the latest cost for each period and item. Restated costs supersede earlier ones."""
    return select_top_per_key(item_costs, ["period", "item_code"], ["cost_id"]).drop(
        "cost_id"
    )


def with_goods_cost(lines: DataFrame, item_costs: DataFrame) -> DataFrame:
    """Look up `unit_cost` and `agri_share` by period and item, and add `goods_cost` (quantity times unit cost)."""
    joined_df = join_lookup(
        lines, broadcast_if_small(get_latest_costs(item_costs)), ["period", "item_code"]
    )
    return joined_df.withColumn("goods_cost", multiply("qty", "unit_cost"))


def with_agri_deduction(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the agricultural portion of the goods cost and the additional deduction it qualifies for."""
    return (
        lines.withColumn("agri_base", multiply("goods_cost", "agri_share"))
        .withColumn("agri_deduction", multiply(policy.agri_deduction_rate, "agri_base"))
        .drop("agri_share")
    )


def freight_spread(
    lines: DataFrame, freight_bills: DataFrame, rank_column: str = "row_id"
) -> Allocation:
    """Allocate freight bills to lines by period and product class."""
    return allocate_pools(
        lines,
        freight_bills,
        ["period", "product_class"],
        rank_column,
        freight=or_zero("amount"),
    )


def with_freight(lines: DataFrame, freight: Allocation) -> DataFrame:
    """Add each line's allocated `freight` and its `freight_pool` total (null if there is no freight bill)."""
    allocated_df = freight.onto(lines, keep=["freight_pool"])
    return allocated_df.withColumn(
        "freight_pool", allocated_df["freight_pool"].cast(AMOUNT_TYPE)
    )


def with_cost_of_sales(
    lines: DataFrame,
    item_costs: DataFrame,
    freight: Allocation,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add all cost columns, including `cogs`."""
    return (
        lines.transform(with_goods_cost, item_costs)
        .transform(with_agri_deduction, policy)
        .transform(with_freight, freight)
        .withColumn(
            "cogs",
            (add("goods_cost", "freight") - or_zero("agri_deduction")).cast(
                AMOUNT_TYPE
            ),
        )
    )
