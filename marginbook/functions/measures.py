"""Row-level ledger measures for the profit report. Null amounts are treated as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName
from marginbook.functions.money import TOTAL_TYPE, add, divide, or_zero
from marginbook.policy import (
    BAND_HIGH,
    BAND_LOW,
    BAND_MID,
    BAND_NEGATIVE,
    DEFAULT_POLICY,
    Policy,
)

# Maps each period fee column to its rate column.
PERIOD_FEE_RATES = {
    "surtax": "surtax_rate",
    "admin_expense": "admin_rate",
    "rnd_expense": "rnd_rate",
    "finance_expense": "finance_rate",
}
PERIOD_FEES = tuple(PERIOD_FEE_RATES)


def unit_freight() -> Column:
    """Return freight per unit, or 0 if the quantity is null or zero."""
    return or_zero(divide("freight", "qty", TOTAL_TYPE))


def base_margin(
    revenue: ColumnOrName = "base_revenue_factored", cost: ColumnOrName = "cogs"
) -> Column:
    """Return factored base revenue minus cost of sales."""
    return or_zero(revenue) - or_zero(cost)


def base_margin_rate(
    revenue: ColumnOrName = "base_revenue_factored", cost: ColumnOrName = "cogs"
) -> Column:
    """Return base margin divided by factored base revenue, or null if that revenue is null or zero."""
    return divide(base_margin(revenue, cost), revenue, TOTAL_TYPE)


def margin_band(
    revenue: ColumnOrName = "base_revenue_factored",
    cost: ColumnOrName = "cogs",
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Assign a margin band based on the unrounded base margin rate.

    Returns null if the revenue or margin is zero. A rate above 100% is caused by a negative cost and is
    assigned to the negative band. The margin is compared with revenue times each threshold because
    rounding in a division could push a row into the wrong band.
    """
    abs_revenue = F.abs(or_zero(revenue))
    margin = base_margin(revenue, cost)
    margin = F.when(or_zero(revenue) < 0, -margin).otherwise(margin)
    return (
        F.when((abs_revenue == 0) | (margin == 0), None)
        .when(~margin.between(0, abs_revenue), BAND_NEGATIVE)
        .when(margin < abs_revenue * F.lit(policy.mid_band_from), BAND_LOW)
        .when(margin <= abs_revenue * F.lit(policy.mid_band_to), BAND_MID)
        .otherwise(BAND_HIGH)
    )


def other_expenses() -> Column:
    """Return the sum of surtax and administrative, R&D and finance expenses."""
    return add(*PERIOD_FEES)


def sales_profit() -> Column:
    """Return restored revenue minus cost of sales and selling expense."""
    return or_zero("restored_revenue") - add("cogs", "selling_expense")


def profit() -> Column:
    """Return sales profit minus other expenses. Revenue and cost already include discounts and freight."""
    return sales_profit() - other_expenses()
