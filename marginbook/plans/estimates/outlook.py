"""Profit forecast for the twelve months after the last booked month.

The forecast is bottom-up. Each (item, province, channel) group is projected independently from the last twelve
booked months and rounded to cents. Rollups sum those rows, so all aggregation levels reconcile exactly.

- Quantity is the group's monthly average, scaled by the item's seasonal factor and half its year-over-year growth.
- Revenue per unit is the group's historical value, adjusted for the item's recent base price change.
- Discounts use the ratio of discount pools to revenue: item-specific pools plus a pro rata share of shared pools.
- Cost per unit is the item's latest non-null cost, less the agricultural deduction, plus the group's freight.
- Selling expense keeps its booked share of revenue, and period fees use their latest forecast rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import (
    cube_grouping_sets,
    all_not_null,
    clamp,
    alias_columns,
)
from marginbook.functions.measures import PERIOD_FEE_RATES
from marginbook.functions.money import (
    SUM_TYPE,
    add,
    finish_totals,
    or_zero,
    ratio,
    total,
)
from marginbook.functions.periods import month_to_period
from marginbook.operators.discounts import filter_allocatable_pools
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.operators.months import month_span, with_month
from marginbook.operators.winners import select_top_per_key
from marginbook.plans.estimates.seasons import with_seasonal_factor
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.workspace import materialize

DIMENSIONS = ("item_code", "province", "channel")
_BOOKED_MEASURES = (
    "qty",
    "restored_revenue",
    "goods_cost",
    "freight",
    "selling_expense",
)


def next_year_profit_forecast(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast quantity, revenue, discounts, costs and profit for each of the next twelve months.

    Returns a row for every combination of item, province and channel, and for every rollup of them.
    `rolled_up` is a bitmask: 4 for all items, 2 for all provinces and 1 for all channels. As in the report,
    `profit` is before discount pools; `profit_after_discounts` subtracts them, net of tax.
    """
    agg_exprs = alias_columns(
        lines=F.count("*"),
        costed_qty=total(F.when(all_not_null("goods_cost"), F.col("qty"))),
        **{name: total(name) for name in _BOOKED_MEASURES},
    )
    history = materialize(
        with_month(
            read_ledger(spark, tables).groupBy(*DIMENSIONS, "period").agg(*agg_exprs)
        )
    )
    first_month, last_month = month_span(history)
    forecast_month = F.explode(F.lit(list(range(last_month + 1, last_month + 13))))
    monthly_base = _build_forecast_base(
        spark, tables, history, first_month, last_month
    ).withColumn("month", forecast_month)

    projections = _projection_exprs(min(12, last_month - first_month + 1), policy)
    leaf_forecasts = with_seasonal_factor(monthly_base, history, last_month).select(
        "month",
        *DIMENSIONS,
        *(
            F.round(value, 2).cast(SUM_TYPE).alias(name)
            for name, value in projections.items()
        ),
    )
    profit = F.col("revenue") - add("cogs", "selling_expense", "other_expenses")
    return finish_totals(
        leaf_forecasts.groupingSets(
            cube_grouping_sets(DIMENSIONS, always=["month"]), "month", *DIMENSIONS
        )
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(total(name).alias(name) for name in projections),
        )
        .select(
            "rolled_up",
            month_to_period("month").alias("period"),
            *DIMENSIONS,
            *projections,
            *alias_columns(
                profit=profit, profit_after_discounts=profit - F.col("discounts")
            ),
        )
    )


def _build_forecast_base(
    spark: SparkSession,
    tables: Tables,
    history: DataFrame,
    first_month: int,
    last_month: int,
) -> DataFrame:
    """Return trailing twelve-month totals and projection factors for each group with positive net quantity."""
    in_last_year = F.col("month").between(last_month - 11, last_month)
    last_year = history.filter(in_last_year)
    pools = with_month(
        filter_allocatable_pools(read_table(spark, tables, "discount_pools"))
    ).filter(in_last_year)
    base_df = last_year.groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in (*_BOOKED_MEASURES, "costed_qty"))
    )
    for item_lookup in (
        _compute_item_growth(history, first_month, last_month),
        _compute_price_changes(
            with_month(read_table(spark, tables, "base_prices")).filter(in_last_year),
            last_month,
        ),
        _get_latest_costs(read_table(spark, tables, "item_costs")),
        pools.groupBy("item_code").agg(F.sum("amount").alias("item_pools")),
    ):
        base_df = join_lookup(base_df, broadcast_if_small(item_lookup), ["item_code"])

    shared_pool_total = (
        pools.filter(F.isnull("item_code")).agg(F.sum("amount")).scalar()
    )
    total_revenue = last_year.agg(F.sum("restored_revenue")).scalar()
    return base_df.filter(F.col("qty") > 0).withColumns(
        {
            "pool_rate": add(
                ratio("item_pools", "item_revenue"),
                ratio(shared_pool_total, total_revenue),
            ),
            "fee_rate": _latest_fee_rate(read_table(spark, tables, "fee_rates")),
        }
    )


def _projection_exprs(months_booked: int, policy: Policy) -> dict[str, Column]:
    """Build expressions for a future month's measures from a group's booked totals and its item's factors."""
    volume_factor = F.col("season") * (1 + or_zero("growth") / 2) / months_booked
    revenue_factor = volume_factor * F.coalesce("price_move", F.lit(1.0))
    qty = F.col("qty") * volume_factor
    revenue = F.col("restored_revenue") * revenue_factor
    deduction_rate = or_zero("agri_share") * float(policy.agri_deduction_rate)
    unit_cost = or_zero(
        F.coalesce(
            F.col("unit_cost") * (1 - deduction_rate), ratio("goods_cost", "costed_qty")
        )
    )
    return {
        "qty": qty,
        "revenue": revenue,
        "discounts": revenue * F.col("pool_rate") / float(1 + policy.vat_rate),
        "cogs": qty * unit_cost + F.col("freight") * volume_factor,
        "selling_expense": F.col("selling_expense") * revenue_factor,
        "other_expenses": revenue * F.col("fee_rate"),
    }


def _compute_item_growth(
    history: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Compute each item's trailing twelve-month revenue and its quantity growth over months booked in both years."""
    month = F.col("month")
    start_month = max(last_month - 11, first_month + 12)
    current_qty, prior_qty = (
        F.sum(F.when(month.between(start_month - lag, last_month - lag), F.col("qty")))
        for lag in (0, 12)
    )
    return history.groupBy("item_code").agg(
        F.when(
            prior_qty > 0, clamp(ratio(or_zero(current_qty), prior_qty) - 1, -0.5, 0.5)
        ).alias("growth"),
        F.sum(F.when(month > last_month - 12, F.col("restored_revenue"))).alias(
            "item_revenue"
        ),
    )


def _compute_price_changes(base_prices: DataFrame, last_month: int) -> DataFrame:
    """Compute each item's ratio of last-quarter to full-year base price, using medians for robustness to typos."""
    price = F.col("unit_base_price").cast("double")
    recent_median = F.percentile_approx(
        F.when(F.col("month") > last_month - 3, price), 0.5
    )
    price_ratio = F.when(
        recent_median.isNotNull(),
        clamp(recent_median / F.percentile_approx(price, 0.5), 0.8, 1.25),
    )
    return (
        base_prices.filter(price > 0)
        .groupBy("item_code")
        .agg(price_ratio.alias("price_move"))
    )


def _get_latest_costs(item_costs: DataFrame) -> DataFrame:
    non_null_costs = with_month(item_costs).filter(all_not_null("unit_cost"))
    return select_top_per_key(
        non_null_costs, ["item_code"], ["month", "cost_id"]
    ).select("item_code", "unit_cost", "agri_share")


def _latest_fee_rate(fee_rates: DataFrame) -> Column:
    """Sum the latest non-null rate of each of the four period fees."""
    latest_rates = (
        F.max_by(rate, F.when(all_not_null(rate), F.col("month")))
        for rate in PERIOD_FEE_RATES.values()
    )
    return with_month(fee_rates).agg(add(*latest_rates)).scalar()
