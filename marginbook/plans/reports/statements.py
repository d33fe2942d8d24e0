"""Monthly financial statements. All ledger rows are included, even voided ones, and null keys form their own group.

Subtotals are rolled up from the finest-grained aggregates, so the ledger is aggregated only once.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions import measures
from marginbook.functions.columns import cube_grouping_sets, alias_columns
from marginbook.functions.money import (
    SUM_TYPE,
    add,
    finish_totals,
    or_zero,
    ratio,
    multiply,
    total,
)
from marginbook.operators import ordered
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.operators.revenue import with_two_invoice_rate
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_ledger, read_table

# What-if scenarios, each mapping ledger amount columns to multipliers.
SCENARIOS = {
    "booked": {},
    "revenue_down": {"restored_revenue": Decimal("0.95")},
    "cost_up": {"cogs": Decimal("1.10")},
    "selling_up": {"selling_expense": Decimal("1.10")},
    "combined": {
        "restored_revenue": Decimal("0.95"),
        "cogs": Decimal("1.10"),
        "selling_expense": Decimal("1.10"),
    },
}


def income_statement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the income statement by month and product class (`depth` 2), with monthly (1) and grand (0) totals."""
    amount_cols = (
        "restored_revenue",
        "base_revenue_factored",
        "discount_total",
        "cogs",
        "selling_expense",
    )
    sum_exprs = [
        total(name).alias(name) for name in (*amount_cols, *measures.PERIOD_FEES)
    ]
    group_totals = (
        read_ledger(spark, tables)
        .groupBy(*PERIOD_CLASS_KEYS)
        .agg(F.count("*").alias("line_count"), *sum_exprs)
    )
    # A placeholder row ensures the rollup emits a grand total even when the ledger is empty.
    placeholder = spark.range(1, numPartitions=1).select(F.lit(0).alias("line_count"))
    statement = (
        group_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*PERIOD_CLASS_KEYS)
        .agg(
            *alias_columns(
                depth=_rollup_depth(*PERIOD_CLASS_KEYS), line_count=F.sum("line_count")
            ),
            *sum_exprs,
        )
        .filter((F.col("line_count") > 0) | (F.col("depth") == 0))
    )
    derived_cols = alias_columns(
        other_expenses=measures.other_expenses(),
        base_margin=measures.base_margin(),
        base_margin_rate=measures.base_margin_rate(),
        sales_profit=measures.sales_profit(),
        profit=measures.profit(),
    )
    return finish_totals(
        statement.select(
            "depth", *PERIOD_CLASS_KEYS, "line_count", *amount_cols, *derived_cols
        )
    )


def sales_org_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Roll up monthly revenue, profit and customer counts by region, department and representative.

    Each unit gets its share of its parent's revenue and its profit rank among its siblings. Ranking is
    distributed across partitions, so a parent can have more children than a single task could sort.
    """
    levels = ("region_class", "sales_dept", "sales_rep")
    org_units = (
        read_ledger(spark, tables)
        .groupBy("period", *levels, "customer_id")
        .agg(
            *alias_columns(
                revenue=total("restored_revenue"), profit=total(measures.profit())
            )
        )
        .groupingSets(
            [("period", *levels[:depth]) for depth in range(len(levels) + 1)],
            "period",
            *levels,
        )
        .agg(
            *alias_columns(
                depth=_rollup_depth(*levels),
                revenue=total("revenue"),
                profit=total("profit"),
                customers=F.count_distinct("customer_id"),
            )
        )
    )
    depth = F.col("depth")
    parent_keys = {
        f"parent_{name}": F.when(depth > level + 1, F.col(name))
        for level, name in enumerate(levels[:-1])
    }
    ranked = ordered.with_running_measures(
        org_units.withColumns(parent_keys),
        ["period", "depth", *parent_keys],
        [F.desc("profit")],
        place=ordered.rank(),
        parent_revenue=ordered.group_sum("revenue", SUM_TYPE),
    )
    revenue_share = F.when(depth > 0, ratio("revenue", "parent_revenue"))
    derived_cols = alias_columns(
        revenue_share=revenue_share, profit_rank=F.col("place").cast("int")
    )
    return finish_totals(
        ranked.select(
            "period", "depth", *levels, "revenue", "profit", "customers", *derived_cols
        )
    )


def margin_band_cube(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the margin band distribution over a cube of product class, channel and business format.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for class, 2 for channel and 1 for format.
    """
    dimensions = ("product_class", "channel", "business_format")
    sum_exprs = [total(name).alias(name) for name in ("base_revenue_factored", "cogs")]
    cube = (
        read_ledger(spark, tables)
        .groupBy(*dimensions, measures.margin_band(policy=policy).alias("margin_band"))
        .agg(F.count("*").alias("line_count"), *sum_exprs)
        .groupingSets(
            cube_grouping_sets(dimensions, always=["margin_band"]),
            *dimensions,
            "margin_band",
        )
        .agg(
            *alias_columns(
                rolled_up=F.shiftright(F.grouping_id(), 1).cast("int"),
                line_count=F.sum("line_count"),
            ),
            *sum_exprs,
        )
    )
    total_line_count = F.sum("line_count").over(
        Window.partitionBy("rolled_up", *dimensions)
    )
    derived_cols = alias_columns(
        base_margin=measures.base_margin(),
        line_share=ratio("line_count", total_line_count),
    )
    return finish_totals(
        cube.select(
            "rolled_up",
            *dimensions,
            "margin_band",
            "line_count",
            "base_revenue_factored",
            *derived_cols,
        )
    )


def profit_sensitivity(
    spark: SparkSession,
    tables: Tables,
    scenarios: Mapping[str, Mapping[str, Decimal]] = SCENARIOS,
) -> DataFrame:
    """Compute profit and loss-making line counts by month and product class for all scenarios in one pass."""
    booked_profit = F.col("booked")
    scenario_profits = {
        f"profit_{index}": sum(
            (_effect(name, factor) for name, factor in factors.items()), booked_profit
        )
        for index, factors in enumerate(scenarios.values())
    }

    def aggregate_scenario(scenario: str, profit: Column) -> Column:
        scenario_total, baseline_total = (
            F.sum(value).cast("decimal(36,10)") for value in (profit, booked_profit)
        )
        fields = alias_columns(
            scenario=F.lit(scenario),
            profit=scenario_total.cast("decimal(38,10)"),
            profit_change=(scenario_total - baseline_total).cast("decimal(38,10)"),
            loss_rows=F.count_if(profit < 0),
            newly_loss_rows=F.count_if((profit < 0) & (booked_profit >= 0)),
        )
        return F.struct(*fields)

    return (
        read_ledger(spark, tables)
        .withColumn("booked", measures.profit())
        .withColumns(scenario_profits)
        .groupBy(*PERIOD_CLASS_KEYS)
        .agg(
            F.array(
                *map(aggregate_scenario, scenarios, map(F.col, scenario_profits))
            ).alias("outcomes")
        )
        .select(*PERIOD_CLASS_KEYS, F.inline("outcomes"))
        .select(
            "scenario",
            *PERIOD_CLASS_KEYS,
            "profit",
            "profit_change",
            "loss_rows",
            "newly_loss_rows",
        )
    )


def agri_deduction_statement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each product family's booked agricultural deduction and its share of the month and class total."""
    sum_exprs = [
        total(name).alias(name)
        for name in ("goods_cost", "agri_base", "agri_deduction")
    ]
    item_totals = (
        read_ledger(spark, tables)
        .groupBy(*PERIOD_CLASS_KEYS, "item_code")
        .agg(*sum_exprs)
    )
    product_lookup = broadcast_if_small(
        read_table(spark, tables, "drug_catalog").select("item_code", "product")
    )
    return finish_totals(
        join_lookup(item_totals, product_lookup, ["item_code"])
        .groupBy(*PERIOD_CLASS_KEYS, "product")
        .agg(*sum_exprs)
        .withColumn(
            "agri_deduction_total",
            F.sum("agri_deduction").over(Window.partitionBy(*PERIOD_CLASS_KEYS)),
        )
        .withColumn("share_of_total", ratio("agri_deduction", "agri_deduction_total"))
    )


def two_invoice_settlement(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute two-invoice revenue and reconcile fees due with fees booked, by month and channel representative."""
    is_home = F.col("province").isin(*policy.home_provinces)
    markup = F.col("markup_revenue")
    revenue_exprs = {
        "home_revenue": total(F.when(is_home, markup)),
        "away_revenue": total(F.when(is_home, None).otherwise(markup)),
        "away_adj": total("two_inv_away_adj"),
    }
    return finish_totals(
        read_ledger(spark, tables)
        .groupBy("period", "channel_rep")
        .agg(
            *alias_columns(
                **revenue_exprs,
                revenue_total=add(*revenue_exprs.values()),
                fee_booked=total("two_inv_fee_final"),
            )
        )
        .transform(with_two_invoice_rate, read_table(spark, tables, "fee_rates"))
        .withColumn("fee_due", multiply("revenue_total", "two_invoice_rate", SUM_TYPE))
        .withColumn("fee_gap", F.col("fee_due") - F.col("fee_booked"))
        .drop("two_invoice_rate")
    )


def _rollup_depth(*levels: str) -> Column:
    """Return the number of rollup levels a row is grouped by (0 for the grand total)."""
    return (len(levels) - sum(F.grouping(level) for level in levels)).cast("int")


def _effect(amount_col: str, factor: Decimal) -> Column:
    """Return the change in a row's profit from scaling an amount. All amounts except revenue are treated as costs."""
    return or_zero(amount_col) * F.lit(
        factor - 1 if amount_col == "restored_revenue" else 1 - factor
    )
