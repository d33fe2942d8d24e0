"""Customer profitability reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import profit
from marginbook.functions.money import (
    SUM_TYPE,
    add,
    finish_totals,
    prorate_to_cents,
    ratio,
    total,
)
from marginbook.functions.periods import is_period
from marginbook.operators import ordered
from marginbook.operators.months import latest_month
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.sources.inputs import Tables, read_ledger

# A profitable customer gets the first tier whose threshold exceeds the cumulative profit share of those ranked above it.
TIER_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def top_bottom_customers(
    spark: SparkSession, tables: Tables, places: int = 10
) -> DataFrame:
    """Return the most and least profitable customers for each month and product class.

    Each task keeps only its local top N rows per group before the ranking shuffle.
    """
    sort_key = F.when(F.col("side") == "top", -F.col("profit")).otherwise(
        F.col("profit")
    )
    rank_window = Window.partitionBy(*PERIOD_CLASS_KEYS, "side").orderBy(
        sort_key, "customer_id"
    )
    return finish_totals(
        _aggregate_customer_totals(read_ledger(spark, tables), *PERIOD_CLASS_KEYS)
        .withColumn("side", F.explode(F.lit(["top", "bottom"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(*PERIOD_CLASS_KEYS, "side", "place", "customer_id", "revenue", "profit")
    )


def customer_profit_concentration(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank customers by descending profit, with their cumulative share of total positive profit and ABC tier."""
    customers = _aggregate_customer_totals(read_ledger(spark, tables)).withColumn(
        "gain", F.greatest("profit", F.lit(0))
    )
    ranked = ordered.with_running_measures(
        customers,
        [],
        [F.desc("profit"), "customer_id"],
        place=ordered.rank(),
        before=ordered.sum_before("profit", SUM_TYPE),
        earned=ordered.group_sum("gain", SUM_TYPE),
    )
    tier = F.when(F.col("profit") <= 0, "loss")
    for name, threshold in TIER_THRESHOLDS.items():
        tier = tier.when(F.col("before") < F.col("earned") * F.lit(threshold), name)
    cumulative_profit = add("before", "profit")
    metric_cols = alias_columns(
        cumulative_profit=cumulative_profit,
        cumulative_share=ratio(cumulative_profit, "earned"),
        tier=tier.otherwise("C"),
    )
    return finish_totals(
        ranked.select("customer_id", "revenue", "profit", "place", *metric_cols)
    )


def price_volume_cost_bridge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Decompose each customer's year-over-year gross profit change into volume, price and cost effects.

    Only items sold in both years can be decomposed. Items gained or lost make up `other_effect`.
    """
    ledger = read_ledger(spark, tables)
    current_year = latest_month(ledger) // 12
    years = {"before": f"{current_year - 1:04d}", "after": f"{current_year:04d}"}
    items = (
        ledger.filter(
            F.col("period").between(f"{years['before']}-01", f"{years['after']}-12")
            & is_period("period")
        )
        .groupBy("customer_id", "item_code")
        .agg(
            *(
                total(
                    F.when(F.col("period").startswith(year), F.col(source_col))
                ).alias(f"{name}_{suffix}")
                for suffix, year in years.items()
                for name, source_col in (
                    ("qty", "qty"),
                    ("revenue", "restored_revenue"),
                    ("cost", "cogs"),
                )
            )
        )
        .withColumns(
            {
                f"gross_profit_{suffix}": F.col(f"revenue_{suffix}")
                - F.col(f"cost_{suffix}")
                for suffix in years
            }
        )
    )
    effects = _bridge_effect_exprs()
    sum_exprs = [
        total(name).alias(name)
        for name in ("gross_profit_before", *effects, "gross_profit_after")
    ]
    customers = items.withColumns(effects).groupBy("customer_id").agg(*sum_exprs)
    other_effect = (
        F.col("gross_profit_after") - add("gross_profit_before", *effects)
    ).alias("other_effect")
    return finish_totals(
        customers.select(
            "customer_id",
            "gross_profit_before",
            *effects,
            other_effect,
            "gross_profit_after",
        )
    )


def _bridge_effect_exprs() -> dict[str, Column]:
    """Build the bridge effect expressions from prior-year amounts scaled to the current-year quantity."""
    qty_before = F.col("qty_before")
    qty_after = F.col("qty_after")
    divisor = F.when((qty_before > 0) & (qty_after > 0), qty_before)
    return {
        "volume_effect": prorate_to_cents(
            [("gross_profit_before", qty_after - qty_before)], divisor
        ),
        "price_effect": prorate_to_cents(
            [("revenue_after", qty_before), ("revenue_before", -qty_after)], divisor
        ),
        "cost_effect": prorate_to_cents(
            [("cost_before", qty_after), ("cost_after", -qty_before)], divisor
        ),
    }


def _aggregate_customer_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    return (
        ledger.filter(all_not_null("customer_id"))
        .groupBy(*keys, "customer_id")
        .agg(*alias_columns(revenue=total("restored_revenue"), profit=total(profit())))
    )
