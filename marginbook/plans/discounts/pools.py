"""Discount pool analysis: allocation balances, booking lags, accruals and the gross-to-net waterfall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import add, finish_totals, or_zero, ratio, total
from marginbook.functions.periods import period_to_month
from marginbook.operators.discounts import (
    CUSTOMER_MONTH_KEYS,
    CUSTOMER_MONTH_ITEM_KEYS,
    filter_allocatable_pools,
)
from marginbook.operators.joins import join_lookup
from marginbook.operators.months import fill_missing_months, latest_month, with_month
from marginbook.policy import POOL_KINDS
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.workspace import materialize


def discount_pool_balance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each pool's allocated and unallocated amounts, with the reason if it cannot be allocated."""
    entries = read_table(spark, tables, "discount_pools")
    pools = entries.groupBy(*CUSTOMER_MONTH_ITEM_KEYS, "kind").agg(
        total("amount").alias("pool_amount")
    )

    # As in the pools table, a null item code represents all of the customer's items.
    sales_totals = (
        read_ledger(spark, tables)
        .filter(all_not_null(*CUSTOMER_MONTH_KEYS))
        .groupingSets(
            [CUSTOMER_MONTH_ITEM_KEYS, CUSTOMER_MONTH_KEYS], *CUSTOMER_MONTH_ITEM_KEYS
        )
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                total_qty=total("qty"),
                all_items=F.grouping("item_code"),
            )
        )
        .filter(all_not_null("item_code") | (F.col("all_items") == 1))
        .drop("all_items")
    )
    outcome = (
        F.when(F.isnull("kind") | ~F.col("kind").isin(*POOL_KINDS), "unknown_kind")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("total_qty") == 0, "zero_qty")
        .otherwise("spread")
    )
    is_allocated = F.col("outcome") == "spread"
    amount = F.col("pool_amount")
    return finish_totals(
        join_lookup(pools, sales_totals, CUSTOMER_MONTH_ITEM_KEYS, null_keys_match=True)
        .withColumns({name: or_zero(name) for name in ("line_count", "total_qty")})
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "allocated": F.when(is_allocated, amount).otherwise(0),
                "unallocated": F.when(is_allocated, 0).otherwise(amount),
            }
        )
    )


def discount_lag_triangle(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build a triangle of discounts by sales month and booking lag in months, as a basis for accruals."""
    return _build_lag_triangle(
        read_table(spark, tables, "discount_pools"), read_ledger(spark, tables)
    )


def _build_lag_triangle(pools: DataFrame, ledger: DataFrame) -> DataFrame:
    earned_month = period_to_month("earned_period")
    pools = with_month(pools).filter(F.col("month") >= earned_month)
    # Add a placeholder so every earned period starts at lag 0, even if nothing was booked that month.
    bookings = F.array(
        F.struct("month", "amount"),
        F.struct(*alias_columns(month=earned_month, amount=F.lit(None))),
    )
    booked_totals = (
        pools.select("earned_period", F.inline(bookings))
        .groupBy("earned_period", "month")
        .agg(total("amount").alias("amount"))
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("earned_period").orderBy("month")
    )
    triangle = fill_missing_months(
        booked_totals, ["earned_period"], F.lit(latest_month(pools))
    ).select(
        "earned_period",
        *alias_columns(
            lag_months=F.col("month") - earned_month,
            amount="amount",
            cumulative_amount=running_total,
        ),
    )
    sales = ledger.groupBy(F.col("period").alias("earned_period")).agg(
        total("gross_amount").alias("gross_sales")
    )
    return finish_totals(
        join_lookup(triangle, sales, ["earned_period"]).withColumns(
            {
                "gross_sales": or_zero("gross_sales"),
                "cumulative_rate": ratio("cumulative_amount", "gross_sales"),
            }
        )
    )


def discount_accrual(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the outstanding discounts to accrue for each sales month.

    The discount-to-sales rate for each lag is estimated from the months that have reached that lag. Each
    month accrues the rates of all lags it has not yet reached, even if no discounts have been booked for
    it so far.
    """
    ledger = read_ledger(spark, tables)
    pools = read_table(spark, tables, "discount_pools")
    sales_months = ledger.select(
        "period", F.col("period").alias("earned_period")
    ).distinct()
    triangle = materialize(
        _build_lag_triangle(
            pools.unionByName(sales_months, allowMissingColumns=True), ledger
        )
    )
    lag = F.col("lag_months")
    pending_rates_by_age = (
        triangle.filter((F.col("gross_sales") > 0) & (lag > 0))
        .groupBy(lag)
        .agg(ratio(total("amount"), total("gross_sales")).alias("rate"))
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), lag - 1)))
        .groupBy("age_months")
        .agg(F.sum("rate").alias("pending_rate"))
    )
    monthly_totals = triangle.groupBy("earned_period").agg(
        *alias_columns(
            age_months=F.max(lag),
            gross_sales=F.max("gross_sales"),
            booked=total("amount"),
        )
    )
    pending_rate = or_zero("pending_rate")
    return finish_totals(
        join_lookup(monthly_totals, pending_rates_by_age, ["age_months"]).withColumns(
            {
                "pending_rate": pending_rate,
                "accrual": F.greatest("gross_sales", F.lit(0)) * pending_rate,
            }
        )
    )


def gross_to_net_waterfall(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the waterfall from list value to pocket amount per customer and month. All amounts include tax.

    Pools are attributed to the period in which they were earned, regardless of when they were booked.
    """
    keys = ("customer_id", "period")
    invoices = read_ledger(spark, tables).select(
        *keys, "line_discount", "offset_amount", *alias_columns(invoiced="gross_amount")
    )
    amounts_by_kind = {
        f"{kind}_pools": F.when(F.col("kind") == kind, F.col("amount"))
        for kind in POOL_KINDS
    }
    pools = filter_allocatable_pools(
        read_table(spark, tables, "discount_pools")
    ).select("customer_id", *alias_columns(period="earned_period", **amounts_by_kind))
    invoice_columns = ("line_discount", "offset_amount", "invoiced")
    return finish_totals(
        invoices.unionByName(pools, allowMissingColumns=True)
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in (*invoice_columns, *amounts_by_kind))
        )
        .select(
            *keys,
            add(*invoice_columns).alias("list_value"),
            *invoice_columns,
            *amounts_by_kind,
        )
        .withColumn("pocket_amount", F.col("invoiced") - add(*amounts_by_kind))
        .withColumn("pocket_rate", ratio("pocket_amount", "list_value"))
    )
