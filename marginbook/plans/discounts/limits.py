"""Apply discounts capped at invoiced amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, clamp, alias_columns
from marginbook.functions.money import SUM_TYPE, finish_totals, ratio, total
from marginbook.functions.periods import month_to_period
from marginbook.operators import ordered
from marginbook.operators.discounts import CUSTOMER_MONTH_KEYS, filter_allocatable_pools
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.operators.months import latest_month, with_month
from marginbook.sources.inputs import Tables, read_ledger, read_table


def discount_carry_forward(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute monthly discount balances per customer, carrying forward any excess over the invoiced amount.

    Each balance depends on the previous one, so a customer's months are processed sequentially. Pre-aggregating
    limits the collected array to one small entry per month, regardless of the customer's row count.
    """
    ledger = read_ledger(spark, tables)
    pools = read_table(spark, tables, "discount_pools")
    last_month = latest_month(ledger.select("period").union(pools.select("period")))
    monthly_totals = with_month(
        filter_allocatable_pools(pools)
        .select(*CUSTOMER_MONTH_KEYS, "pool_id", "amount")
        .unionByName(
            ledger.select(*CUSTOMER_MONTH_KEYS, "gross_amount"),
            allowMissingColumns=True,
        )
        .filter(all_not_null("customer_id"))
        .groupBy(*CUSTOMER_MONTH_KEYS)
        .agg(
            *alias_columns(
                pools=F.count("pool_id"),
                granted=total("amount"),
                capacity=F.greatest(total("gross_amount"), F.lit(0)),
            )
        )
    )
    accounts = (
        monthly_totals.groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("pools") > 0, F.col("month"))).alias("opened"),
            F.sort_array(
                F.collect_list(F.struct("month", "granted", "capacity"))
            ).alias("entries"),
        )
        .filter(all_not_null("opened"))
        .withColumn(
            "entries",
            F.filter("entries", lambda entry: entry["month"] >= F.col("opened")),
        )
        .withColumn(
            "balances",
            F.aggregate(
                "entries", F.array(F.lit(0).cast(SUM_TYPE)), _append_next_balance
            ),
        )
    )

    def build_balance_span(entry: Column, index: Column) -> Column:
        end_month = F.coalesce(
            F.get("entries", index + 1)["month"] - 1, F.lit(last_month)
        )
        balances = alias_columns(
            before=F.get("balances", index), closing=F.get("balances", index + 1)
        )
        return F.struct(entry.alias("entry"), end_month.alias("until"), *balances)

    # Forward-fill the last closing balance into months with no invoices or pools.
    is_active = F.col("month") == F.col("entry.month")
    return finish_totals(
        accounts.select(
            "customer_id", F.inline_outer(F.transform("entries", build_balance_span))
        )
        .withColumn("month", F.explode(F.sequence("entry.month", "until")))
        .select(
            "customer_id",
            *alias_columns(
                period=month_to_period("month"),
                opening=F.when(is_active, F.col("before")).otherwise(F.col("closing")),
                granted=F.when(is_active, F.col("entry.granted")).otherwise(0),
                capacity=F.when(is_active, F.col("entry.capacity")).otherwise(0),
                applied=F.when(
                    is_active, F.expr("before + entry.granted - closing")
                ).otherwise(0),
                closing="closing",
            ),
        )
    )


def _append_next_balance(balances: Column, entry: Column) -> Column:
    available = F.element_at(balances, -1) + entry["granted"]
    applied = clamp(available, 0, entry["capacity"])
    return F.array_append(balances, (available - applied).cast(SUM_TYPE))


def capped_discount_allocation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Allocate shared pools by quantity, capping each line at its invoiced amount.

    Uses water-filling: any excess over a line's cap raises the per-unit discount (`level`) for uncapped lines.
    `unallocated` is the remainder once every line is capped.
    """
    pools = (
        filter_allocatable_pools(read_table(spark, tables, "discount_pools"))
        .filter(F.isnull("item_code"))
        .groupBy(*CUSTOMER_MONTH_KEYS)
        .agg(total("amount").alias("pool"))
        .filter(F.col("pool") > 0)
    )
    sales = (
        read_ledger(spark, tables)
        .filter((F.col("qty") > 0) & (F.col("gross_amount") > 0))
        .select("row_id", *CUSTOMER_MONTH_KEYS, "qty", "gross_amount")
    )
    fill_levels = _compute_fill_levels(
        join_skewed_lookup(
            sales, broadcast_if_small(pools), CUSTOMER_MONTH_KEYS, "inner"
        )
    )
    uncapped_discount = F.when(F.col("excess") < 0, F.col("qty") * F.col("level"))
    return finish_totals(
        join_skewed_lookup(
            sales, broadcast_if_small(fill_levels), CUSTOMER_MONTH_KEYS, "inner"
        ).select(
            "row_id",
            F.least(F.col("gross_amount").cast("double"), uncapped_discount).alias(
                "discount"
            ),
            F.greatest("excess", F.lit(0)).alias("unallocated"),
        )
    )


def _compute_fill_levels(sales: DataFrame) -> DataFrame:
    """Compute the water-filling level (per-unit discount) for each customer and month.

    Lines reach their caps in unit price order. Assuming all lines below a given price are capped yields a
    lower bound on the level. The bound is exact at the true cutoff price, so take the maximum.
    """
    totals_by_price = sales.groupBy(
        *CUSTOMER_MONTH_KEYS, "pool", ratio("gross_amount", "qty").alias("price")
    ).agg(*alias_columns(qty=total("qty"), gross=total("gross_amount")))
    running_totals = ordered.with_running_measures(
        totals_by_price,
        CUSTOMER_MONTH_KEYS,
        ["price"],
        full_gross=ordered.sum_before("gross", SUM_TYPE),
        full_qty=ordered.sum_before("qty", SUM_TYPE),
        all_qty=ordered.group_sum("qty", SUM_TYPE),
    )
    candidate_level = ratio(
        F.col("pool") - F.col("full_gross"), F.col("all_qty") - F.col("full_qty")
    )
    return running_totals.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        *alias_columns(
            level=F.max(candidate_level), excess=F.max("pool") - total("gross")
        )
    )
