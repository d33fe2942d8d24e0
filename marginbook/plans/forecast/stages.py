"""Individual forecast stages, recomputed from the stored ledger without modifying it.

Each returns the values a run would write to one group of columns, so that a stage can be inspected in isolation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators import costs, discounts, fees, revenue
from marginbook.operators.forecast import ForecastInputs, build_working_set
from marginbook.operators.months import collect_valid_periods
from marginbook.operators.revisions import filter_specialty_rows
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_deliveries, read_ledger, read_table
from marginbook.sources.stored import open_table


def load_specialty_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the stored specialty rows for the open periods. A run preserves their ids and revenue."""
    periods = collect_valid_periods(read_deliveries(spark, tables))
    return filter_specialty_rows(read_ledger(spark, tables)).filter(
        F.col("period").isin(periods)
    )


def build_shared_working_set(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the input to the shared stages: new generic rows and stored specialty rows for the open periods."""
    inputs = ForecastInputs.read(spark, tables)
    return build_working_set(
        read_ledger(spark, tables),
        inputs,
        collect_valid_periods(inputs.deliveries),
        policy,
    )


def restore_revenue(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's revenue before cross-period adjustments and offset expenses were netted."""
    df = revenue.with_restored_revenue(read_ledger(spark, tables), policy)
    return df.select(
        "row_id", "restored_revenue", "pre_offset_amount", "pre_offset_ex_tax"
    )


def base_revenue(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's revenue at its stored base price."""
    df = revenue.with_base_revenue(read_ledger(spark, tables), policy)
    return df.select(
        "row_id",
        "base_amount",
        "base_revenue",
        "base_revenue_total",
        "base_revenue_factored",
    )


def markup_revenue(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's markup: the amount invoiced above its stored base amount."""
    df = revenue.with_markup_revenue(read_ledger(spark, tables), policy)
    return df.select(
        "row_id", "markup_amount", "markup_revenue", "markup_revenue_total"
    )


def two_invoice(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's home and away revenue under the two-invoice scheme, and the resulting fee."""
    df = revenue.with_two_invoice_revenue(read_ledger(spark, tables), policy)
    return revenue.with_two_invoice_fee(
        df, read_table(spark, tables, "fee_rates")
    ).select(
        "row_id",
        *(
            "two_inv_home_revenue",
            "two_inv_away_revenue",
            "two_inv_away_total",
            "two_inv_revenue_total",
        ),
        *("two_inv_fee_calc", "two_inv_fee_final"),
    )


def current_discount(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate the offset expenses of each invoice and item across the matching lines."""
    ledger = read_ledger(spark, tables)
    df = discounts.with_current_discount(
        ledger, discounts.allocate_offsets(ledger), policy
    )
    return df.select(
        "row_id", "cur_discount_per_unit", *discounts.CURRENT_DISCOUNT_COLUMNS
    )


def cross_period_item_discount(spark: SparkSession, tables: Tables) -> DataFrame:
    """Allocate item-level discount pools to the rows matching their month, customer and item."""
    ledger = read_ledger(spark, tables)
    allocation = discounts.allocate_item_pools(
        ledger, read_table(spark, tables, "discount_pools")
    )
    return allocation.onto(ledger).select("row_id", *allocation.names)


def cross_period_shared_discount(spark: SparkSession, tables: Tables) -> DataFrame:
    """Allocate customer-level discount pools to the rows matching their month and customer."""
    ledger = read_ledger(spark, tables)
    allocation = discounts.allocate_shared_pools(
        ledger, read_table(spark, tables, "discount_pools")
    )
    return allocation.onto(ledger).select("row_id", *allocation.names)


def discount_totals(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's discount totals from its stored allocations."""
    df = discounts.with_discount_totals(read_ledger(spark, tables), policy)
    return df.select(
        "row_id",
        "cross_total",
        "cross_ex_tax",
        "catchup_total",
        "catchup_ex_tax",
        "discount_total",
    )


def goods_cost(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each row's goods cost: quantity times the item's latest unit cost for the month."""
    df = costs.with_goods_cost(
        read_ledger(spark, tables), read_table(spark, tables, "item_costs")
    )
    return df.select("row_id", "unit_cost", "goods_cost")


def agri_deduction(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the agricultural portion of each row's goods cost, and the resulting deduction."""
    df = costs.with_goods_cost(
        read_ledger(spark, tables), read_table(spark, tables, "item_costs")
    )
    return costs.with_agri_deduction(df, policy).select(
        "row_id", "agri_base", "agri_deduction"
    )


def allocate_freight(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Allocate freight bills across the rows of the same month and product class, with no rounding loss.

    Bills that cannot be allocated are written to `location` for manual posting.
    """
    ledger = read_ledger(spark, tables)
    allocation = costs.freight_spread(
        ledger, read_table(spark, tables, "freight_bills")
    )
    open_table(spark, location, "unspread-freight").overwrite(allocation.leftover())
    return costs.with_freight(ledger, allocation).select(
        "row_id", "freight_pool", "freight"
    )


def cost_of_sales(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each row's cost of sales and its components: goods cost, agricultural deduction and freight."""
    ledger = read_ledger(spark, tables)
    freight = costs.freight_spread(ledger, read_table(spark, tables, "freight_bills"))
    df = costs.with_cost_of_sales(
        ledger, read_table(spark, tables, "item_costs"), freight, policy
    )
    return df.select(
        "row_id",
        "unit_cost",
        "goods_cost",
        "agri_base",
        "agri_deduction",
        "freight",
        "cogs",
    )


def selling_expense(spark: SparkSession, tables: Tables) -> DataFrame:
    """Recompute routine fees and selling expense for generic rows. Other rows keep their stored values."""
    ledger = read_ledger(spark, tables)
    routine_fees = fees.allocate_routine_fees(
        ledger, read_table(spark, tables, "routine_fees")
    )
    df = fees.with_selling_expense(
        ledger, routine_fees, read_table(spark, tables, "drug_catalog")
    )
    return df.select("row_id", *fees.SELLING_COLUMNS)


def period_fees(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute surtax and administrative, R&D and finance expenses at each month's forecast rates."""
    df = fees.with_period_fees(
        read_ledger(spark, tables), read_table(spark, tables, "fee_rates")
    )
    return df.select("row_id", *fees.PERIOD_FEE_COLUMNS)
