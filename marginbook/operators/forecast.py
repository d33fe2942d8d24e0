"""Operating forecast calculation shared by generic and specialty rows."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.periods import in_periods
from marginbook.operators import costs, discounts, fees
from marginbook.operators.joins import overwrite_columns, semi_join
from marginbook.operators.posting import as_ledger_rows, generic_lines
from marginbook.operators.revisions import clear_revision_stamps, filter_specialty_rows
from marginbook.policy import FORECAST_CLASSES, DEFAULT_POLICY, Policy
from marginbook.session import run_concurrently
from marginbook.sources.inputs import (
    Tables,
    read_deliveries,
    read_table,
    require_columns,
)
from marginbook.sources.workspace import materialize

# Columns also recomputed for specialty rows, whose revenue, prices and selling expense are left unchanged.
SHARED_COLUMNS = (
    *discounts.CURRENT_DISCOUNT_COLUMNS,
    *discounts.CROSS_PERIOD_COLUMNS,
    *costs.COST_COLUMNS,
    *fees.PERIOD_FEE_COLUMNS,
)

# Columns computed for generic rows only.
_GENERIC_COLUMNS = ("routine_rate", *fees.SELLING_COLUMNS)

# Columns the stages read. Every allocation rescans them, so they are first materialized as a narrow table.
_STAGE_INPUTS = (
    *("row_id", "period", "product_class", "customer_id", "item_code", "invoice_id"),
    *(
        "qty",
        "offset_amount",
        "restored_revenue",
        "base_revenue",
        "two_inv_fee_final",
        *_GENERIC_COLUMNS,
    ),
)
_RANK = "_remainder_rank"


@dataclass(frozen=True)
class ForecastInputs:
    """All input tables for a forecast run, except the ledger."""

    deliveries: DataFrame
    base_prices: DataFrame
    discount_pools: DataFrame
    item_costs: DataFrame
    freight_bills: DataFrame
    routine_fees: DataFrame
    drug_catalog: DataFrame
    fee_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables: Tables) -> "ForecastInputs":
        """Read the inputs from `tables`. Raises `ValueError` if the source lines lack a required column."""
        require_columns(spark, tables, "source_lines")
        other_inputs = {
            field.name: read_table(spark, tables, field.name)
            for field in fields(cls)[1:]
        }
        return cls(read_deliveries(spark, tables), **other_inputs)


def build_working_set(
    ledger: DataFrame,
    inputs: ForecastInputs,
    periods: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union newly built generic rows with stored specialty rows for the given periods, in the ledger schema.

    The union must precede allocation, or a pool that spans both product classes would be allocated twice.
    """
    in_scope = in_periods(periods)
    lines = generic_lines(
        inputs.deliveries.filter(in_scope), inputs.base_prices, inputs.fee_rates, policy
    )
    generic_df = as_ledger_rows(lines, ledger, periods)
    return generic_df.unionByName(
        filter_specialty_rows(ledger).filter(in_scope), allowMissingColumns=True
    )


def compute_shared_measures(
    working_set: DataFrame,
    inputs: ForecastInputs,
    policy: Policy = DEFAULT_POLICY,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Compute discounts, costs and fees per `row_id` of a working set. Each stage builds on the previous ones.

    For rounding remainders, new rows rank above stored rows, and each set is ordered by its own id. `settled` holds
    the same run's rows from other periods. They are not recomputed, but keep their share of any shared invoice.
    """
    rank = F.coalesce(F.col("posted_line_id") + F.lit(Decimal(2**64)), F.col("row_id"))
    lines = materialize(working_set.select(*_STAGE_INPUTS, rank.alias(_RANK)))
    invoice_lines = lines
    if settled is not None:
        matching_settled_lines = semi_join(
            settled.select(*_STAGE_INPUTS, rank.alias(_RANK)),
            lines[list(discounts.INVOICE_ITEM_KEYS)],
        )
        invoice_lines = lines.unionByName(matching_settled_lines)
    offsets, item_pools, shared_pools, freight, routine_fees = run_concurrently(
        working_set.sparkSession,
        lambda: discounts.allocate_offsets(invoice_lines, _RANK),
        lambda: discounts.allocate_item_pools(lines, inputs.discount_pools, _RANK),
        lambda: discounts.allocate_shared_pools(lines, inputs.discount_pools, _RANK),
        lambda: costs.freight_spread(lines, inputs.freight_bills, _RANK),
        lambda: fees.allocate_routine_fees(lines, inputs.routine_fees, _RANK),
    )
    return (
        lines.transform(discounts.with_current_discount, offsets, policy)
        .transform(
            discounts.with_cross_period_discounts, item_pools, shared_pools, policy
        )
        .transform(costs.with_cost_of_sales, inputs.item_costs, freight, policy)
        .transform(fees.with_selling_expense, routine_fees, inputs.drug_catalog)
        .transform(fees.with_period_fees, inputs.fee_rates)
    )


def forecast_periods(
    ledger: DataFrame,
    inputs: ForecastInputs,
    periods: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Forecast the periods and return all their rows, clustered by period. Other product classes are unchanged."""
    working_set = build_working_set(ledger, inputs, periods, policy)
    measures_df = compute_shared_measures(working_set, inputs, policy, settled)
    forecast_df = overwrite_columns(
        working_set, measures_df, [*SHARED_COLUMNS, *_GENERIC_COLUMNS]
    )
    is_other_class = F.isnull("product_class") | ~F.col("product_class").isin(
        *FORECAST_CLASSES
    )
    passthrough_df = ledger.filter(in_periods(periods) & is_other_class).hint(
        "rebalance", "period"
    )
    return clear_revision_stamps(forecast_df, F.lit(True)).unionByName(
        passthrough_df, allowMissingColumns=True
    )
