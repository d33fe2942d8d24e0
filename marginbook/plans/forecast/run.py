"""The full forecast job, plus standalone jobs for generic lines and cross-period discounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null
from marginbook.functions.measures import PERIOD_FEES, profit
from marginbook.functions.money import TOTAL_TYPE
from marginbook.functions.periods import validate_periods, in_periods
from marginbook.operators import discounts
from marginbook.operators.forecast import ForecastInputs, forecast_periods
from marginbook.operators.joins import overwrite_columns
from marginbook.operators.months import any_by_period, collect_valid_periods
from marginbook.operators.posting import (
    generic_lines,
    line_identity,
    filter_unpostable_lines,
)
from marginbook.operators.revisions import clear_revision_stamps
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.session import run_concurrently
from marginbook.sources.inputs import (
    Tables,
    read_deliveries,
    read_table,
    require_columns,
)
from marginbook.sources.stored import open_ledger, open_table
from marginbook.sources.versioned import Draft, VersionedTable

_FORECAST_OUTPUT_COLUMNS = (
    *("period", "product_class", "customer_id", "item_code", "qty"),
    *("restored_revenue", "unit_base_price", "base_revenue_factored"),
    *("cur_discount", "cross_total", "catchup_total", "discount_total"),
    *("goods_cost", "agri_deduction", "freight", "cogs"),
    *("routine_fee_total", "selling_expense", *PERIOD_FEES),
)
_GENERIC_OUTPUT_COLUMNS = (
    *(
        "period",
        "unit_base_price",
        "restored_revenue",
        "pre_offset_amount",
        "pre_offset_ex_tax",
    ),
    *("base_amount", "base_revenue", "base_revenue_total", "base_revenue_factored"),
    *("markup_amount", "markup_revenue", "markup_revenue_total"),
    *(
        "two_inv_home_revenue",
        "two_inv_away_revenue",
        "two_inv_revenue_total",
        "two_inv_fee_final",
    ),
)


def run_forecast(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    periods: Sequence[str] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the forecast for some or all open periods and save it as a new version of the ledger.

    Generic rows in these periods are rebuilt from the source lines. Specialty rows are kept, with recomputed
    discounts, costs and period fees. Other periods are not rewritten, and are only scanned for ids within the new
    lines' id range. Generic lines without a valid period go to the side table `bad_period_lines`. If a line was
    previously posted to another period, that row is kept and reported in `stale_postings`.

    Returns the main measures for every row of the saved ledger.
    """
    inputs = ForecastInputs.read(spark, tables)
    ledger = open_ledger(spark, tables, location)
    periods = resolve_run_periods(inputs.deliveries, periods)
    stored_df = ledger.read()
    forecast_df = forecast_periods(stored_df, inputs, periods, policy)
    ledger.replace_periods(
        write_forecast_draft(ledger, stored_df, forecast_df, inputs, periods), periods
    )
    return ledger.read().select(
        *line_identity(periods),
        *_FORECAST_OUTPUT_COLUMNS,
        profit().cast(TOTAL_TYPE).alias("profit"),
    )


def resolve_run_periods(
    deliveries: DataFrame, requested_periods: Sequence[str] | None = None
) -> list[str]:
    """Return the requested periods, defaulting to all open periods (those that have source lines).

    Raises `ValueError` for a closed period, since running it would delete its generic rows.
    """
    open_periods = collect_valid_periods(deliveries)
    periods = (
        open_periods
        if requested_periods is None
        else validate_periods(requested_periods)
    )
    closed_periods = sorted(set(periods) - set(open_periods))
    if closed_periods:
        raise ValueError(f"the source has no lines for {closed_periods}")
    return periods


def write_forecast_draft(
    ledger: VersionedTable,
    stored_df: DataFrame,
    forecast_df: DataFrame,
    inputs: ForecastInputs,
    periods: Sequence[str],
) -> Draft:
    """Write the `forecast_periods` output for `stored_df` as an uncommitted draft, and populate the side tables.

    Raises `ValueError` on duplicate row ids, since downstream jobs use `row_id` as a join key.
    """
    draft, _ = run_concurrently(
        inputs.deliveries.sparkSession,
        lambda: ledger.draft(forecast_df, grouped=True),
        lambda: ledger.side_table("bad_period_lines").overwrite(
            filter_unpostable_lines(inputs.deliveries)
        ),
    )
    draft_df = ledger.read_draft(draft)
    if (
        duplicate := draft_df.groupBy("row_id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"row id {duplicate.row_id} would occur more than once; the run was not saved"
        )
    if "posted_line_id" in stored_df.columns:
        posted_ids = draft_df.select("posted_line_id").filter(
            all_not_null("posted_line_id")
        )
        in_range = F.col("posted_line_id").between(
            *posted_ids.agg(F.min("posted_line_id"), F.max("posted_line_id")).first()
        )
        stale_df = stored_df.filter(in_range & ~in_periods(periods)).join(
            posted_ids, "posted_line_id", "left_semi"
        )
        ledger.side_table("stale_postings").overwrite(
            stale_df.select("row_id", "posted_line_id", "period", "net_amount")
        )
    return draft


def build_generic_lines(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Transform generic source lines into priced ledger lines and save them, overwriting the periods they cover.

    Each line is enriched with the previous month's base price, its base and markup revenue and its two-invoice fee.
    Lines without a valid period go to the side table `bad_period_lines`.
    """
    require_columns(spark, tables, "source_lines")
    deliveries = read_deliveries(spark, tables)
    prices = read_table(spark, tables, "base_prices")
    rates = read_table(spark, tables, "fee_rates")
    table = open_table(spark, location, "generic-lines", by_period=True)
    draft, _ = run_concurrently(
        spark,
        lambda: table.draft(
            generic_lines(deliveries, prices, rates, policy).withColumnRenamed(
                "id", "source_id"
            )
        ),
        lambda: table.side_table("bad_period_lines").overwrite(
            filter_unpostable_lines(deliveries)
        ),
    )
    table.replace_periods(draft, [part.period for part in draft.parts])
    return table.read().select(F.col("source_id").alias("id"), *_GENERIC_OUTPUT_COLUMNS)


def apply_cross_period(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Allocate the cross-period and catch-up pools across the whole ledger and write the allocations back.

    Only the nine cross-period columns are updated, except that a row's revision stamp is cleared if its discount total
    changes. Only periods with changed allocations are rewritten; if there are none, no version is committed. Pools
    with no matching rows, or no quantity to allocate by, go to the side table `unspread_pools`.
    """
    ledger = open_ledger(spark, tables, location)
    ledger_df = ledger.read()
    pools = read_table(spark, tables, "discount_pools")
    item_allocation, shared_allocation = run_concurrently(
        spark,
        lambda: discounts.allocate_item_pools(ledger_df, pools),
        lambda: discounts.allocate_shared_pools(ledger_df, pools),
    )
    shares = F.struct(*discounts.CROSS_PERIOD_COLUMNS)
    needs_shuffle = not (
        item_allocation.is_broadcast() and shared_allocation.is_broadcast()
    )

    def apply_discounts(df: DataFrame) -> DataFrame:
        return discounts.with_cross_period_discounts(
            df, item_allocation, shared_allocation, policy
        )

    def update_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn("_stored", F.col("discount_total"))
        result = apply_discounts(df)
        if needs_shuffle:
            # Join only the four allocation columns back to the full rows to reduce shuffle; totals derive from them.
            result = overwrite_columns(
                df, result, [*item_allocation.names, *shared_allocation.names]
            )
            result = discounts.with_discount_totals(result, policy)
        return clear_revision_stamps(
            result, ~F.equal_null("discount_total", "_stored")
        ).select(*ledger_df.columns)

    def rewrite_stale_periods() -> None:
        stale_by_period = any_by_period(
            apply_discounts(ledger_df.withColumn("_stored", shares)),
            shares != F.col("_stored"),
        )
        if any(stale_by_period.values()):
            ledger.rewrite(stale_by_period, update_rows, grouped=needs_shuffle)

    unallocated_df = item_allocation.leftover().unionByName(
        shared_allocation.leftover(), allowMissingColumns=True
    )
    run_concurrently(
        spark,
        rewrite_stale_periods,
        lambda: ledger.side_table("unspread_pools").overwrite(unallocated_df),
    )
    return ledger.read().select("row_id", *discounts.CROSS_PERIOD_COLUMNS)
