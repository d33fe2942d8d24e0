"""Pre-run forecast checks and post-run reconciliation of the ledger against its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import PERIOD_FEES, profit
from marginbook.functions.money import add, finish_totals, total
from marginbook.functions.periods import is_period
from marginbook.functions.text import to_id
from marginbook.operators.forecast import (
    ForecastInputs,
    compute_shared_measures,
    build_working_set,
)
from marginbook.operators.joins import (
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
)
from marginbook.operators.pricing import PriceBook
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.operators.winners import deduplicate_lines
from marginbook.plans.forecast.run import resolve_run_periods
from marginbook.policy import FORECAST_CLASSES, GENERIC, DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_deliveries, read_ledger, read_table
from marginbook.sources.stored import open_table

_PREVIEW_MEASURES = (
    "restored_revenue",
    "discount_total",
    "cogs",
    "selling_expense",
    *PERIOD_FEES,
    "profit",
)
_RECONCILIATION_COLUMNS = (
    "period",
    "product_class",
    "item_code",
    "qty",
    "restored_revenue",
)


def check_run_scope(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count ledger rows, source rows and lines with no matching price, per period and class."""
    prices = read_table(spark, tables, "base_prices")
    return run_scope(read_ledger(spark, tables), read_deliveries(spark, tables), prices)


def run_scope(
    ledger: DataFrame, deliveries: DataFrame, base_prices: DataFrame
) -> DataFrame:
    """Compute the counts for `check_run_scope`. `in_scope` flags the groups that a run would change."""
    source_id = F.nullif("source_id", F.lit(""))
    ledger_aggs = {
        "ledger_rows": F.count("*"),
        "rows_without_base_price": F.count_if(F.isnull("unit_base_price")),
        "repeated_source_ids": F.count(source_id) - F.count_distinct(source_id),
    }
    source_aggs = {
        "source_rows": F.count("*"),
        "unpriced_lines": F.count_if(
            (F.col("product_class") == GENERIC) & F.isnull("price_id")
        ),
    }
    source_lines = PriceBook(base_prices).price(deduplicate_lines(deliveries))
    ledger_counts = ledger.groupBy(*PERIOD_CLASS_KEYS).agg(
        *alias_columns(**ledger_aggs)
    )
    source_counts = source_lines.groupBy(*PERIOD_CLASS_KEYS).agg(
        *alias_columns(**source_aggs)
    )

    is_open = is_period("period") & (
        F.sum("source_rows").over(Window.partitionBy("period")) > 0
    )
    is_forecast_class = all_not_null("product_class") & F.col("product_class").isin(
        *FORECAST_CLASSES
    )
    return (
        ledger_counts.unionByName(source_counts, allowMissingColumns=True)
        .groupBy(*PERIOD_CLASS_KEYS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ledger_aggs | source_aggs
            )
        )
        .withColumn("in_scope", is_open & is_forecast_class)
    )


def preview_forecast(
    spark: SparkSession,
    tables: Tables,
    periods: Sequence[str] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dry-run the forecast and compare booked and forecast totals per period, class and measure."""
    ledger = read_ledger(spark, tables)
    inputs = ForecastInputs.read(spark, tables)
    periods = resolve_run_periods(inputs.deliveries, periods)
    booked = ledger.filter(
        F.col("period").isin(periods) & F.col("product_class").isin(*FORECAST_CLASSES)
    )
    forecast = compute_shared_measures(
        build_working_set(ledger, inputs, periods, policy), inputs, policy
    )

    def aggregate_measures(df: DataFrame, value_col: str) -> DataFrame:
        agg_exprs = (total(name).alias(name) for name in _PREVIEW_MEASURES)
        totals = (
            df.withColumn("profit", profit())
            .groupBy(*PERIOD_CLASS_KEYS)
            .agg(*agg_exprs)
        )
        return totals.unpivot(
            list(PERIOD_CLASS_KEYS), list(_PREVIEW_MEASURES), "figure", value_col
        )

    return finish_totals(
        aggregate_measures(booked, "booked")
        .unionByName(aggregate_measures(forecast, "forecast"), allowMissingColumns=True)
        .groupBy(*PERIOD_CLASS_KEYS, "figure")
        .agg(
            *alias_columns(
                booked=total("booked"),
                forecast=total("forecast"),
                change=total("forecast") - total("booked"),
            )
        )
    )


def reconcile_ledger(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Reconcile the ledger against the source, then save and return the missing, extra and mismatched rows.

    Only periods present in the source are compared. `differing` lists the mismatched columns.
    Uses a left join and an anti join because Spark cannot split a skewed key in a full outer join,
    such as the null key shared by rows without a source id.
    """
    deliveries = read_deliveries(spark, tables).withColumn(
        "restored_revenue", add("net_amount", "net_amount_adj")
    )
    expected = deduplicate_lines(deliveries).select(
        "id", F.struct(*_RECONCILIATION_COLUMNS).alias("expected")
    )
    ledger = read_ledger(spark, tables).select(
        "row_id", to_id("source_id").alias("id"), *_RECONCILIATION_COLUMNS
    )
    periods = broadcast_if_small(deliveries.select("period").distinct())
    posted = join_lookup(ledger, periods, ["period"], "left_semi", null_keys_match=True)

    is_matched = all_not_null("expected")
    mismatched_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(name, f"expected.{name}"), name)
            for name in _RECONCILIATION_COLUMNS
        ),
    )
    mismatched_df = (
        join_skewed_lookup(posted, expected, ["id"])
        .filter(~is_matched | (mismatched_cols != ""))
        .select(
            *alias_columns(
                id=F.when(is_matched, F.col("id")),
                row_id="row_id",
                finding=F.when(is_matched, "different").otherwise("extra"),
                differing=F.when(is_matched, mismatched_cols),
            )
        )
    )
    missing_df = (
        deliveries.select("id")
        .distinct()
        .join(posted.select("id").distinct(), "id", "left_anti")
        .withColumn("finding", F.lit("missing"))
    )
    findings_table = open_table(spark, location, "reconciliation")
    findings_table.overwrite(
        mismatched_df.unionByName(missing_df, allowMissingColumns=True)
    )
    return findings_table.read()
