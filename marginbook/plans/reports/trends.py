"""Profit, margin and expense rate trends. Rows without a valid period are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import (
    PERIOD_FEE_RATES,
    base_margin,
    margin_band,
    profit,
)
from marginbook.functions.money import finish_totals, or_zero, ratio, total
from marginbook.functions.periods import month_to_period, month_to_year
from marginbook.operators.months import (
    fill_missing_months,
    group_consecutive_months,
    latest_month,
    with_month,
)
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_ledger

_CUSTOMER_ITEM_KEYS = ("customer_id", "item_code")


def item_profit_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return monthly profit by item and province, with prior-month, prior-year, YTD and trailing 12-month values."""
    ledger = read_ledger(spark, tables)
    keys = ("item_code", "province")
    series = fill_missing_months(
        _aggregate_monthly_profit(ledger, keys), keys, F.lit(latest_month(ledger))
    )
    month_window = Window.partitionBy(*keys).orderBy("month")
    ytd_window = Window.partitionBy(*keys, month_to_year("month")).orderBy("month")
    trend_cols = alias_columns(
        period=month_to_period("month"),
        profit="profit",
        previous_month=F.lag("profit").over(month_window),
        previous_year=F.lag("profit", 12).over(month_window),
        year_to_date=F.sum("profit").over(ytd_window),
        trailing_12=F.sum("profit").over(month_window.rowsBetween(-11, 0)),
    )
    return finish_totals(series.select(*keys, *trend_cols))


def loss_making_streaks(
    spark: SparkSession, tables: Tables, min_months: int = 3
) -> DataFrame:
    """Find consecutive loss-making months per customer and item; `ongoing` streaks reach the latest ledger month."""
    ledger = read_ledger(spark, tables)
    losses = _aggregate_monthly_profit(
        ledger.filter(all_not_null(*_CUSTOMER_ITEM_KEYS)), _CUSTOMER_ITEM_KEYS
    ).filter(F.col("profit") < 0)
    agg_exprs = alias_columns(
        first_period=month_to_period(F.min("month")),
        last_period=month_to_period(F.max("month")),
        month_count=F.count("*").cast("int"),
        profit=total("profit"),
        ongoing=F.max("month") == latest_month(ledger),
    )
    streaks = (
        group_consecutive_months(losses, _CUSTOMER_ITEM_KEYS)
        .agg(*agg_exprs)
        .drop("_run")
    )
    return finish_totals(streaks.filter(F.col("month_count") >= min_months))


def margin_band_migration(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count customer-item pairs for each margin band transition between consecutive quarters."""
    quarterly = (
        with_month(
            read_ledger(spark, tables).filter(all_not_null(*_CUSTOMER_ITEM_KEYS))
        )
        .groupBy(*_CUSTOMER_ITEM_KEYS, F.floor(F.col("month") / 3).alias("quarter"))
        .agg(*(total(name).alias(name) for name in ("base_revenue_factored", "cogs")))
        .select(
            *_CUSTOMER_ITEM_KEYS,
            "quarter",
            *alias_columns(band=margin_band(policy=policy), margin=base_margin()),
        )
    )
    previous_row = F.lag(F.struct("quarter", "band", "margin")).over(
        Window.partitionBy(*_CUSTOMER_ITEM_KEYS).orderBy("quarter")
    )
    quarter = F.col("quarter")
    return finish_totals(
        quarterly.withColumn("earlier", previous_row)
        .filter(F.col("earlier.quarter") == quarter - 1)
        .groupBy("quarter", *alias_columns(from_band="earlier.band", to_band="band"))
        .agg(
            *alias_columns(
                pairs=F.count("*"),
                margin_change=total(F.col("margin") - F.col("earlier.margin")),
            )
        )
        .withColumn(
            "quarter",
            F.format_string("%04d-Q%d", F.floor(quarter / 4), quarter % 4 + 1),
        )
        .withColumnRenamed("quarter", "to_quarter")
    )


def trailing_fee_rates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute forecast expense rates per item and month from the preceding 12 calendar months."""
    fee_rate_cols = {"routine_fee_total": "routine_rate", **PERIOD_FEE_RATES}
    monthly = with_month(
        read_ledger(spark, tables)
        .filter(all_not_null("item_code"))
        .groupBy("item_code", "period")
        .agg(
            *(total(name).alias(name) for name in ("restored_revenue", *fee_rate_cols))
        )
    )
    trailing_window = (
        Window.partitionBy("item_code").orderBy("month").rangeBetween(-12, -1)
    )
    revenue = F.sum("restored_revenue").over(trailing_window)
    return monthly.select(
        "item_code",
        "period",
        *alias_columns(
            basis_months=F.count("*").over(trailing_window).cast("int"),
            basis_revenue=or_zero(revenue),
        ),
        *(
            ratio(F.sum(fee_col).over(trailing_window), revenue).alias(rate_col)
            for fee_col, rate_col in fee_rate_cols.items()
        ),
    )


def _aggregate_monthly_profit(ledger: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return with_month(
        ledger.groupBy(*keys, "period").agg(total(profit()).alias("profit"))
    ).drop("period")
