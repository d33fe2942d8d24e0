"""Forecast demand per customer and item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import TOTAL_TYPE, total
from marginbook.functions.periods import month_to_period
from marginbook.operators.months import month_span, with_month
from marginbook.plans.estimates.records import report_metrics
from marginbook.plans.estimates.seasons import with_seasonal_factor
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_table
from marginbook.sources.workspace import materialize

_CUSTOMER_ITEM_KEYS = ("customer_id", "item_code")
# Weight of each month relative to the following month. Demand is lumpy, so the decay is slow.
_MONTHLY_DECAY = 0.93
# A new customer-item pair's first order overstates demand, so prepend up to this many zero-demand months.
_INACTIVE_MONTHS = 6
# Pairs with inactive months may have churned. Each active month multiplies the churn penalty by this factor.
_SHRINKAGE = 0.6
# Cap a pair's peak month at this multiple of the mean of its other active months.
_PEAK_LIMIT = 4


def demand_forecast(
    spark: SparkSession, tables: Tables, location: str | None = None, horizon: int = 3
) -> DataFrame:
    """Forecast quantity per customer and item for the last `horizon` booked months, using only earlier months.

    The forecast is an exponentially weighted monthly average multiplied by the item's seasonal factor. It is
    saved at `location`, along with its RMSE and those of the zero and last-month baselines.
    """
    grouped_sales = (
        read_ledger(spark, tables)
        .filter(all_not_null(*_CUSTOMER_ITEM_KEYS))
        .groupBy(*_CUSTOMER_ITEM_KEYS, "period")
    )
    monthly_totals = materialize(
        with_month(
            grouped_sales.agg(*alias_columns(qty=total("qty"), lines=F.count("*")))
        )
    )
    first_month, last_month = month_span(monthly_totals)
    cutoff_month = last_month - horizon

    def sum_month_qty(month: int) -> Column:
        return total(F.when(F.col("month") == month, F.col("qty"))).cast(TOTAL_TYPE)

    actuals = [
        F.struct(*alias_columns(month=F.lit(m), actual_qty=sum_month_qty(m)))
        for m in range(cutoff_month + 1, last_month + 1)
    ]
    base_forecast = (
        monthly_totals.groupBy(*_CUSTOMER_ITEM_KEYS)
        .agg(
            *alias_columns(
                rate=_estimate_monthly_demand(first_month, cutoff_month),
                last_qty=sum_month_qty(cutoff_month),
                actuals=F.array(*actuals),
            )
        )
        .filter(all_not_null("rate"))
        .select(*_CUSTOMER_ITEM_KEYS, "rate", "last_qty", F.inline_outer("actuals"))
    )
    seasonal_forecast = with_seasonal_factor(
        base_forecast,
        monthly_totals.filter(F.col("month") <= cutoff_month),
        cutoff_month,
    )
    forecast_qty = F.round(F.greatest(F.col("rate") * F.col("season"), F.lit(0.0)), 6)

    forecast_table = open_table(spark, location, "demand-forecast")
    output_columns = alias_columns(
        period=month_to_period("month"),
        actual_qty="actual_qty",
        forecast_qty=forecast_qty,
        last_qty="last_qty",
    )
    forecast_table.overwrite(
        seasonal_forecast.select(*_CUSTOMER_ITEM_KEYS, *output_columns)
    )
    predictions = {
        "model_rmse": F.col("forecast_qty"),
        "zero_rmse": F.lit(0),
        "last_month_rmse": F.col("last_qty"),
    }
    report_metrics(
        forecast_table,
        forecast_table.read().agg(
            *(_rmse(prediction).alias(name) for name, prediction in predictions.items())
        ),
    )
    return forecast_table.read().drop("last_qty")


def _estimate_monthly_demand(first_month: int, cutoff_month: int) -> Column:
    """Build an aggregate estimating a pair's monthly demand as of `cutoff_month`; null if it had no rows by then."""
    month = F.when(F.col("month") <= cutoff_month, F.col("month"))
    qty = F.when(month.isNotNull(), F.col("qty").cast("double"))
    weight = F.pow(F.lit(_MONTHLY_DECAY), cutoff_month - month)
    active_months = F.count(month)
    peak_qty = F.max(qty)

    non_peak_mean = F.try_divide(F.sum(qty) - peak_qty, active_months - 1)
    peak_excess = F.when(
        non_peak_mean > 0,
        F.greatest(peak_qty - _PEAK_LIMIT * non_peak_mean, F.lit(0.0)),
    ).otherwise(0.0)
    weighted_sum = F.sum(qty * weight) - peak_excess * F.max_by(weight, qty)

    history_months = (
        cutoff_month
        + 1
        - F.greatest(F.min(month) - _INACTIVE_MONTHS, F.lit(first_month))
    )
    total_weight = (1 - F.pow(F.lit(_MONTHLY_DECAY), history_months)) / (
        1 - _MONTHLY_DECAY
    )
    churn_penalty = F.pow(F.lit(_SHRINKAGE), active_months) * (
        1 - F.try_divide(active_months, history_months)
    )
    return F.try_divide(weighted_sum, total_weight) * (1 - churn_penalty)


def _rmse(forecast: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("actual_qty").cast("double") - forecast, 2)))
