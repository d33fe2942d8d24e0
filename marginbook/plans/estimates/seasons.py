"""Monthly seasonality of item sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.operators.months import fill_missing_months

# The line count at which noise accounts for half of a calendar month's deviation from the mean.
_SEASONAL_PRIOR_WEIGHT = 100


def with_seasonal_factor(
    df: DataFrame, history: DataFrame, last_month: int
) -> DataFrame:
    """Add `season`: the item's typical quantity in the row's calendar month, relative to its monthly average.

    `history` has `qty` and `lines` by item and month. Factors based on few lines or few years are shrunk
    towards 1.
    """
    monthly = history.groupBy("item_code", "month").agg(
        *alias_columns(
            qty=F.greatest(F.sum("qty").cast("double"), F.lit(0.0)),
            lines=F.sum("lines"),
        )
    )
    item_window = Window.partitionBy("item_code")
    expected_lines = F.sum("usual_lines")
    year_count = F.count("*")
    credibility = (
        expected_lines
        / (expected_lines + _SEASONAL_PRIOR_WEIGHT)
        * year_count
        / (year_count + 1)
    )
    factors = (
        fill_missing_months(monthly, ["item_code"], F.lit(last_month))
        .withColumns(
            {
                f"usual_{name}": F.avg(name).over(item_window)
                for name in ("qty", "lines")
            }
        )
        .groupBy("item_code", (F.col("month") % 12).alias("_calendar_month"))
        .agg(
            (
                1 + credibility * (F.try_divide(F.sum("qty"), F.sum("usual_qty")) - 1)
            ).alias("season")
        )
    )
    keyed_df = df.withColumn("_calendar_month", F.col("month") % 12)
    joined_df = join_lookup(
        keyed_df, broadcast_if_small(factors), ["item_code", "_calendar_month"]
    )
    return joined_df.fillna({"season": 1.0}).drop("_calendar_month")
