"""Monthly time series helpers. Series are pre-aggregated, so a window partition holds at most one row per month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from marginbook.functions.columns import ColumnOrName, to_column
from marginbook.functions.periods import is_period, period_to_month, period_or_other


def with_month(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid period and add its month index as `month`."""
    return df.filter(is_period("period")).withColumn("month", period_to_month("period"))


def latest_month(df: DataFrame) -> int:
    """Return the month index of the latest valid period, or 0 if there is none."""
    months_df = (
        df.select("period")
        .distinct()
        .select(F.zeroifnull(period_to_month("period")).alias("month"))
    )
    latest_row = months_df.orderBy(F.desc("month")).first()
    return latest_row["month"] if latest_row else 0


def month_span(series_df: DataFrame) -> tuple[int, int]:
    """Return the first and last `month`, or (0, 0) if there are no rows."""
    first, last = series_df.agg(F.min("month"), F.max("month")).first()
    return first or 0, last or 0


def collect_valid_periods(df: DataFrame) -> list[str]:
    """Return the distinct valid periods, sorted. Safe to collect, as there is at most one per calendar month."""
    return sorted(
        period
        for (period,) in df.filter(is_period("period"))
        .select("period")
        .distinct()
        .collect()
    )


def collect_periods(df: DataFrame) -> list[str]:
    """Return the sorted valid periods, followed by `OTHER_PERIODS` if any row lacks a valid period."""
    return sorted(
        period for (period,) in df.select(period_or_other()).distinct().collect()
    )


def any_by_period(df: DataFrame, condition: Column) -> dict[str, bool]:
    """Map each period (as in `collect_periods`) to whether any of its rows satisfies the condition."""
    return dict(df.groupBy(period_or_other()).agg(F.bool_or(condition)).collect())


def fill_missing_months(
    series_df: DataFrame, keys: Sequence[str], last_month: ColumnOrName
) -> DataFrame:
    """Zero-fill the missing months of each series, from its first month through `last_month`.

    `series_df` has the key columns, `month` and measure columns, with one row per key and month.
    """
    measure_fields = [
        field for field in series_df.schema if field.name not in (*keys, "month")
    ]
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    ranges_df = series_df.withColumn(
        "_until", F.coalesce(next_month - 1, to_column(last_month))
    )
    exploded_df = ranges_df.withColumn(
        "_month", F.explode(F.sequence("month", "_until"))
    )
    is_original = F.col("_month") == F.col("month")
    return exploded_df.select(
        *keys,
        F.col("_month").alias("month"),
        *(
            F.when(is_original, F.col(field.name)).otherwise(0).alias(field.name)
            for field in measure_fields
        ),
    )


def group_consecutive_months(series_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group each series into runs of consecutive months (gaps and islands). Expects one row per key and month."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    return series_df.withColumn("_run", F.col("month") - row_number).groupBy(
        *keys, "_run"
    )
