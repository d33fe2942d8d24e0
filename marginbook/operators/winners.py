"""Select one row per key. Rows are reduced map-side first, so hot keys shuffle very little data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns


def select_top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest.

    `aggregates` are additional aggregations computed over all rows for the key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    top_row = F.max(F.struct(*order_by, *other_cols)).alias("winner")
    return (
        rows.groupBy(*keys)
        .agg(top_row, *alias_columns(**aggregates))
        .select(*keys, "winner.*", *aggregates)
    )


def deduplicate_lines(deliveries: DataFrame) -> DataFrame:
    """Deduplicate source lines by `id`. Deliveries with the same `id` are identical, so any one can be kept.

    Spark applies the one-row-per-id limit both before and after the shuffle and passes rows through
    intact, whereas `dropDuplicates` would aggregate each column separately.
    """
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return deliveries.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
