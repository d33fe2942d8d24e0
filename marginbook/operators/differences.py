"""Row-level diffs between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct, null-safe symmetric difference, with `is_added` true for rows only in `after_df`."""
    combined_df = before_df.withColumn("is_added", F.lit(False)).unionByName(
        after_df.withColumn("is_added", F.lit(True))
    )
    is_added = F.when(F.min("is_added") == F.max("is_added"), F.max("is_added"))
    return (
        combined_df.groupBy(*before_df.columns)
        .agg(is_added.alias("is_added"))
        .filter(F.isnotnull("is_added"))
    )
