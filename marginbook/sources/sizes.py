"""Estimate table sizes from optimizer statistics without scanning the data."""

from pyspark.sql import DataFrame

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, adjusted for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the table is too small to provide one row group per core."""
    return (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table so that expensive per-row work uses all cores."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )
