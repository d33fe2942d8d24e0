"""Monetary-unit sampling: select rows for audit with probability proportional to their value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.money import SUM_TYPE, finish_totals, multiply, total
from marginbook.operators import ordered
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.sources.inputs import Tables, read_ledger

# Number of low row ID bits dropped to get the block ID. Row IDs are unique, so a block has at most 1,024 rows.
_BLOCK_BITS = 10


def audit_value_sample(
    spark: SparkSession, tables: Tables, draws: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of each month's rows, weighted by absolute gross amount.

    Systematic sampling places `draws` evenly spaced points along the month's cumulative weight, ordered by
    row ID, with an offset derived from `seed`. `hits` is the number of points within a row's interval.

    Points are first located at block level, so only rows in the few selected blocks need to be sorted.
    """
    weighted_rows = (
        read_ledger(spark, tables)
        .filter(F.col("gross_amount") != 0)
        .select("row_id", "period", F.abs("gross_amount").alias("weight"))
        .withColumn("block", F.shiftright("row_id", _BLOCK_BITS))
    )
    blocks = ordered.with_running_measures(
        weighted_rows.groupBy("period", "block").agg(total("weight").alias("weight")),
        ["period"],
        ["block"],
        block_start=ordered.sum_before("weight", SUM_TYPE),
        period_weight=ordered.group_sum("weight", SUM_TYPE),
    )
    fraction = F.pmod(F.xxhash64(F.lit(seed), "period"), 10**6).cast(
        "decimal(6,0)"
    ) * F.expr("0.000001")
    offset = F.pmod(
        multiply("period_weight", fraction, SUM_TYPE), F.col("period_weight")
    )

    def count_hits(start: Column) -> Column:
        points_at_start, points_at_end = (
            F.call_function(
                "div",
                position.cast(SUM_TYPE) * draws + F.col("offset"),
                F.col("period_weight"),
            )
            for position in (start, start + F.col("weight"))
        )
        return (points_at_end - points_at_start).cast("int")

    sampled_blocks = (
        blocks.withColumn("offset", offset)
        .filter(count_hits(F.col("block_start")) > 0)
        .drop("weight")
    )
    running_weight = F.sum("weight").over(
        Window.partitionBy("period", "block").orderBy("row_id")
    )
    return finish_totals(
        join_lookup(
            weighted_rows,
            broadcast_if_small(sampled_blocks),
            ["period", "block"],
            "inner",
            null_keys_match=True,
        )
        .withColumn("start", F.col("block_start") + running_weight - F.col("weight"))
        .select(
            "row_id",
            "period",
            "weight",
            "period_weight",
            count_hits(F.col("start")).alias("hits"),
        )
        .filter(F.col("hits") > 0)
    )
