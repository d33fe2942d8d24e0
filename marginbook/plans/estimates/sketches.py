"""Approximate distinct counts, quantiles and heavy hitters from sketches whose size does not grow with the ledger."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import base_margin
from marginbook.functions.money import ratio
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_table

# 2^14 registers take 16 kB at most and give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_DISTINCT_COUNT_COLUMNS = {"customers": "customer_id", "invoices": "invoice_id"}

_PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Counters per possible heavy hitter. This bounds the count error to about a third of the `min_share` threshold.
_COUNTERS_PER_HEAVY_PAIR = 9
# Spark's limit on the number of counters per sketch.
_MAX_COUNTERS = 1_000_000
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def approx_active_customers(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Estimate distinct customer and invoice counts per month and province, including all rollups.

    HyperLogLog sketches per month and province are saved at `location`, and all results are derived from them.
    """
    sketches = {
        name: F.hll_sketch_agg(
            F.when(all_not_null(key), F.xxhash64(key)), _HLL_LOG_REGISTERS
        )
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    }
    sketch_table = open_table(spark, location, "activity-summaries")
    sketch_table.overwrite(
        read_ledger(spark, tables)
        .groupBy("period", "province")
        .agg(*alias_columns(line_count=F.count("*"), **sketches))
    )
    return merge_activity_sketches(sketch_table.read())


def merge_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates. `rolled_up` is a bitmask: 2 for all months and 1 for all provinces."""
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in _DISTINCT_COUNT_COLUMNS
    }
    # A placeholder row keeps the grand total in the result when the ledger is empty.
    placeholder = sketches.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("line_count")
    )
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .cube("period", "province")
        .agg(
            *alias_columns(
                rolled_up=F.grouping_id().cast("int"),
                line_count=F.sum("line_count"),
                **estimates,
            )
        )
        .filter((F.col("line_count") > 0) | (F.col("rolled_up") == 3))
        .select("rolled_up", "period", "province", "line_count", *estimates)
    )


def approx_margin_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate quantiles of the base margin rate per month and class, for use in setting band thresholds."""
    rate = ratio(base_margin(), "base_revenue_factored")
    quantiles = F.percentile_approx(
        rate, [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        read_ledger(spark, tables)
        .filter(F.col("base_revenue_factored") != 0)
        .groupBy(*PERIOD_CLASS_KEYS)
        .agg(
            F.count("*").alias("rated_rows"),
            *(
                quantiles[index].alias(f"p{percent:02d}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_heavy_customer_items(
    spark: SparkSession, tables: Tables, min_share: float = 0.0015
) -> DataFrame:
    """Return the customer-item pairs estimated to account for more than `min_share` of all lines.

    Each task builds a frequent-items sketch of its rows, so the raw pairs are never shuffled. The sketch size is
    derived from `min_share`; a share too small for the maximum sketch size raises `ValueError`.
    """
    if not _COUNTERS_PER_HEAVY_PAIR / _MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must be between {_COUNTERS_PER_HEAVY_PAIR / _MAX_COUNTERS} and 1"
        )
    num_counters = math.floor(_COUNTERS_PER_HEAVY_PAIR / min_share)
    pair_json = F.to_json(F.array("customer_id", "item_code"))
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_counters})"
    )
    parsed_pair = F.from_json("item", "array<string>")
    return (
        read_ledger(spark, tables)
        .filter(all_not_null("customer_id", "item_code"))
        .select(
            *alias_columns(
                pair=pair_json, merge_group=F.spark_partition_id() % _MERGE_GROUPS
            )
        )
        .groupBy("merge_group")
        .agg(
            *alias_columns(
                summary=F.expr(f"approx_top_k_accumulate(pair, {num_counters})"),
                lines=F.count("*"),
            )
        )
        # Spark cannot combine zero sketches. Grouping by a constant yields no groups for an empty ledger.
        .groupBy(F.lit("all"))
        .agg(*alias_columns(top=top_k, total_lines=F.sum("lines")))
        .select(F.inline("top"), "total_lines")
        .filter(F.col("count") > F.col("total_lines") * min_share)
        .select(
            *alias_columns(
                customer_id=parsed_pair[0],
                item_code=parsed_pair[1],
                line_estimate="count",
            ),
            "total_lines",
        )
    )
