"""Data entry audits: invalid keys, duplicate discount pools and mismatches between staging and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import SUM_TYPE, finish_totals, or_zero, multiply, total
from marginbook.functions.periods import is_period
from marginbook.functions.text import to_id
from marginbook.operators.joins import (
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
)
from marginbook.operators.retyping import try_cast_columns
from marginbook.operators.winners import select_top_per_key
from marginbook.policy import FORECAST_CLASSES
from marginbook.sources.inputs import Tables, read_ledger, read_table, with_ledger_names
from marginbook.sources.schemas import ID, NUMBER, build_schema

_STAGED_MEASURES = (
    "qty",
    "net_amount",
    "gross_amount",
    "offset_amount",
    "unit_base_price",
    "base_amount",
)


def unusable_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the periods, classes and item codes that exclude ledger rows from a forecast run or its lookups.

    Join keys must match exactly, so a padded class or a lowercase item silently gets no price, cost or pool. Each
    value is reported with its row count and revenue, plus a `repaired` value if normalization makes it valid.
    """
    keys = ["period", "product_class", "item_code"]
    key_stats = (
        read_ledger(spark, tables)
        .groupBy(*keys)
        .agg(*alias_columns(line_count=F.count("*"), revenue=total("restored_revenue")))
        .unpivot(["line_count", "revenue"], keys, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*alias_columns(line_count=F.sum("line_count"), revenue=total("revenue")))
    )
    column_name = F.col("column_name")
    trimmed = F.trim("value")
    normalized = F.when(
        column_name == "period", F.translate(trimmed, "/", "-")
    ).otherwise(F.upper(trimmed))
    items = read_table(spark, tables, "drug_catalog").select(
        *alias_columns(tidied="item_code", is_item=F.lit(True))
    )
    is_valid = (
        F.when(column_name == "period", is_period("tidied"))
        .when(column_name == "product_class", F.col("tidied").isin(*FORECAST_CLASSES))
        .otherwise(F.col("is_item"))
    )
    return finish_totals(
        join_lookup(
            key_stats.withColumn("tidied", normalized),
            broadcast_if_small(items),
            ["tidied"],
        )
        .select(
            "column_name",
            "value",
            F.when(is_valid, F.col("tidied")).alias("repaired"),
            "line_count",
            "revenue",
        )
        .filter(F.isnull("repaired") | (F.col("repaired") != F.col("value")))
    )


def repeated_discount_pools(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find pools that duplicate an earlier one, ignoring id and booking time, and are therefore allocated twice."""
    dedup_keys = (
        "period",
        "customer_id",
        "item_code",
        "kind",
        "earned_period",
        "amount",
    )
    pools = read_table(spark, tables, "discount_pools").filter(F.col("amount") != 0)
    entries = pools.select("pool_id", F.struct(*dedup_keys).alias("entry"))
    duplicates = (
        entries.groupBy("entry")
        .agg(*alias_columns(first_pool_id=F.min("pool_id"), times_entered=F.count("*")))
        .filter(F.col("times_entered") > 1)
    )
    return (
        join_skewed_lookup(
            entries, broadcast_if_small(duplicates), ["entry"], "inner", "pool_id"
        )
        .filter(F.col("pool_id") > F.col("first_pool_id"))
        .select("pool_id", "first_pool_id", "times_entered", "entry.*")
    )


def compare_staging_with_ledger(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the staging ledger's trial values with the posted values, per staged period and measure.

    The result shows whether the staging ledger can be retired. Each staged row is compared with the latest posting
    of its source line. Invalid numeric strings are treated as null, and nulls as 0.
    """
    target_schema = build_schema((ID, "srcid"), (NUMBER, " ".join(_STAGED_MEASURES)))
    staged_df = try_cast_columns(
        with_ledger_names(read_table(spark, tables, "staging_lines")), target_schema
    )
    postings = read_ledger(spark, tables).select(
        "create_time",
        "row_id",
        *alias_columns(srcid=to_id("source_id"), posted=F.struct(*_STAGED_MEASURES)),
    )
    # Staged rows have no primary key, so identical rows are counted together and identified by their measures.
    staged_counts = staged_df.groupBy(
        "period", "srcid", F.struct(*_STAGED_MEASURES).alias("trial")
    ).count()
    latest_postings = select_top_per_key(postings, ["srcid"], ["create_time", "row_id"])
    diffs = {
        name: or_zero(f"trial.{name}") - or_zero(f"posted.{name}")
        for name in _STAGED_MEASURES
    }
    row_count = F.col("count")
    diff = F.when(all_not_null("row_id"), F.col("gap"))
    return finish_totals(
        join_skewed_lookup(
            staged_counts,
            latest_postings,
            ["srcid"],
            identity="trial",
            sample_from=staged_df,
        )
        .select("period", "count", "row_id", *alias_columns(**diffs))
        .unpivot(["period", "count", "row_id"], list(diffs), "column_name", "gap")
        .groupBy("period", "column_name")
        .agg(
            *alias_columns(
                staged_rows=F.sum(row_count),
                posted_rows=or_zero(F.sum(F.when(all_not_null("row_id"), row_count))),
                differing_rows=or_zero(F.sum(F.when(diff != 0, row_count))),
                net_gap=total(multiply(diff, row_count, SUM_TYPE)),
            )
        )
    )
