"""Read the ledger, optimize its storage layout for common queries, and look up rows by key."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.text import has_text, to_id
from marginbook.operators.joins import join_skewed_lookup, semi_join
from marginbook.operators.winners import deduplicate_lines
from marginbook.sources.inputs import Tables, read_deliveries, read_ledger, read_table
from marginbook.sources.stored import open_ledger

_LOOKUP_COLUMNS = (
    *("row_id", "source_id", "invoice_id", "item_code"),
    *("period", "product_class", "qty", "restored_revenue"),
)
SOURCE_ONLY_COLUMNS = ("invoice_period", "dept_region", "doc_no", "origin_doc_no")
_MAX_IN_FILTER_KEYS = 200


def write_ledger(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Rewrite the ledger to enable data skipping on common lookups, and return the written rows.

    Data is partitioned by period and sorted by product class and item, with bloom filters on the source and
    invoice ids. This is the Parquet equivalent of indexing a database table.
    """
    ledger = open_ledger(spark, tables, location)
    ledger.cluster(
        sort_by=["product_class", "item_code"],
        bloom_filters=["source_id", "invoice_id"],
    )
    return ledger.read()


def lookup_lines(
    spark: SparkSession, tables: Tables, keys: DataFrame | None = None
) -> DataFrame:
    """Return the full ledger rows matching `keys`, a DataFrame of any size with one column named as in the ledger.

    If `keys` is omitted, look up the invoices that have a voided source line.
    """
    return _lookup_by_keys(
        read_ledger(spark, tables),
        _read_voided_invoices(spark, tables) if keys is None else keys,
    )


def lookup_ledger_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Look up the ledger rows for staged source lines, voided invoices and items with a rate-based routine fee.

    `looked_up_by` holds the name of the key column that each row matched on.
    """
    ledger = read_ledger(spark, tables).select(*_LOOKUP_COLUMNS)
    key_sets = (
        read_table(spark, tables, "staging_lines").select(
            F.col("srcid").alias("source_id")
        ),
        _read_voided_invoices(spark, tables),
        read_table(spark, tables, "drug_catalog")
        .filter(all_not_null("routine_rate"))
        .select("item_code"),
    )
    matched_dfs = (
        _lookup_by_keys(ledger, keys).select(
            F.lit(keys.columns[0]).alias("looked_up_by"), "*"
        )
        for keys in key_sets
    )
    return reduce(DataFrame.union, matched_dfs)


def link_source(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each ledger row to its source line to add the document columns that exist only in the source.

    `link_status` is `linked` on a match; otherwise it marks the source id as `blank`, `invalid` or `unmatched`.
    """
    ledger_df = read_ledger(spark, tables).select(
        "row_id",
        *alias_columns(source_key=to_id("source_id"), has_id=has_text("source_id"))
    )
    source_df = deduplicate_lines(read_deliveries(spark, tables)).select(
        *alias_columns(source_key="id", is_linked=F.lit(True)), *SOURCE_ONLY_COLUMNS
    )
    status = (
        F.when(~F.col("has_id"), "blank")
        .when(F.isnull("source_key"), "invalid")
        .when(F.col("is_linked"), "linked")
        .otherwise("unmatched")
    )
    joined_df = join_skewed_lookup(ledger_df, source_df, ["source_key"])
    return joined_df.select(
        "row_id", "source_key", status.alias("link_status"), *SOURCE_ONLY_COLUMNS
    )


def _read_voided_invoices(spark: SparkSession, tables: Tables) -> DataFrame:
    return (
        read_deliveries(spark, tables)
        .filter(F.col("is_void") == 1)
        .select("invoice_id")
    )


def _lookup_by_keys(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Push down small key sets as an IN filter to use Parquet statistics and bloom filters; semi-join larger ones."""
    (key_column,) = keys.columns
    keys = keys.filter(has_text(key_column))
    key_values = [key for (key,) in keys.take(_MAX_IN_FILTER_KEYS + 1)]
    return (
        ledger.filter(F.col(key_column).isin(key_values))
        if len(key_values) <= _MAX_IN_FILTER_KEYS
        else semi_join(ledger, keys)
    )
