"""Ingestion of invoice lines delivered by the sales system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import any_of, all_not_null
from marginbook.functions.periods import is_period
from marginbook.functions.text import has_text, parse_date
from marginbook.operators import evolution
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.operators.posting import TEXT_DATES, with_parsed_dates
from marginbook.operators.winners import deduplicate_lines
from marginbook.policy import FORECAST_CLASSES
from marginbook.sources.inputs import (
    Tables,
    read_deliveries,
    read_table,
    require_columns,
)
from marginbook.sources.schemas import SOURCE_TO_LEDGER_NAMES
from marginbook.sources.stored import open_table


def normalize_aliases(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rename the source line columns to their ledger names, leaving values unchanged."""
    return evolution.normalize_aliases(
        read_table(spark, tables, "source_lines"), SOURCE_TO_LEDGER_NAMES
    )


def ingest_source_lines(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Validate a batch of source lines and append the new ones to the target table.

    Accepted lines are partitioned by period. Rejected lines go to the side table `quarantine` with their reject
    reason and raw values, and are removed once a later load accepts them. Accepted lines are never quarantined.
    Returns one row per stored line, whether accepted or quarantined.
    """
    require_columns(spark, tables, "source_lines")
    validated = with_reject_reason(
        read_deliveries(spark, tables), read_table(spark, tables, "drug_catalog")
    )
    target = open_table(spark, location, "source-lines", by_period=True)
    quarantine = target.side_table("quarantine", key=["source_id"])
    valid_lines, rejected_lines = (
        deduplicate_lines(
            validated.filter(all_not_null("reject_reason") == is_rejected)
        ).withColumnRenamed("id", "source_id")
        for is_rejected in (False, True)
    )
    valid_lines = with_parsed_dates(valid_lines.drop("reject_reason"))
    target.append(
        valid_lines.join(target.read(), "source_id", "left_anti")
        if target.exists()
        else valid_lines
    )

    accepted_ids = target.read().select("source_id")
    rejected_lines = rejected_lines.join(accepted_ids, "source_id", "left_anti")
    if quarantine.exists():
        quarantine.delete(
            quarantine.read().join(accepted_ids, "source_id", "left_semi")
        )
        rejected_lines = rejected_lines.subtract(quarantine.read())
    quarantine.upsert(rejected_lines)
    return target.read().unionByName(
        with_parsed_dates(quarantine.read()), allowMissingColumns=True
    )


def with_reject_reason(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first failed check (period, class, item, qty, date), or null if all pass."""
    known_items = broadcast_if_small(
        catalog.select("item_code", F.lit(True).alias("_is_known"))
    )
    reason = (
        F.when(~is_period("period"), "period")
        .when(
            F.isnull("product_class") | ~F.col("product_class").isin(*FORECAST_CLASSES),
            "class",
        )
        .when(F.isnull("_is_known"), "item")
        .when(F.isnull("qty"), "qty")
        .when(
            any_of(has_text(name) & F.isnull(parse_date(name)) for name in TEXT_DATES),
            "date",
        )
    )
    return (
        join_lookup(deliveries, known_items, ["item_code"])
        .withColumn("reject_reason", reason)
        .drop("_is_known")
    )
