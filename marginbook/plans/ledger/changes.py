"""Insert, update and delete ledger rows. Each job writes only the rows that it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import PERIOD_FEES
from marginbook.functions.text import to_id
from marginbook.operators.joins import (
    join_skewed_lookup,
    broadcast_if_small,
    build_id_bitmap_filter,
    semi_join,
)
from marginbook.operators.posting import (
    as_ledger_rows,
    filter_generic_deliveries,
    line_identity,
    with_parsed_dates,
)
from marginbook.operators.revisions import (
    get_latest_revisions,
    misdirected_revisions,
    revised_rows,
)
from marginbook.operators.winners import deduplicate_lines, select_top_per_key
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Tables, read_deliveries, read_table
from marginbook.sources.stored import open_ledger


def insert_generic_rows(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Append the generic source lines that are not yet in the ledger, keeping their source values.

    Missing lines are found with an anti-join on ids alone, so only those lines are shuffled with all their
    columns. Returns every row of the updated ledger.
    """
    ledger = open_ledger(spark, tables, location)
    stored_df = ledger.read()
    deliveries = filter_generic_deliveries(read_deliveries(spark, tables))
    posted_ids = stored_df.select(to_id("source_id").alias("id")).distinct()
    missing_ids = deliveries.select("id").distinct().join(posted_ids, "id", "left_anti")
    # No column distinguishes duplicates of a line, so salt them by input partition id.
    missing_lines = semi_join(deliveries, missing_ids, identity=F.spark_partition_id())
    ledger.append(
        as_ledger_rows(with_parsed_dates(deduplicate_lines(missing_lines)), stored_df)
    )
    output_columns = (
        "period",
        "product_class",
        "customer_id",
        "item_code",
        "qty",
        "net_amount",
    )
    return ledger.read().select(*line_identity(), *output_columns)


def update_specialty_rows(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Update each specialty row with the discounts, cost and period fees from its latest revision.

    No rows are inserted, and revenue and selling expense are unchanged. Revisions for unknown rows or other
    product classes go to the side table `misdirected_revisions`. Returns every row of the updated ledger.
    """
    ledger = open_ledger(spark, tables, location)
    stored_df = ledger.read()
    revisions = read_table(spark, tables, "ledger_revisions")
    candidates_df = ledger.read(sieve=build_id_bitmap_filter(revisions))
    run_concurrently(
        spark,
        lambda: ledger.upsert(
            revised_rows(
                candidates_df, broadcast_if_small(get_latest_revisions(revisions))
            )
        ),
        lambda: ledger.side_table("misdirected_revisions").overwrite(
            misdirected_revisions(stored_df, revisions)
        ),
    )
    return ledger.read().select(
        *("row_id", "revision_id", "product_class", "restored_revenue"),
        *("discount_total", "cogs", "selling_expense", *PERIOD_FEES),
    )


def remove_duplicate_postings(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Deduplicate the ledger, keeping the latest posting of each source line, and return the removed postings.

    The full rows are archived in the side table `removed_postings` before they are deleted. `same_figures`
    distinguishes a plain duplicate from a posting whose quantity or revenue was later corrected.
    """
    ledger = open_ledger(spark, tables, location)
    removed_df = ledger.side_table("removed_postings", key=["row_id"]).upsert(
        find_superseded_postings(ledger.read())
    )
    ledger.delete(removed_df)
    return removed_df.select(
        "row_id",
        "source_key",
        "kept_row_id",
        "period",
        "restored_revenue",
        "same_figures",
    )


def find_superseded_postings(ledger: DataFrame) -> DataFrame:
    """Return the rows superseded by a later posting of the same source line, with the latest posting's row id."""
    measures = F.struct("qty", "restored_revenue")
    postings = ledger.withColumn("source_key", to_id("source_id"))
    latest_df = select_top_per_key(
        postings.select(
            "source_key", "create_time", "row_id", measures.alias("kept_figures")
        ),
        ["source_key"],
        ["create_time", "row_id"],
        postings=F.count("*"),
    )
    superseding_df = latest_df.filter(
        all_not_null("source_key") & (F.col("postings") > 1)
    ).select("source_key", "kept_figures", *alias_columns(kept_row_id="row_id"))
    return (
        join_skewed_lookup(
            postings, broadcast_if_small(superseding_df), ["source_key"], "inner"
        )
        .filter(F.col("row_id") != F.col("kept_row_id"))
        .withColumn("same_figures", measures == F.col("kept_figures"))
        .drop("kept_figures")
    )
