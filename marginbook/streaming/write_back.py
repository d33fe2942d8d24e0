"""Streaming jobs that update measures of existing ledger rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.measures import profit
from marginbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, add
from marginbook.functions.periods import in_periods
from marginbook.operators import discounts
from marginbook.operators.joins import (
    broadcast_if_small,
    build_id_bitmap_filter,
    semi_join,
)
from marginbook.operators.months import collect_periods
from marginbook.operators.revisions import (
    REVISED_COLUMNS,
    get_latest_revisions,
    revised_rows,
    filter_specialty_rows,
)
from marginbook.policy import POOL_KINDS
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.stored import open_ledger, open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize
from marginbook.streaming.replay import replay
from marginbook.streaming.sinks import (
    append_idempotently,
    foreach_batch_writer,
    upsert_batch,
)


def write_back_revisions(
    revisions: DataFrame, ledger: VersionedTable
) -> DataStreamWriter:
    """Merge revisions into the ledger's specialty rows as they arrive.

    Each row stores its revision id, so stale or duplicate revisions are ignored. The batch's row id range is
    pushed down to the ledger scan to skip files outside it. Within that range, a bitmap filter drops rows
    that the batch does not reference before any shuffle.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_revisions = materialize(
            get_latest_revisions(batch_df), ledger.folder.spark
        )
        in_id_range = F.col("row_id").between(
            *latest_revisions.agg(F.min("row_id"), F.max("row_id")).first()
        )
        target_rows = ledger.read(
            sieve=build_id_bitmap_filter(latest_revisions)
        ).filter(in_id_range)
        upsert_batch(
            ledger, revised_rows(target_rows, broadcast_if_small(latest_revisions))
        )

    return foreach_batch_writer(revisions, ledger, merge_batch)


def stream_specialty_write_back(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Apply the revisions as a stream, and return the specialty rows' revised columns and profit."""
    ledger = open_ledger(spark, tables, location)
    replay(
        read_table(spark, tables, "ledger_revisions"),
        ledger,
        lambda stream: write_back_revisions(stream, ledger),
    )
    specialty_df = filter_specialty_rows(ledger.read())
    return specialty_df.select(
        "row_id",
        "revision_id",
        *REVISED_COLUMNS,
        profit().cast(TOTAL_TYPE).alias("profit"),
    )


def reallocate_discounts(
    pools: DataFrame, ledger: DataFrame, shares: VersionedTable
) -> DataStreamWriter:
    """Reallocate all pools for each customer and month that receives a new pool, and upsert the shares.

    Shares are rounded, so a new pool's shares cannot simply be added to the existing ones. Each batch reads
    only its own periods from the ledger and from the previously received pools.
    """
    spark = shares.folder.spark
    received_pools = shares.side_table("received_pools")
    lines = ledger.select("row_id", *discounts.CUSTOMER_MONTH_ITEM_KEYS, "qty")
    totals = [
        add(f"{kind}_item", f"{kind}_shared").cast(AMOUNT_TYPE).alias(f"{kind}_total")
        for kind in POOL_KINDS
    ]

    def reallocate_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = batch_df.select(*discounts.CUSTOMER_MONTH_KEYS)
        in_batch_periods = in_periods(collect_periods(affected_keys))
        affected_lines, _ = run_concurrently(
            spark,
            lambda: materialize(
                semi_join(lines.filter(in_batch_periods), affected_keys)
            ),
            lambda: append_idempotently(
                received_pools, batch_df, batch_id, sort_by=["period", "pool_id"]
            ),
        )
        affected_pools = semi_join(
            received_pools.read().filter(in_batch_periods), affected_keys, "pool_id"
        )
        item_allocation, shared_allocation = run_concurrently(
            spark,
            lambda: discounts.allocate_item_pools(affected_lines, affected_pools),
            lambda: discounts.allocate_shared_pools(affected_lines, affected_pools),
        )
        upsert_batch(
            shares,
            shared_allocation.onto(item_allocation.onto(affected_lines)).select(
                "row_id", *totals
            ),
        )

    return foreach_batch_writer(
        discounts.filter_allocatable_pools(pools), shares, reallocate_batch
    )


def stream_discount_reallocation(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Allocate the discount pools as a stream, and return the stored shares of the affected rows."""
    shares = open_table(spark, location, "discount-shares", key=["row_id"])
    ledger = read_ledger(spark, tables)
    pools = read_table(spark, tables, "discount_pools")
    replay(pools, shares, lambda stream: reallocate_discounts(stream, ledger, shares))
    return shares.read()
