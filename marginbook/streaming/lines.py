"""Streaming jobs for sales system invoice lines, which may arrive late or be duplicated."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.columns import alias_columns
from marginbook.functions.money import add, finish_totals, total
from marginbook.functions.periods import is_period
from marginbook.operators.posting import filter_generic_deliveries
from marginbook.operators.pricing import PriceBook
from marginbook.operators.revenue import with_base_revenue
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Tables, read_table, with_ledger_names
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize
from marginbook.streaming.replay import replay
from marginbook.streaming.sinks import (
    append_idempotently,
    foreach_batch_writer,
    upsert_changes,
)

DAILY_REVENUE_KEY = ("invoice_date", "sales_dept", "product_class")

_POSTED_COLUMNS = (
    "id",
    "period",
    "item_code",
    "qty",
    "unit_base_price",
    "base_amount",
    "base_revenue_factored",
)
_SECONDS_PER_DAY = 24 * 60 * 60


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the stream by `id`, regardless of how late a duplicate arrives.

    Spark shuffles all rows for an id to one stateful task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"], return_index=True)[1])

    return deliveries.mapInArrow(
        deduplicate_within_batches, deliveries.schema
    ).dropDuplicates(["id"])


def post_generic_lines(
    source_lines: DataFrame,
    prices: PriceBook,
    target: VersionedTable,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Price each generic line when it first arrives and append it to `target`.

    Lines without a valid period are routed to the `quarantine` side table instead.
    """
    spark = target.folder.spark
    quarantine = target.side_table("quarantine")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize first so the streaming state is updated only once and the joins can adapt to skewed keys.
        lines = materialize(batch, spark)
        priced_lines = with_base_revenue(
            prices.price(lines.filter(is_period("period"))), policy
        )
        run_concurrently(
            spark,
            lambda: append_idempotently(
                target, priced_lines.select(*_POSTED_COLUMNS), batch_id
            ),
            lambda: append_idempotently(
                quarantine,
                lines.filter(~is_period("period")).select("rejected.*"),
                batch_id,
            ),
        )

    deliveries = filter_generic_deliveries(with_ledger_names(source_lines)).select(
        *(
            "id",
            "period",
            "item_code",
            "customer_id",
            "by_customer",
            "qty",
            "base_revenue_adj",
        ),
        F.when(~is_period("period"), F.struct("*")).alias("rejected"),
    )
    return foreach_batch_writer(
        deduplicate_deliveries(deliveries), target, process_batch
    )


def stream_post_generic_lines(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stream the source lines, post each generic line exactly once, and return the posted lines."""
    prices = PriceBook(read_table(spark, tables, "base_prices"), reused=True)
    target = open_table(spark, location, "posted-lines")
    source_lines = read_table(spark, tables, "source_lines")
    replay(
        source_lines,
        target,
        lambda stream: post_generic_lines(stream, prices, target, policy),
    )
    return target.read()


def maintain_daily_revenue(
    source_lines: DataFrame, target: VersionedTable, grace_days: int = 14
) -> DataStreamWriter:
    """Deduplicate the lines, aggregate revenue by day, department and product class, and upsert into `target`.

    `late_lines` counts lines whose UTC entry date is more than `grace_days` after their invoice date.
    """
    revenue = add("net_amount", "net_amount_adj")
    delay_days = F.floor(F.col("create_time") / _SECONDS_PER_DAY) - F.unix_date(
        "invoice_date"
    )
    aggregates = alias_columns(
        line_count=F.count("*"),
        restored_revenue=total(revenue),
        voided_revenue=total(F.when(F.col("is_void") == 1, revenue)),
        late_lines=F.count_if(delay_days > grace_days),
    )
    lines = with_ledger_names(source_lines).select(
        "id",
        *DAILY_REVENUE_KEY,
        "net_amount",
        "net_amount_adj",
        "is_void",
        "create_time",
    )
    return upsert_changes(
        finish_totals(
            deduplicate_deliveries(lines).groupBy(*DAILY_REVENUE_KEY).agg(*aggregates)
        ),
        target,
    )


def stream_daily_revenue(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Stream the source lines, aggregate daily revenue, and return the stored totals."""
    target = open_table(spark, location, "daily-revenue", key=DAILY_REVENUE_KEY)
    replay(
        read_table(spark, tables, "source_lines"),
        target,
        lambda stream: maintain_daily_revenue(stream, target),
    )
    return target.read()
