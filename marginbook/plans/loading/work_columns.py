"""Migration that backfills source lineage and discount allocation inputs on each ledger row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import AMOUNT_TYPE, divide, or_zero, total
from marginbook.functions.text import to_id
from marginbook.operators import discounts
from marginbook.operators.evolution import add_missing_columns
from marginbook.operators.joins import (
    join_skewed_lookup,
    broadcast_if_small,
    overwrite_columns,
)
from marginbook.operators.months import any_by_period
from marginbook.operators.winners import deduplicate_lines
from marginbook.plans.ledger.access import SOURCE_ONLY_COLUMNS
from marginbook.policy import POOL_KINDS
from marginbook.sources.inputs import Tables, read_deliveries, read_table
from marginbook.sources.schemas import LEDGER_WORK_COLUMNS, TEXT, build_schema
from marginbook.sources.stored import open_ledger
from marginbook.sources.workspace import materialize, scratch_scope

_DOCUMENT_COLUMNS = (*SOURCE_ONLY_COLUMNS, "product")
# No input table provides these columns, so they are added but not backfilled.
_UNSOURCED_COLUMNS = ("item_id", "cross_discount_sales", "order_seq")
_OFFSET_COLUMNS = (
    "order_offset",
    "order_qty",
    "invoice_item_offset",
    "invoice_item_qty",
    "cur_discount_per_unit",
)
_POOL_COLUMNS = tuple(
    f"{kind}_{pool}_{measure}"
    for kind in POOL_KINDS
    for pool in ("pool", "shared_pool")
    for measure in ("amount", "qty")
)
_FILLED_COLUMNS = (*_DOCUMENT_COLUMNS, *_OFFSET_COLUMNS, *_POOL_COLUMNS)


def migrate_ledger_work_columns(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Add and backfill the ledger's work columns, and write the result as a new version.

    Each row gets its source document, its product, and the amount and quantity used to allocate each of its
    discounts (allocation = amount / quantity * row quantity). All other columns are unchanged. Only periods
    in which a work column differs are rewritten, so the migration is idempotent: a rerun creates no new version.
    """
    ledger = open_ledger(spark, tables, location)
    stored = ledger.read()
    extended = _extend_ledger_schema(stored)
    work_values = F.struct(*_FILLED_COLUMNS)
    with scratch_scope():
        backfilled = _with_work_columns(
            spark, tables, extended.withColumn("_stored", work_values)
        )
        has_changed = (work_values != F.col("_stored")).alias("differs")
        backfilled = materialize(
            backfilled.select("row_id", "period", *_FILLED_COLUMNS, has_changed)
        )
        changed_by_period = any_by_period(backfilled, F.col("differs"))
        if any(changed_by_period.values()) or extended.columns != stored.columns:
            ledger.rewrite(
                changed_by_period,
                lambda df: overwrite_columns(
                    _extend_ledger_schema(df), backfilled, _FILLED_COLUMNS
                ),
                grouped=True,
            )
    return ledger.read().select(
        "row_id",
        *_DOCUMENT_COLUMNS,
        *_UNSOURCED_COLUMNS,
        *_OFFSET_COLUMNS,
        *_POOL_COLUMNS,
    )


def _extend_ledger_schema(ledger: DataFrame) -> DataFrame:
    pool_schema = build_schema((TEXT, " ".join(_POOL_COLUMNS)))
    return add_missing_columns(
        add_missing_columns(ledger, LEDGER_WORK_COLUMNS), pool_schema
    )


def _with_work_columns(
    spark: SparkSession, tables: Tables, ledger: DataFrame
) -> DataFrame:
    ledger = ledger.withColumn("id", to_id("source_id"))
    pools = read_table(spark, tables, "discount_pools")
    item_keys = discounts.CUSTOMER_MONTH_ITEM_KEYS
    shared_keys = discounts.CUSTOMER_MONTH_KEYS
    lookups = {
        ("id",): deduplicate_lines(
            read_deliveries(spark, tables).select("id", *SOURCE_ONLY_COLUMNS)
        ),
        discounts.ORDER: discounts.order_totals(ledger),
        discounts.INVOICE_ITEM_KEYS: discounts.invoice_item_totals(ledger),
        item_keys: _compute_pool_totals(
            ledger, pools.filter(all_not_null("item_code")), item_keys, "pool"
        ),
        shared_keys: _compute_pool_totals(
            ledger, pools.filter(~all_not_null("item_code")), shared_keys, "shared_pool"
        ),
        ("item_code",): read_table(spark, tables, "drug_catalog").select(
            "item_code", "product"
        ),
    }
    enriched = ledger
    for join_keys, lookup in lookups.items():
        enriched = join_skewed_lookup(enriched, lookup, join_keys, sample_from=ledger)
    # Rows without an invoice or item fall back to their own offset amount and quantity.
    unit_discount = divide(
        F.coalesce("invoice_item_offset", "offset_amount"),
        F.coalesce("invoice_item_qty", "qty"),
    )
    return enriched.withColumn(
        "cur_discount_per_unit", or_zero(unit_discount).cast(AMOUNT_TYPE)
    )


def _compute_pool_totals(
    ledger: DataFrame, pools: DataFrame, keys: tuple[str, ...], pool_name: str
) -> DataFrame:
    """Sum the pool amount and allocation quantity per group and pool kind. Both are null if there is no pool."""
    amounts = {
        kind: F.sum(F.when(F.col("kind") == kind, or_zero("amount")))
        for kind in POOL_KINDS
    }
    allocatable_pools = discounts.filter_allocatable_pools(pools).select(
        *keys, "kind", "amount"
    )
    combined = ledger.select(*keys, "qty").unionByName(
        allocatable_pools, allowMissingColumns=True
    )
    aggregations = {}
    for kind, amount in amounts.items():
        aggregations[f"{kind}_{pool_name}_amount"] = _format_amount(amount)
        aggregations[f"{kind}_{pool_name}_qty"] = _format_amount(
            F.when(amount.isNotNull(), total("qty"))
        )
    return broadcast_if_small(
        combined.groupBy(*keys)
        .agg(*alias_columns(**aggregations))
        .dropna("all", subset=list(aggregations))
    )


def _format_amount(amount: Column) -> Column:
    """Format an amount as a fixed-point string with eight decimal places. A cast may use scientific notation."""
    return F.replace(F.format_number(amount, 8), F.lit(","))
