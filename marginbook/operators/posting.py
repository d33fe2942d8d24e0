"""Transform delivered source lines into ledger rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.periods import in_periods, is_period
from marginbook.functions.text import parse_date
from marginbook.operators.evolution import add_missing_columns, conform_to_schema
from marginbook.operators.joins import broadcast_if_small
from marginbook.operators.pricing import PriceBook
from marginbook.operators.revenue import (
    with_base_revenue,
    with_markup_revenue,
    with_restored_revenue,
    with_two_invoice_fee,
    with_two_invoice_revenue,
)
from marginbook.operators.winners import deduplicate_lines
from marginbook.policy import GENERIC, DEFAULT_POLICY, Policy
from marginbook.sources.schemas import ID, build_schema
from marginbook.sources.workspace import materialize, materialize_with_metrics

# The source line id of rows posted by this module; null for all other rows.
POSTED_LINE = build_schema((ID, "posted_line_id"))

TEXT_DATES = ("tax_invoice_date", "ship_date")

# A line's default row id is its own id with this bit flipped, which puts it far above any sequential id.
_DEFAULT_ID_MASK = 1 << 62


def filter_generic_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries of generic drugs. Specialty rows are posted to the ledger by a separate process."""
    return deliveries.filter(F.col("product_class") == GENERIC)


def filter_unpostable_lines(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated generic lines that cannot be posted because their period is null or malformed."""
    return deduplicate_lines(
        filter_generic_deliveries(deliveries).filter(~is_period("period"))
    )


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Parse the sales system's date strings. Invalid dates become null."""
    return lines.withColumns({name: parse_date(name) for name in TEXT_DATES})


def generic_lines(
    deliveries: DataFrame,
    base_prices: DataFrame,
    fee_rates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate generic source lines with a valid period and add prices, revenue and the two-invoice fee."""
    return (
        deduplicate_lines(
            filter_generic_deliveries(deliveries).filter(is_period("period"))
        )
        .transform(PriceBook(base_prices).price)
        .transform(with_parsed_dates)
        .transform(with_restored_revenue, policy)
        .transform(with_base_revenue, policy)
        .transform(with_markup_revenue, policy)
        .transform(with_two_invoice_revenue, policy)
        .transform(with_two_invoice_fee, fee_rates)
    )


def as_ledger_rows(
    lines: DataFrame, ledger: DataFrame, replaced_periods: Sequence[str] = ()
) -> DataFrame:
    """Conform source lines to the ledger schema and assign row ids that are unique within the ledger.

    A line previously posted as a generic row in `replaced_periods` reuses that row's id. Any other line gets
    its default id or, on collision, the first free id in a deterministic sequence derived from the line alone.
    No counter is needed, and no line's id changes because of another line.
    """
    ledger = add_missing_columns(ledger, POSTED_LINE)
    line_id = F.col("id")
    default_id = F.col("id").bitwiseXOR(_DEFAULT_ID_MASK)
    lines = lines.select(
        *(name for name in lines.columns if name in {"id", *ledger.columns})
    )
    lines, (min_id, max_id) = materialize_with_metrics(
        lines, F.min(default_id), F.max(default_id)
    )

    is_replaced = in_periods(replaced_periods) & F.equal_null(
        "product_class", F.lit(GENERIC)
    )
    has_default_id = F.equal_null(
        "row_id", F.col("posted_line_id").bitwiseXOR(_DEFAULT_ID_MASK)
    )
    # The range predicate lets the scan skip the remaining history using Parquet min/max statistics.
    potential_collisions = ledger.filter(
        F.col("row_id").between(min_id, max_id) & ~(is_replaced & has_default_id)
    )
    reusable_ids = ledger.filter(
        is_replaced & all_not_null("posted_line_id") & ~has_default_id
    )
    if (
        potential_collisions.select("row_id")
        .union(reusable_ids.select("row_id"))
        .isEmpty()
    ):
        lines = lines.withColumn("row_id", default_id)
    else:
        id_overrides = broadcast_if_small(
            _resolve_id_collisions(lines, ledger, potential_collisions, reusable_ids)
        )
        lines = lines.join(id_overrides, "id", "left").withColumn(
            "row_id", F.coalesce("row_id", default_id)
        )
    return conform_to_schema(
        lines.withColumns(
            {"source_id": line_id.cast("string"), "posted_line_id": line_id}
        ),
        ledger.schema,
    )


def line_identity(periods: Sequence[str] | None = None) -> list[Column]:
    """Build `is_new` and `line_id`: the source line id for rows posted by this module, otherwise the row id.

    If `periods` is given, only rows posted in those periods count as new.
    """
    is_new = (
        all_not_null("posted_line_id")
        if periods is None
        else all_not_null("posted_line_id") & in_periods(periods)
    )
    return alias_columns(
        is_new=is_new,
        line_id=F.when(is_new, F.col("posted_line_id")).otherwise(F.col("row_id")),
    )


def _resolve_id_collisions(
    lines: DataFrame,
    ledger: DataFrame,
    potential_collisions: DataFrame,
    reusable_ids: DataFrame,
) -> DataFrame:
    """Return `id` and `row_id` for lines that already have a non-default row id or whose default id is taken."""
    default_ids = lines.select(
        "id", F.col("id").bitwiseXOR(_DEFAULT_ID_MASK).alias("row_id")
    )
    resolved_ids = reusable_ids.groupBy(F.col("posted_line_id").alias("id")).agg(
        F.min("row_id").alias("row_id")
    )
    pending_ids = materialize(
        default_ids.join(potential_collisions, "row_id", "left_semi").join(
            resolved_ids, "id", "left_anti"
        )
    )
    for mask in _generate_fallback_masks():
        if pending_ids.isEmpty():
            break
        used_ids = (
            ledger.select("row_id")
            .union(default_ids.select("row_id"))
            .union(resolved_ids.select("row_id"))
        )
        candidate_ids = pending_ids.select(
            "id", F.col("id").bitwiseXOR(mask).alias("row_id")
        )
        pending_ids = materialize(
            used_ids.join(broadcast_if_small(candidate_ids), "row_id")
            .select("id")
            .distinct()
        )
        resolved_ids = resolved_ids.unionByName(
            candidate_ids.join(pending_ids, "id", "left_anti")
        )
    return resolved_ids


def _generate_fallback_masks() -> Iterator[int]:
    for attempt in count():
        yield int.from_bytes(
            hashlib.sha256(str(attempt).encode()).digest()[:8], signed=True
        )
