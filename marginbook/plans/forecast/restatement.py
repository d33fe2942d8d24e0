"""Incrementally restate a saved forecast with late-arriving invoice lines and discount pools.

The ledger's version metadata (`notes`) stores a checksum of each open period's input lines and pools. Checksums are
committed in the same version as the rows, so the two stay consistent. A period is recomputed if its checksum has
changed, or if it shares an invoice with a changed line.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import any_of, all_not_null, alias_columns
from marginbook.functions.measures import profit
from marginbook.functions.money import TOTAL_TYPE, or_zero
from marginbook.functions.periods import in_periods, is_period
from marginbook.operators.differences import diff_rows
from marginbook.operators.discounts import INVOICE_ITEM_KEYS, filter_allocatable_pools
from marginbook.operators.evolution import add_missing_columns
from marginbook.operators.forecast import ForecastInputs, forecast_periods
from marginbook.operators.joins import semi_join
from marginbook.operators.months import collect_valid_periods
from marginbook.operators.posting import (
    POSTED_LINE,
    filter_generic_deliveries,
    line_identity,
)
from marginbook.operators.revisions import filter_specialty_rows
from marginbook.plans.forecast.run import write_forecast_draft
from marginbook.policy import FORECAST_CLASSES, GENERIC, DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables
from marginbook.sources.stored import open_ledger
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import scratch_scope

_DIMENSION_COLUMNS = ("period", "product_class", "customer_id", "item_code")
_RESTATED_MEASURES = (
    "restored_revenue",
    "discount_total",
    "cogs",
    "selling_expense",
    "profit",
)


def restate_late_entries(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    cutoff: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the forecast with the lines and pools that arrived since a cutoff, and return the changes.

    A naive cutoff is treated as UTC; the default is the start of the latest open period. The first call with a
    given cutoff saves a baseline forecast as of that time. Every call, including the first, then applies new entries,
    recomputing only the affected periods. Rows `added`, `removed` or `restated` since the cutoff are written to the
    side table `restatements`, with the delta of each measure, and returned.
    """
    inputs = ForecastInputs.read(spark, tables)
    ledger = open_ledger(spark, tables, location)
    cutoff = _format_cutoff(cutoff, inputs)
    if ledger.latest().notes.get("cutoff") != cutoff:
        _recompute_affected_periods(
            ledger, _exclude_late_entries(inputs, cutoff), policy
        )
        ledger.annotate(cutoff=cutoff, cutoff_version=ledger.latest().number)
    _recompute_affected_periods(ledger, inputs, policy)

    latest = ledger.latest()
    restatements = ledger.side_table("restatements")
    if restatements.latest().notes.get("ledger_version") != latest.number:
        baseline = latest.notes["cutoff_version"]
        before, after = (
            ledger.read(ledger.periods_changed_since(baseline), version)
            for version in (baseline, None)
        )
        restatements.overwrite(
            _diff_ledgers(before, after, list(latest.notes.get("entries", {}))),
            ledger_version=latest.number,
        )
    return restatements.read()


def _format_cutoff(cutoff: datetime | None, inputs: ForecastInputs) -> str:
    if cutoff is None:
        return f"{max(collect_valid_periods(inputs.deliveries), default='1970-01')}-01T00:00:00"
    return (
        (cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff)
        .replace(tzinfo=None)
        .isoformat()
    )


def _exclude_late_entries(inputs: ForecastInputs, cutoff: str) -> ForecastInputs:
    """Filter out entries timestamped at or after the cutoff. Entries with a null timestamp are kept."""
    line_is_late = F.timestamp_seconds("create_time") >= F.lit(f"{cutoff}Z").cast(
        "timestamp"
    )
    pool_is_late = F.col("booked_at") >= F.lit(cutoff).cast("timestamp_ntz")
    return replace(
        inputs,
        deliveries=inputs.deliveries.filter(F.isnull("create_time") | ~line_is_late),
        discount_pools=inputs.discount_pools.filter(
            F.isnull("booked_at") | ~pool_is_late
        ),
    )


@scratch_scope()
def _recompute_affected_periods(
    ledger: VersionedTable, inputs: ForecastInputs, policy: Policy
) -> None:
    """Recompute the periods affected by input changes and commit a new version. No-op if nothing changed."""
    stored_checksums = ledger.latest().notes.get("entries", {})
    checksums = _compute_period_checksums(inputs)
    changed_periods = [
        period
        for period, checksum in checksums.items()
        if stored_checksums.get(period) != checksum
    ]
    if not changed_periods:
        return
    stored_df = ledger.read()
    forecast_df = add_missing_columns(stored_df, POSTED_LINE).filter(
        F.col("product_class").isin(*FORECAST_CLASSES)
    )
    if unchanged_periods := sorted(checksums.keys() - changed_periods):
        invoices = _find_changed_invoices(
            forecast_df,
            inputs,
            changed_periods,
            [period for period in changed_periods if period not in stored_checksums],
        )
        changed_periods += collect_valid_periods(
            semi_join(forecast_df.filter(in_periods(unchanged_periods)), invoices)
        )
    unaffected_df = (
        forecast_df.filter(in_periods(sorted(checksums.keys() - changed_periods)))
        if unchanged_periods
        else None
    )
    draft = write_forecast_draft(
        ledger,
        stored_df,
        forecast_periods(stored_df, inputs, changed_periods, policy, unaffected_df),
        inputs,
        changed_periods,
    )
    ledger.replace_periods(draft, changed_periods, entries=stored_checksums | checksums)


def _compute_period_checksums(inputs: ForecastInputs) -> dict[str, int]:
    """Return a checksum of each open period's generic lines and pools. Collects only one row per period."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    is_generic = F.col("product_class") == GENERIC
    lines = inputs.deliveries.select(
        "period",
        *alias_columns(opens=F.lit(True), content=F.when(is_generic, row_hash)),
    )
    pools = filter_allocatable_pools(inputs.discount_pools).select(
        "period", *alias_columns(opens=F.lit(False), content=row_hash)
    )
    checksums_df = (
        lines.union(pools)
        .filter(is_period("period"))
        .distinct()
        .groupBy("period")
        .agg(
            *alias_columns(
                is_open=F.max("opens"), checksum=F.zeroifnull(F.bit_xor("content"))
            )
        )
    )
    return dict(checksums_df.filter("is_open").select("period", "checksum").collect())


def _find_changed_invoices(
    ledger_df: DataFrame,
    inputs: ForecastInputs,
    changed_periods: Sequence[str],
    new_periods: Sequence[str],
) -> DataFrame:
    """Return the invoice and item keys whose offset allocation is affected by added, removed or modified lines."""
    allocation_columns = (*INVOICE_ITEM_KEYS, "qty", "offset_amount")
    posted_df = filter_generic_deliveries(
        ledger_df.filter(in_periods(changed_periods))
    ).filter(all_not_null("posted_line_id"))
    source_df = filter_generic_deliveries(
        inputs.deliveries.filter(in_periods(changed_periods))
    )
    diff_df = diff_rows(
        posted_df.select(F.col("posted_line_id").alias("id"), *allocation_columns),
        source_df.select("id", *allocation_columns),
    )
    new_period_keys = (
        df.filter(in_periods(new_periods)).select(*INVOICE_ITEM_KEYS)
        for df in (filter_specialty_rows(ledger_df), source_df)
    )
    return reduce(DataFrame.union, new_period_keys, diff_df.select(*INVOICE_ITEM_KEYS))


def _diff_ledgers(
    before: DataFrame, after: DataFrame, open_periods: Sequence[str]
) -> DataFrame:
    def prepare_snapshot(df: DataFrame, name: str) -> DataFrame:
        df = add_missing_columns(df, POSTED_LINE).withColumn("profit", profit())
        return df.select(
            *line_identity(open_periods),
            F.struct(*_DIMENSION_COLUMNS, *_RESTATED_MEASURES).alias(name),
        )

    deltas = {
        f"{name}_change": (or_zero(f"after.{name}") - or_zero(f"before.{name}")).cast(
            TOTAL_TYPE
        )
        for name in _RESTATED_MEASURES
    }
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .when(any_of(delta != 0 for delta in deltas.values()), "restated")
    )
    dimensions = {
        name: F.coalesce("after", "before")[name] for name in _DIMENSION_COLUMNS
    }
    joined_df = prepare_snapshot(before, "before").join(
        prepare_snapshot(after, "after"), ["is_new", "line_id"], "full"
    )
    return joined_df.select(
        "is_new", "line_id", *alias_columns(change=change_type, **dimensions, **deltas)
    ).filter(all_not_null("change"))
