"""Tables derived from revisions to specialty rows: the SCD Type 2 history and the profit summary."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.measures import PERIOD_FEES, profit
from marginbook.functions.money import finish_totals, or_zero, total
from marginbook.functions.periods import in_periods
from marginbook.operators import ordered
from marginbook.operators.differences import diff_rows
from marginbook.operators.discounts import CUSTOMER_MONTH_KEYS
from marginbook.operators.joins import (
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
    semi_join,
)
from marginbook.operators.months import collect_periods
from marginbook.operators.revisions import (
    REVISED_COLUMNS,
    get_latest_revisions,
    filter_specialty_rows,
)
from marginbook.operators.winners import select_top_per_key
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.stored import open_table
from marginbook.sources.workspace import materialize, scratch_scope

_PROFIT_TERMS = ("restored_revenue", "selling_expense", "cogs", *PERIOD_FEES)


def specialty_revision_history(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each specialty row's revisable measures.

    Version 0 is the row as stored. `valid_from` is inclusive and `valid_to` exclusive; null means unbounded.
    Revisions without a timestamp are excluded. If several revisions of a row share a timestamp, the one with
    the highest id is kept.
    """
    specialty_rows = filter_specialty_rows(read_ledger(spark, tables)).select(
        "row_id", *REVISED_COLUMNS
    )
    revisions = (
        read_table(spark, tables, "ledger_revisions")
        .filter(all_not_null("row_id", "revised_at"))
        .select(
            "row_id",
            "revision_id",
            *alias_columns(valid_from="revised_at"),
            *REVISED_COLUMNS,
        )
    )
    deduplicated = select_top_per_key(
        revisions, ["row_id", "valid_from"], ["revision_id"]
    )
    revised_versions = ordered.with_running_measures(
        join_skewed_lookup(
            deduplicated,
            specialty_rows.select("row_id"),
            ["row_id"],
            "left_semi",
            "revision_id",
            sample_from=revisions,
        ),
        ["row_id"],
        ["valid_from"],
        version_no=ordered.rank(),
        valid_to=ordered.lead_value("valid_from"),
    )
    first_revision_times = revisions.groupBy("row_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = specialty_rows.join(
        first_revision_times, "row_id", "left"
    ).withColumn("version_no", F.lit(0))

    history = open_table(spark, location, "revision-history")
    history.overwrite(
        initial_versions.unionByName(revised_versions, allowMissingColumns=True).select(
            "row_id",
            F.col("version_no").cast("int"),
            *("revision_id", "valid_from", "valid_to"),
            F.isnull("valid_to").alias("is_current"),
            *REVISED_COLUMNS,
        )
    )
    return history.read()


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each row in a revision history that was valid at `as_of`."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    return history.filter(
        has_started & (F.col("is_current") | (F.col("valid_to") > as_of_ts))
    )


def refresh_profit_summary(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Incrementally refresh the profit summary per period and customer from the ledger and its revisions.

    Changes are detected using stored checksums of each group's rows and of the applied revision ids. Groups
    whose rows or revisions have changed are re-aggregated, and upserted if they differ. The result matches
    a full rebuild, regardless of any updates, inserts or deletes since the last refresh.
    """
    ledger = read_ledger(spark, tables)
    revisions = read_table(spark, tables, "ledger_revisions")
    summary = open_table(spark, location, "profit-summary", key=CUSTOMER_MONTH_KEYS)
    applied_checksums = summary.side_table("reflected_revisions", key=["row_id"])
    # Compare only one checksum per revised row to avoid reading the measures of unchanged revisions.
    current_checksums = (
        revisions.select("row_id", "revision_id").distinct().groupBy("row_id")
    )
    current_checksums = current_checksums.agg(
        F.bit_xor(F.xxhash64("revision_id")).alias("checksum")
    )
    if not (summary.exists() and applied_checksums.exists()):
        applied_checksums.overwrite(current_checksums.limit(0))
        summary.overwrite(_summarise_profit(ledger, revisions.limit(0)))

    with scratch_scope():
        stored_summary = summary.read()
        state_columns = [*CUSTOMER_MONTH_KEYS, "ledger_checksum"]
        revision_diff = materialize(
            diff_rows(applied_checksums.read(), current_checksums)
        )
        ledger_diff = diff_rows(
            stored_summary.select(*state_columns),
            ledger.groupBy(*CUSTOMER_MONTH_KEYS).agg(_ledger_checksum()),
        )
        revised_rows = semi_join(ledger, revision_diff.select("row_id"))
        changed_keys = materialize(
            ledger_diff.select(*CUSTOMER_MONTH_KEYS)
            .union(revised_rows.select(*CUSTOMER_MONTH_KEYS))
            .distinct()
        )
        if periods := collect_periods(changed_keys):
            key_lookup = broadcast_if_small(changed_keys)
            affected_rows, old_summary = (
                join_lookup(
                    df.filter(in_periods(periods)),
                    key_lookup,
                    CUSTOMER_MONTH_KEYS,
                    "left_semi",
                    null_keys_match=True,
                )
                for df in (
                    ledger.select(
                        "row_id", *CUSTOMER_MONTH_KEYS, "product_class", *_PROFIT_TERMS
                    ),
                    stored_summary,
                )
            )
            new_summary = materialize(
                _summarise_profit(materialize(affected_rows), revisions)
            )
            summary.upsert(new_summary.subtract(old_summary))
            summary.delete(
                join_lookup(
                    old_summary,
                    new_summary[state_columns],
                    CUSTOMER_MONTH_KEYS,
                    "left_anti",
                    null_keys_match=True,
                )
            )
        # Update the applied checksums last so that a retry after an interrupted refresh detects the same groups.
        applied_checksums.upsert(revision_diff.filter("is_added").drop("is_added"))
        applied_checksums.delete(
            revision_diff.groupBy("row_id")
            .agg(F.max("is_added").alias("stays"))
            .filter("NOT stays")
        )
    for table in (summary, applied_checksums):
        table.merge_small_parts()
    return summary.read().drop("ledger_checksum")


def _summarise_profit(ledger: DataFrame, revisions: DataFrame) -> DataFrame:
    """Aggregate profit per period and customer. `ledger` must contain every row of each group it covers."""
    latest_revisions = get_latest_revisions(
        revisions.join(filter_specialty_rows(ledger), "row_id", "left_semi")
    )
    joined = ledger.join(
        latest_revisions.select("row_id", F.struct(*REVISED_COLUMNS).alias("revision")),
        "row_id",
        "left",
    )
    cost_reduction = sum(
        or_zero(name) - or_zero(f"revision.{name}") for name in ("cogs", *PERIOD_FEES)
    )
    aggregations = alias_columns(
        line_count=F.count("*"),
        revised_rows=F.count("revision"),
        profit_before=total(profit()),
        profit_after=total(profit())
        + total(F.when(all_not_null("revision"), cost_reduction)),
    )
    return finish_totals(
        joined.groupBy(*CUSTOMER_MONTH_KEYS).agg(*aggregations, _ledger_checksum())
    )


def _ledger_checksum() -> Column:
    return F.bit_xor(
        F.xxhash64("row_id", "product_class", *map(or_zero, _PROFIT_TERMS))
    ).alias("ledger_checksum")
