"""Apply revisions, which update the allocated amounts of individual specialty rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null
from marginbook.functions.measures import PERIOD_FEES
from marginbook.operators.evolution import add_missing_columns
from marginbook.operators.joins import join_skewed_lookup
from marginbook.operators.winners import select_top_per_key
from marginbook.policy import SPECIALTY
from marginbook.sources.schemas import ID, TIMESTAMP, build_schema

# Columns overwritten by a revision. Revisions also include a selling expense, which is never applied.
REVISED_COLUMNS = ("discount_total", "cogs", *PERIOD_FEES)

# Identifies the revision applied to a row. Precedence is by latest timestamp (nulls last), then highest id.
REVISION_STAMP = build_schema((TIMESTAMP, "revised_at"), (ID, "revision_id"))


def filter_specialty_rows(ledger: DataFrame) -> DataFrame:
    """Return the ledger's specialty rows."""
    return ledger.filter(F.col("product_class") == SPECIALTY)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each non-null `row_id`."""
    keyed_revisions = revisions.filter(all_not_null("row_id")).select(
        "row_id", *REVISION_STAMP.names, *REVISED_COLUMNS
    )
    return select_top_per_key(keyed_revisions, ["row_id"], REVISION_STAMP.names)


def revised_rows(ledger: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_revisions` and return the updated specialty rows. Nulls also overwrite.

    Rows already at the same or a newer revision are excluded, so updates are idempotent and order-independent.
    """
    stamp = F.struct(*REVISION_STAMP.names)
    specialty_df = add_missing_columns(filter_specialty_rows(ledger), REVISION_STAMP)
    return (
        specialty_df.withColumn("_held", stamp)
        .drop(*REVISION_STAMP.names, *REVISED_COLUMNS)
        .join(latest_revisions, "row_id")
        .filter(stamp > F.col("_held"))
        .select(*specialty_df.columns)
    )


def clear_revision_stamps(df: DataFrame, is_overwritten: Column) -> DataFrame:
    """Clear the revision stamp on rows whose revised values are overwritten, since it no longer applies."""
    stamp_cols = [name for name in REVISION_STAMP.names if name in df.columns]
    return df.withColumns(
        {name: F.when(~is_overwritten, F.col(name)) for name in stamp_cols}
    )


def misdirected_revisions(ledger: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that do not match a specialty row, with a `reason` column."""
    targets = ledger.select(
        "row_id", F.equal_null("product_class", F.lit(SPECIALTY)).alias("_is_specialty")
    )
    reason = F.when(F.isnull("_is_specialty"), "unknown_row").when(
        ~F.col("_is_specialty"), "not_specialty"
    )
    return (
        join_skewed_lookup(
            revisions.distinct(),
            targets,
            ["row_id"],
            identity="revision_id",
            sample_from=revisions,
        )
        .select(*revisions.columns, reason.alias("reason"))
        .filter(all_not_null("reason"))
    )
