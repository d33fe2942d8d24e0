"""Schema migrations that add work columns and cast string columns to numeric types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.functions.money import finish_totals, or_zero, total
from marginbook.operators import evolution, retyping
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.sources import schemas
from marginbook.sources.inputs import Tables, read_ledger, read_table
from marginbook.sources.sizes import repartition_if_small
from marginbook.sources.stored import open_table, initialise_from_input
from marginbook.sources.workspace import materialize

_LEDGER_KEY = schemas.build_schema((schemas.ID, "source_id"))


def add_missing_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ledger with any missing document, audit and allocation columns added as null."""
    return evolution.add_missing_columns(
        read_ledger(spark, tables), schemas.LEDGER_WORK_COLUMNS
    )


def audit_numeric_text(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the null, empty, valid and invalid values in each string column to be cast to a numeric type."""
    counts = {
        "staging_lines": retyping.count_numeric_text(
            _read_staging(spark, tables), schemas.STAGING_NUMBERS
        ),
        "ledger_lines": retyping.count_numeric_text(
            read_ledger(spark, tables), _LEDGER_KEY
        ),
    }
    staging_counts, ledger_counts = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items()
    )
    return staging_counts.union(ledger_counts).withColumn(
        "convertible", F.col("invalid_values") == 0
    )


def clean_numeric_text(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the staging ledger with invalid numeric strings set to null, without changing column types."""
    return retyping.clean_numeric_text(
        _read_staging(spark, tables), schemas.STAGING_NUMBERS
    )


def retype_measures(
    spark: SparkSession, tables: Tables, strict: bool = False
) -> DataFrame:
    """Cast the staging ledger's 29 measures to decimals, setting invalid values to null and counting them per row.

    If `strict`, any invalid value instead fails the cast for the whole table before any row is returned.
    """
    staging = _read_staging(spark, tables)
    if strict:
        return materialize(retyping.cast_columns(staging, schemas.STAGING_MEASURES))
    return retyping.try_cast_columns(staging, schemas.STAGING_MEASURES)


def retype_key(spark: SparkSession, tables: Tables, strict: bool = False) -> DataFrame:
    """Cast ledger source ids to integers. Invalid ids are set to null and counted, or fail the job if `strict`."""
    ids = read_ledger(spark, tables).select("row_id", "source_id")
    if strict:
        return materialize(retyping.cast_columns(ids, _LEDGER_KEY))
    return retyping.cast_columns(
        retyping.clean_numeric_text(ids, _LEDGER_KEY), _LEDGER_KEY
    )


def migrate_staging_ledger(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Write a new version of the staging ledger with work columns added and numeric columns cast.

    Invalid numeric strings become null and are counted in `invalid_cells`. Affected rows are first saved with
    their raw values in the side table `invalid_rows`. An already migrated table is left unchanged.
    """
    table = initialise_from_input(
        open_table(spark, location, "staging-ledger"), tables, "staging_lines"
    )
    staging = table.read()
    if retyping.has_string_columns(staging, schemas.STAGING_NUMBERS):
        extended = evolution.add_missing_columns(
            repartition_if_small(staging), schemas.STAGING_ADDITIONS
        )
        with_original = extended.withColumn("original", F.struct(*staging.columns))
        typed = retyping.try_cast_columns(with_original, schemas.STAGING_NUMBERS)
        # Keep the raw values of invalid rows in the draft so that the table is parsed only once.
        is_invalid = F.col("invalid_cells") > 0
        draft = table.draft(
            typed.withColumn("original", F.when(is_invalid, F.col("original")))
        )
        table.side_table("invalid_rows").overwrite(
            table.read_draft(draft).filter(is_invalid).select("original.*")
        )
        table.replace_all(draft.without("original"))
    return table.read()


def retype_staging_strict(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Cast the staging ledger's numeric columns, rejecting any period that contains an invalid value.

    Converted periods are written to `location`. The side table `loads` records an invalid column and value
    for each rejected period. Returns the outcome per period, with control totals for the written rows.
    """
    staging = _read_staging(spark, tables)
    target = open_table(spark, location, "typed-staging")
    audit_table = target.side_table("loads")
    audit_table.overwrite(_summarise_load_outcomes(staging))
    loads = audit_table.read()

    valid_periods = broadcast_if_small(
        loads.filter(F.col("outcome") == "converted").select("cperiod")
    )
    accepted_rows = join_lookup(
        staging, valid_periods, ["cperiod"], "left_semi", null_keys_match=True
    )
    target.overwrite(retyping.cast_columns(accepted_rows, schemas.STAGING_NUMBERS))

    aggregations = {
        "written_rows": F.count("*"),
        "qty": total("nnum"),
        "net_amount": total("norigmny1"),
    }
    control_totals = (
        target.read().groupBy("cperiod").agg(*alias_columns(**aggregations))
    )
    outcomes = join_lookup(
        loads.drop("offence"), control_totals, ["cperiod"], null_keys_match=True
    )
    return finish_totals(
        outcomes.withColumns({name: or_zero(name) for name in aggregations})
    )


def _read_staging(spark: SparkSession, tables: Tables) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "staging_lines"))


def _summarise_load_outcomes(staging: DataFrame) -> DataFrame:
    return (
        retyping.with_first_invalid(staging, schemas.STAGING_NUMBERS)
        .groupBy("cperiod")
        .agg(
            *alias_columns(
                staged_rows=F.count("*"),
                invalid_rows=F.count("first_invalid"),
                offence=F.min("first_invalid"),
            )
        )
        .withColumn(
            "outcome",
            F.when(F.col("invalid_rows") == 0, "converted").otherwise("refused"),
        )
    )
