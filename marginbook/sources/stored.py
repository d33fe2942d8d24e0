"""Open and initialise the versioned tables that jobs maintain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from marginbook.sources.inputs import Tables, table_path
from marginbook.sources.schemas import INPUT_SCHEMAS
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import resolve_output_folder


def open_table(
    spark: SparkSession,
    location: str | None,
    prefix: str = "table",
    key: Sequence[str] = (),
    by_period: bool = False,
) -> VersionedTable:
    """Open the table at `location`, defaulting to a new table in the shared folder named with `prefix`."""
    return VersionedTable(
        resolve_output_folder(spark, location, prefix), key, by_period
    )


def initialise_from_input(
    table: VersionedTable, tables: Tables, name: str
) -> VersionedTable:
    """Create the table from the named input if it does not exist. Input files are referenced, not copied."""
    if table.exists():
        return table
    if isinstance(tables, Mapping):
        table.overwrite(tables[name])
    else:
        table.adopt(table_path(tables, name), INPUT_SCHEMAS[name])
    return table


def open_ledger(
    spark: SparkSession, tables: Tables, location: str | None
) -> VersionedTable:
    """Open the versioned ledger at `location`, initialising it from the input ledger on first use."""
    ledger = open_table(spark, location, "ledger", key=["row_id"], by_period=True)
    return initialise_from_input(ledger, tables, "ledger_lines")
