"""Read job input tables from a directory of Parquet tables or a mapping of table names to DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marginbook.sources.schemas import INPUT_SCHEMAS, SOURCE_TO_LEDGER_NAMES

Tables = str | Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an input table by name. Files use the declared schema instead of schema inference."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(tables, name))


def read_ledger(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the sales ledger, which has one row per posted invoice line."""
    return read_table(spark, tables, "ledger_lines")


def read_deliveries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the source lines with ledger column names, without deduplicating them."""
    return with_ledger_names(read_table(spark, tables, "source_lines"))


def with_ledger_names(source_lines: DataFrame) -> DataFrame:
    """Rename sales system columns to their ledger equivalents."""
    return source_lines.toDF(
        *(SOURCE_TO_LEDGER_NAMES.get(name, name) for name in source_lines.columns)
    )


def require_columns(spark: SparkSession, tables: Tables, name: str) -> None:
    """Raise `ValueError` if a declared column is missing, since a Parquet read would silently fill it with nulls."""
    df = (
        tables[name]
        if isinstance(tables, Mapping)
        else spark.read.parquet(table_path(tables, name))
    )
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in INPUT_SCHEMAS[name].names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"{name} lacks the columns {missing_columns}")
