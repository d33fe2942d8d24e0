"""Validate, clean and cast string columns to numeric types.

Nulls and empty strings are allowed and are cast to null. Non-string columns are skipped, so casting a
table is idempotent.

Columns with the same target type are parsed together as an array. One expression per column would generate
a method too large for the JVM to compile.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from marginbook.functions.columns import alias_columns
from marginbook.functions.text import has_text, to_amount, to_id


class _ColumnBatch(NamedTuple):
    """String columns that share a target type."""

    names: list[str]
    target: DataType

    def texts(self) -> Column:
        return F.array(*self.names)

    def parse(self, text: Column) -> Column:
        return (to_amount if isinstance(self.target, DecimalType) else to_id)(
            text
        ).try_cast(self.target)

    def is_invalid(self, text: Column) -> Column:
        return has_text(text) & F.isnull(self.parse(text))

    def unpacked(self, array_col: str) -> dict[str, Column]:
        return {name: F.get(array_col, index) for index, name in enumerate(self.names)}

    def cleared(self, array_col: str) -> Column:
        """Count the values that contained text but are null in `array_col`."""
        nullified_flags = F.zip_with(
            self.texts(),
            array_col,
            lambda text, value: has_text(text) & F.isnull(value),
        )
        return F.size(F.array_remove(nullified_flags, False))


def has_string_columns(df: DataFrame, target_schema: StructType) -> bool:
    """Return whether any target column is still a string column."""
    return any(_batch_columns_by_type(df, target_schema))


def cast_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast string columns to their target types. Invalid input fails the job, reporting the column and value."""
    for batch in _batch_columns_by_type(df, target_schema):
        df = df.withColumn("_values", _parse_strict(batch)).withColumns(
            batch.unpacked("_values")
        )
    return df.drop("_values")


def try_cast_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast string columns to their target types. Invalid values become null and are counted in `invalid_cells`."""
    batches = _batch_columns_by_type(df, target_schema)
    return _replace_columns(
        df, [(batch, F.transform(batch.texts(), batch.parse)) for batch in batches]
    )


def clean_numeric_text(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Set text that is no number to null, so that `retype` succeeds, and count it in `invalid_cells`."""
    return _replace_columns(
        df,
        [
            (batch, _nullify_invalid(batch))
            for batch in _batch_columns_by_type(df, target_schema)
        ],
    )


def with_first_invalid(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Add `first_invalid`: the column and value of the row's first text that is no number, if any."""
    return df.withColumn(
        "first_invalid",
        F.coalesce(*map(_first_invalid, _batch_columns_by_type(df, target_schema))),
    )


def count_numeric_text(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Count the null, empty, valid and invalid values in each target string column in a single pass."""
    counts = []
    for batch_index, batch in enumerate(_batch_columns_by_type(df, target_schema)):
        df = df.withColumn(
            f"_invalid_{batch_index}", F.transform(batch.texts(), batch.is_invalid)
        )
        counts += [
            F.struct(
                *alias_columns(
                    column_name=F.lit(name),
                    present=F.count(name),
                    empty_values=F.count_if(F.col(name) == ""),
                    invalid_values=F.count_if(is_invalid),
                )
            )
            for name, is_invalid in batch.unpacked(f"_invalid_{batch_index}").items()
        ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*counts).alias("columns"))
        .select("row_count", F.inline("columns"))
        .selectExpr(
            "column_name",
            "row_count - present AS null_values",
            "empty_values",
            "present - empty_values - invalid_values AS valid_values",
            "invalid_values",
        )
    )


def _batch_columns_by_type(
    df: DataFrame, target_schema: StructType
) -> Iterator[_ColumnBatch]:
    string_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    cols_by_type = defaultdict(list)
    for field in target_schema:
        if field.name.lower() in string_cols:
            cols_by_type[field.dataType].append(field.name)
    return (
        _ColumnBatch(columns, target_type)
        for target_type, columns in cols_by_type.items()
    )


def _replace_columns(
    df: DataFrame, replacements: list[tuple[_ColumnBatch, Column]]
) -> DataFrame:
    df = df.withColumn("invalid_cells", F.lit(0))
    for batch, values in replacements:
        count_update = {
            "invalid_cells": F.col("invalid_cells") + batch.cleared("_values")
        }
        df = df.withColumn("_values", values).withColumns(
            batch.unpacked("_values") | count_update
        )
    return df.drop("_values")


def _parse_strict(batch: _ColumnBatch) -> Column:
    def parse_or_raise(text: Column, index: Column) -> Column:
        error_message = F.concat(
            F.get(F.lit(batch.names), index),
            F.lit(" holds text that is no number: "),
            text,
        )
        return F.when(
            has_text(text), F.coalesce(batch.parse(text), F.raise_error(error_message))
        )

    return F.transform(batch.texts(), parse_or_raise)


def _nullify_invalid(batch: _ColumnBatch) -> Column:
    return F.transform(
        batch.texts(), lambda text: F.when(~batch.is_invalid(text), text)
    )


def _first_invalid(batch: _ColumnBatch) -> Column:
    cells = F.arrays_zip(
        *alias_columns(column_name=F.lit(batch.names), value=batch.texts())
    )
    return F.get(F.filter(cells, lambda cell: batch.is_invalid(cell["value"])), 0)
