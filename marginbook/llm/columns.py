"""Text column expressions, and struct packing to avoid name collisions between input and temporary columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, to_column, alias_columns

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(to_column(text).cast("string"), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_rows(df: DataFrame, **temp_columns: ColumnOrName) -> DataFrame:
    """Pack all input columns into a `row` struct and add the given temporary columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unpacked(df: DataFrame, *names: str, **computed: ColumnOrName) -> DataFrame:
    """Unpack the struct from `pack_rows` and append the result columns, replacing input columns of the same name."""
    result_names = {name.lower() for name in (*names, *computed)}
    input_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_names),
        *names,
        *alias_columns(**computed)
    )
