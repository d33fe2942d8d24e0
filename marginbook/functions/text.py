"""Strict parsing of strings into ids, amounts and dates. Invalid input returns null.

Spark's built-in casts are too permissive for ledger data (for example, they accept full-width digits), so
each parser validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, to_column
from marginbook.functions.money import AMOUNT_TYPE

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_MANTISSA_PATTERN = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\s*+\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?[0-9]++)\s*+\z"
_SCIENTIFIC_ZERO_PATTERN = r"\A\s*+[+-]?[0.]++[eE]"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?: |\z)"


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    return F.isnotnull(text) & (to_column(text) != "")


def to_id(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding whitespace. Returns null on overflow."""
    value = to_column(text)
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))


def to_amount(text: ColumnOrName) -> Column:
    """Parse a decimal in plain or scientific notation, rounded to eight places. Returns null on overflow.

    A zero mantissa, or an exponent that shifts every digit past the eighth decimal place, gives 0 regardless of
    the exponent's magnitude. These cases are handled before the cast, which would reject them or expand the exponent.
    """
    value = to_column(text)
    exponent = F.regexp_extract(value, _SCIENTIFIC_PATTERN, 1).try_cast("double")
    exponent_limit = F.length(value) + 16
    scientific = F.when(
        value.rlike(_SCIENTIFIC_ZERO_PATTERN) | (exponent < -exponent_limit), "0"
    ).when(exponent < exponent_limit, value)
    numeric_text = (
        F.when(value == "", None)
        .when(value.rlike(_PLAIN_DECIMAL_PATTERN), value)
        .when(value.rlike(_SCIENTIFIC_PATTERN), scientific)
    )
    return numeric_text.try_cast(AMOUNT_TYPE)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd` date, ignoring any space-separated suffix such as a time of day."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")
