"""Exact decimal arithmetic for amounts with a scale of 8.

Spark caps decimal precision at 38 and silently reduces the scale when a result type needs more digits, so
multiplying two ledger amounts directly yields a scale of only 6. These functions choose operand types so
that Spark rounds exactly once, to 8 decimal places, using HALF_UP (ties away from zero).
"""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginbook.functions.columns import ColumnOrName, to_column

# Type for stored quantities, prices, rates and amounts.
AMOUNT_TYPE = "decimal(24,8)"
# Type for intermediate sums. Leaves enough precision headroom for eight additions without losing scale.
SUM_TYPE = "decimal(30,8)"
# Type for final totals returned by reports.
TOTAL_TYPE = "decimal(38,8)"

Number = ColumnOrName | Decimal


def _to_numeric_column(value: Number) -> Column:
    return F.lit(value) if isinstance(value, Decimal) else to_column(value)


def or_zero(value: ColumnOrName) -> Column:
    """Return the value, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def add(*terms: ColumnOrName) -> Column:
    """Add the terms row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, terms))


def total(value: ColumnOrName) -> Column:
    """Aggregate a group to its exact sum, or 0 if it has no non-null values."""
    return or_zero(F.sum(value)).cast(SUM_TYPE)


def multiply(left: Number, right: Number, result_type: str = AMOUNT_TYPE) -> Column:
    """Return the product rounded to 8 decimal places, or null if either operand is null.

    Spark rounds high-precision products to 6 places, so one operand is scaled by 100 and the result scaled back.
    """
    scaled_product = (_to_numeric_column(left) * 100).cast(
        "decimal(30,6)"
    ) * _to_numeric_column(right).cast(SUM_TYPE)
    return (scaled_product.cast("decimal(35,6)") * F.lit(Decimal("0.01"))).cast(
        result_type
    )


def divide(
    numerator: Number, denominator: Number, result_type: str = AMOUNT_TYPE
) -> Column:
    """Return the quotient rounded to 8 decimal places, or null if the denominator is null or zero.

    Dividing two `SUM_TYPE` values in Spark yields a scale of exactly 8, which avoids double rounding.
    """
    return F.try_divide(
        _to_numeric_column(numerator).cast(SUM_TYPE),
        _to_numeric_column(denominator).cast(SUM_TYPE),
    ).cast(result_type)


def prorate_to_cents(
    terms: Sequence[tuple[ColumnOrName, Column]], divisor: Column
) -> Column:
    """Compute `sum(amount * quantity) / divisor`, rounded once to 2 decimal places.

    The exact products have a scale of 16 and can exceed 38 digits, so the quantities are split into integer
    and fractional parts. Beyond the 8th decimal place, only the presence of nonzero digits matters, so the
    fractional sum is replaced by the mean of its floor and ceiling at that scale. The number of whole
    half-cents then determines the final rounding.
    """
    integer_terms, fractional_terms = [], []
    for amount, quantity in terms:
        scaled_qty = quantity * 200
        integer_terms.append(multiply(amount, F.floor(scaled_qty), "decimal(34,8)"))
        fractional_terms.append(
            to_column(amount).cast("decimal(28,8)")
            * (scaled_qty - F.floor(scaled_qty)).cast("decimal(8,8)")
        )
    fractional_sum = reduce(operator.add, fractional_terms)
    doubled_sum = (
        reduce(operator.add, integer_terms) * 2
        + (F.floor(fractional_sum, 8) + F.ceil(fractional_sum, 8))
    ).cast("decimal(37,8)")
    # Subtract the remainder instead of using Spark's integer division, which silently overflows at 64 bits.
    return F.round((doubled_sum - doubled_sum % (divisor * 2)) / (divisor * 400), 2)


def exclude_vat(gross: ColumnOrName, vat_rate: Decimal) -> Column:
    """Convert a gross amount to a net amount, excluding value-added tax (VAT)."""
    return divide(gross, 1 + vat_rate)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def finish_totals(rows: DataFrame) -> DataFrame:
    """Cast decimal columns with higher precision than `AMOUNT_TYPE` to `TOTAL_TYPE` for reporting."""
    total_columns = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, DecimalType) and f.dataType.precision > 24
    ]
    return rows.withColumns(
        {name: F.col(name).cast(TOTAL_TYPE) for name in total_columns}
    )
