"""Helpers for accounting periods, represented as `yyyy-MM` strings or as month indices for arithmetic.

A month index counts months from January of year 0, so consecutive months differ by one.
"""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, to_column

_PERIOD_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"

# Sentinel that represents all null or malformed periods in a list of periods.
OTHER_PERIODS = "other"


def is_period(text: ColumnOrName) -> Column:
    """Check whether the text is exactly `yyyy-MM` with a valid month. Returns false for null."""
    return F.isnotnull(text) & to_column(text).rlike(rf"\A{_PERIOD_PATTERN}\z")


def period_or_other() -> Column:
    """Return the row's period if it is valid, otherwise `OTHER_PERIODS`."""
    return F.when(is_period("period"), F.col("period")).otherwise(OTHER_PERIODS)


def in_periods(periods: Collection[str]) -> Column:
    """Build a filter for the given periods that supports partition pruning. Never evaluates to null."""
    is_selected = F.isnotnull("period") & F.col("period").isin(list(periods))
    return (
        is_selected | ~is_period("period") if OTHER_PERIODS in periods else is_selected
    )


def period_to_month(period: ColumnOrName) -> Column:
    """Convert a period to a month index. Returns null if the period is invalid."""
    year = F.substring(period, 1, 4).try_cast("int")
    month = F.substring(period, 6, 2).try_cast("int")
    return F.when(is_period(period), year * 12 + month - 1)


def date_to_month(date: ColumnOrName) -> Column:
    """Convert a date to a month index."""
    return F.year(date) * 12 + F.month(date) - 1


def month_to_year(month_index: ColumnOrName) -> Column:
    """Return the calendar year of a month index."""
    return F.floor(to_column(month_index) / 12).cast("int")


def month_to_period(month_index: ColumnOrName) -> Column:
    """Format a month index as `yyyy-MM`."""
    year = month_to_year(month_index).cast("string")
    month = (to_column(month_index) % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def validate_periods(periods: Iterable[str]) -> list[str]:
    """Return the distinct periods in chronological order. Raises `ValueError` if any is not `yyyy-MM`."""
    distinct_periods = sorted(set(periods))
    malformed = [
        period
        for period in distinct_periods
        if not re.fullmatch(_PERIOD_PATTERN, period)
    ]
    if malformed:
        raise ValueError(f"periods must be written yyyy-MM, got {malformed}")
    return distinct_periods
