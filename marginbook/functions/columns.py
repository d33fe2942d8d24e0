"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(F.isnotnull(name) for name in names)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for unpacking into `select` or `agg`."""
    return [to_column(value).alias(name) for name, value in columns.items()]


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range `[lower, upper]`."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def cube_grouping_sets(
    dimensions: Sequence[str], always: Sequence[str]
) -> list[tuple[str, ...]]:
    """Build the grouping sets for a cube over `dimensions`, including the `always` columns in every set."""
    return [
        (*always, *subset)
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
