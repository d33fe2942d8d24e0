"""Allocate pooled amounts to lines pro rata by quantity, so that the shares sum exactly to the pool.

A line's share is the rounded per-unit rate (pool / group quantity) times its quantity, rounded again. The
rounding remainder goes to the highest-ranked line with a non-zero quantity. Groups whose quantities sum to
zero receive no allocation.

A group can span a whole month, so no step requires its lines to be in one partition. Each group is aggregated
to one row of allocation terms (per-unit rate, remainder and its recipient), which is joined back to the lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import any_of, all_not_null, alias_columns
from marginbook.functions.money import (
    AMOUNT_TYPE,
    SUM_TYPE,
    add,
    divide,
    or_zero,
    multiply,
    total,
)
from marginbook.operators.joins import join_lookup, join_skewed_lookup, is_broadcastable
from marginbook.sources.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Allocation:
    """Precomputed terms for allocating pools to a set of lines.

    Attributes:
        terms: One row per group that has a pool.
        keys: Join keys between lines and pools. Null keys never match.
        names: Pool names. Each adds a column of the same name to the lines.
        rank: A column that is unique per line. The line with the highest value receives the rounding remainder.
    """

    terms: DataFrame
    keys: Sequence[str]
    names: Sequence[str]
    rank: str

    def is_broadcast(self) -> bool:
        """Return whether the terms are small enough to broadcast, in which case `onto` needs no shuffle."""
        return is_broadcastable(self.terms.select(*self.keys, *self._share_terms()))

    def onto(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Add each line's allocated shares. `lines` must be a subset of the lines used to compute the terms.

        `keep` lists term columns to retain: `<name>_pool` or `<name>_per_unit`. Both are null if there is no pool.
        """
        receives_remainder = F.col(self.rank) == F.col("taker")
        shares = {
            name: add(
                multiply("qty", f"{name}_per_unit"),
                F.when(receives_remainder, F.col(f"{name}_remainder")),
            )
            for name in self.names
        }
        temp_columns = [name for name in self._share_terms() if name not in keep]
        terms = self.terms.select(*self.keys, *keep, *temp_columns)
        key_counts = self.terms.select(*self.keys, F.col("group_lines").alias("count"))
        return (
            join_skewed_lookup(
                lines, terms, self.keys, identity=self.rank, key_counts=key_counts
            )
            .withColumns(
                {name: share.cast(AMOUNT_TYPE) for name, share in shares.items()}
            )
            .drop(*temp_columns)
        )

    def leftover(self) -> DataFrame:
        """Return the unallocated pools, with the key columns, `pool`, `amount` and `reason`."""
        reason = F.when(F.col("group_lines") == 0, "no_lines").otherwise("zero_qty")
        return (
            self.terms.filter(F.col("group_qty") == 0)
            .select(
                *self.keys,
                *alias_columns(
                    reason=reason, **{name: f"{name}_pool" for name in self.names}
                ),
            )
            .unpivot([*self.keys, "reason"], list(self.names), "pool", "amount")
            .filter(all_not_null("amount"))
        )

    def _share_terms(self) -> list[str]:
        return [
            "taker",
            *(
                f"{name}_{term}"
                for name in self.names
                for term in ("per_unit", "remainder")
            ),
        ]


def allocate_pools(
    lines: DataFrame,
    pools: DataFrame,
    keys: Sequence[str],
    rank_column: str = "row_id",
    **amounts: Column,
) -> Allocation:
    """Compute the allocation of pools to the lines with matching keys.

    `amounts` maps each pool name to the amount a row of `pools` contributes, or null if the row does not apply.
    """
    eligible_lines = lines.filter(all_not_null(*keys)).select(*keys, "qty", rank_column)
    entries = eligible_lines.unionByName(
        pools.select(*keys, *alias_columns(**amounts)), allowMissingColumns=True
    )
    return Allocation(
        compute_allocation_terms(entries, keys, list(amounts), rank_column),
        keys,
        list(amounts),
        rank_column,
    )


def compute_allocation_terms(
    entries: DataFrame,
    keys: Sequence[str],
    pool_names: Sequence[str],
    rank_column: str,
    min_lines: int = 0,
) -> DataFrame:
    """Compute allocation terms per group. Each entry is a line (with a rank), a pool contribution, or both.

    Lines must have non-null keys. Groups with fewer than `min_lines` lines are excluded.

    The remainder depends on the sum of the rounded shares. The integer part of a quantity needs no rounding, and
    equal fractions (such as half packs) round identically, so one aggregation is nearly always enough. Only
    groups with several distinct fractions need a second pass over their lines.
    """
    entries = entries.withColumn("fraction", F.col("qty") - F.col("qty").cast("bigint"))
    fraction = F.when(F.col("fraction") != 0, F.abs("fraction").cast("decimal(8,8)"))
    groups = (
        entries.groupBy(*keys)
        .agg(
            *alias_columns(
                group_lines=F.count(rank_column),
                group_qty=total("qty"),
                taker=F.max(F.when(F.col("qty") != 0, F.col(rank_column))),
                fractional_qty=total("fraction"),
                fraction=F.max(fraction),
                is_mixed=F.min(fraction) < F.max(fraction),
            ),
            *(F.sum(name).cast(SUM_TYPE).alias(f"{name}_pool") for name in pool_names),
        )
        .filter(
            any_of(all_not_null(f"{name}_pool") for name in pool_names)
            & (F.col("group_lines") >= min_lines)
        )
        .withColumns(
            {
                f"{name}_per_unit": divide(f"{name}_pool", "group_qty", SUM_TYPE)
                for name in pool_names
            }
        )
        .withColumn(
            "equal_fractions",
            F.when(~F.col("is_mixed"), divide("fractional_qty", "fraction", SUM_TYPE)),
        )
        .withColumns({f"{name}_remainder": _remainder(name) for name in pool_names})
    )
    groups = groups.drop("fractional_qty", "fraction", "equal_fractions")
    terms, (has_mixed_groups,) = materialize_with_metrics(groups, F.max("is_mixed"))
    return (
        _adjust_mixed_group_remainders(terms, entries, keys, pool_names, rank_column)
        if has_mixed_groups
        else terms
    )


def _adjust_mixed_group_remainders(
    terms: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    pool_names: Sequence[str],
    rank_column: str,
) -> DataFrame:
    """Subtract each line's rounded fractional share from the remainders of groups with mixed fractions."""
    fractional_lines = join_skewed_lookup(
        entries.filter(F.col("fraction") != 0),
        terms.filter("is_mixed"),
        keys,
        "inner",
        rank_column,
    )
    fractional_totals = fractional_lines.groupBy(*keys).agg(
        *(
            total(multiply("fraction", f"{name}_per_unit")).alias(name)
            for name in pool_names
        )
    )
    remainders = {
        f"{name}_remainder": (F.col(f"{name}_remainder") - or_zero(name)).cast(SUM_TYPE)
        for name in pool_names
    }
    return materialize(
        join_lookup(terms, fractional_totals, keys)
        .withColumns(remainders)
        .drop(*pool_names)
    )


def _remainder(pool_name: str) -> Column:
    """Return the pool minus the shares for integer quantities, and for fractional quantities if all are equal."""
    per_unit = f"{pool_name}_per_unit"
    integer_share = multiply(
        F.col("group_qty") - F.col("fractional_qty"), per_unit, SUM_TYPE
    )
    fractional_share = multiply(
        multiply("fraction", per_unit, SUM_TYPE), "equal_fractions", SUM_TYPE
    )
    return (
        F.col(f"{pool_name}_pool") - integer_share - or_zero(fractional_share)
    ).cast(SUM_TYPE)
