"""Skew-resistant lookup joins for large DataFrames."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, all_of, all_not_null
from marginbook.functions.periods import OTHER_PERIODS, period_or_other
from marginbook.sources.sizes import estimate_size_bytes
from marginbook.sources.workspace import materialize

# Maximum size of a broadcast lookup table, in Parquet bytes.
BROADCAST_LIMIT_SETTING = "spark.marginbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024

# Approximate row count at which a key is considered hot and is salted across several tasks.
HOT_KEY_SETTING = "spark.marginbook.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key at that threshold. Determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salt enough of the most frequent hot keys that any other holds under a quarter of an average task's rows.
_SALTED_KEYS_PER_TASK = 4
# Use several salts per task so that hashing distributes them roughly evenly.
_SALTS_PER_TASK = 8

# Bitmap filter size in bits (8 MB). Prime, so that evenly spaced ids do not collide.
_BITMAP_BITS = 2**26 - 5

# This many full-width ledger rows use about 200 MB of task memory and produce a file of about 25 MB.
_ROWS_PER_SLICE = 100_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_keys_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto `rows`, replacing existing columns with the same names.

    The join always uses null-safe equality; null keys are filtered out of the lookup when they should not
    match. Spark partitions a null-safe join on derived keys, so it never shares a shuffle with an upstream
    or downstream aggregation. Adaptive query execution (AQE) requires this in order to split a skewed
    partition across tasks.
    """
    if not null_keys_match:
        lookup_df = lookup_df.filter(all_not_null(*join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    value_columns = [name for name in lookup_df.columns if name not in aliases]
    lookup_df = lookup_df.toDF(*(aliases.get(name, name) for name in lookup_df.columns))
    return (
        rows.drop(*value_columns)
        .join(lookup_df, join_condition, how)
        .drop(*aliases.values())
    )


def join_skewed_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    identity: ColumnOrName = "row_id",
    sample_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_lookup`, handling skewed join keys and a lookup table that grows with the data.

    A lookup known to be small is broadcast. Otherwise, hot keys are detected by sampling, their rows are
    salted by `identity` to distribute them across tasks, and only their lookup rows are replicated per salt.
    Sampling affects partitioning only, never the result.

    `sample_from` has the same keys as `rows` but is cheaper to compute, such as the rows before other joins.
    If row counts per key are already known, pass `key_counts` (the keys and a `count` column) to skip sampling.
    """
    if is_broadcastable(lookup_df):
        return join_lookup(rows, F.broadcast(lookup_df), join_keys, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_hashes = _find_hot_key_hashes(
        rows if sample_from is None else sample_from,
        join_keys,
        key_counts,
        _SALTED_KEYS_PER_TASK * num_partitions,
    )
    if not hot_key_hashes:
        return join_lookup(rows, lookup_df, join_keys, how)
    num_salts = _salts_by_rank(
        F.xxhash64(*join_keys), hot_key_hashes, _SALTS_PER_TASK * num_partitions
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(identity), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_lookup(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, identity: ColumnOrName = "row_id"
) -> DataFrame:
    """Return the rows that match `keys_df` on all of its columns. Duplicate keys do not duplicate rows."""
    return join_skewed_lookup(
        rows,
        broadcast_if_small(keys_df.distinct()),
        keys_df.columns,
        "left_semi",
        identity,
    )


def build_id_bitmap_filter(
    wanted: DataFrame, key: str = "row_id"
) -> Callable[[DataFrame], DataFrame]:
    """Build an approximate prefilter that keeps every row whose id is in `wanted`, without shuffling the rows.

    The ids are broadcast as a bitmap of bounded size, regardless of their number. Collisions can cause false
    positives, so an exact join must follow. The filter only removes most non-matching rows ahead of that join.
    """
    position = F.pmod(key, F.lit(_BITMAP_BITS)).cast("int")
    word_index = F.shiftright(position, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % 64)
    bitmap = (
        wanted.filter(all_not_null(key))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return lambda rows: rows.join(F.broadcast(bitmap), is_set, "left_semi")


def overwrite_columns(
    rows: DataFrame, updates_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with values from `updates_df`, which must cover every row and is joined on `row_id`.

    Spark prunes `updates_df` to the required columns, so the full-width rows are shuffled only once however
    many joins it contains. Both sides must have `period` and are co-partitioned into bounded-size slices of each
    period. The result is therefore already clustered for a period-partitioned table (see `assign_groups`) and
    can be written without another shuffle.
    """
    num_slices, slice_id = _period_slices(rows)

    def repartition_by_slice(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        # Use at least two partitions, as Spark would reshuffle a single partition before the join.
        return df.select(slice_id.alias("_slice"), *column_names).repartitionById(
            max(num_slices, 2), "_slice"
        )

    base_df = repartition_by_slice(rows, rows.drop(*columns).columns)
    new_values_df = repartition_by_slice(updates_df, ["row_id", *columns])
    return base_df.join(
        new_values_df.hint("shuffle_hash"), ["row_id", "_slice"]
    ).select(*rows.columns)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is within the size limit; otherwise leave it for a shuffle join.

    The planner cannot tell that an aggregate of a huge table is tiny, and would start shuffling the other
    side before finding out. Such a lookup is therefore materialized first to measure its actual size. This
    snapshots its contents, so use this function in one-off jobs and not in views.
    """
    if is_broadcastable(lookup_df):
        return F.broadcast(lookup_df)
    materialized_df = materialize(lookup_df)
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the broadcast limit."""
    limit_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    return estimate_size_bytes(lookup_df) <= limit_bytes


def _period_slices(rows: DataFrame) -> tuple[int, Column]:
    """Return the total slice count and a slice id expression. Hashing on `row_id` avoids skew from large customers."""
    period_counts = rows.groupBy(period_or_other()).count().collect() or [
        (OTHER_PERIODS, 1)
    ]
    num_slices, map_entries = 0, []
    for period, row_count in sorted(period_counts):
        slices_in_period = math.ceil(row_count / _ROWS_PER_SLICE)
        map_entries += [F.lit(period), F.lit([num_slices, slices_in_period])]
        num_slices += slices_in_period
    slice_range = F.create_map(*map_entries)[period_or_other()]
    return num_slices, slice_range[0] + F.pmod(F.hash("row_id"), slice_range[1])


def _salts_by_rank(
    key_hash: Column, hot_key_hashes: list[int], max_salts: int
) -> Column:
    """Return a key's salt count. The n-th hottest key has at most 1/n of the rows, so it needs only 1/n of the salts.

    Ranks are grouped into tiers that double in size, and each tier adds at most `max_salts` rows to the lookup.
    """
    tiers = (
        hot_key_hashes[2**tier - 1 : 2 ** (tier + 1) - 1]
        for tier in range(len(hot_key_hashes).bit_length())
    )
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), max_salts >> tier)
            for tier, hashes in enumerate(tiers)
        ),
        F.lit(1),
    )


def _find_hot_key_hashes(
    rows: DataFrame, join_keys: Sequence[str], key_counts: DataFrame | None, limit: int
) -> list[int]:
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if key_counts is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        key_counts = (
            rows.select(*join_keys).sample(fraction, seed=0).groupBy(*join_keys).count()
        )
        threshold = threshold * fraction
    hot_keys_df = (
        key_counts.filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"))
        .select(F.xxhash64(*join_keys))
    )
    return [key_hash for (key_hash,) in hot_keys_df.take(limit)]
