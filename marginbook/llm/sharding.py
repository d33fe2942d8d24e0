"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Shard boundaries are computed before any documents are shuffled. Each pass scans a narrow table of keys and sizes,
computes the exact cumulative bytes below a set of probe keys, and adds probes to buckets that still contain an
unresolved boundary. Once every boundary is within tolerance, the documents are shuffled once.

A shard may be too large for a single task, so the same search also splits it into partitions. The histogram includes
row counts, so rows can be numbered across a shard's partitions without an extra pass.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, to_column, alias_columns
from marginbook.llm.arrays import to_byte_array
from marginbook.llm.columns import pack_rows, unpacked
from marginbook.llm.tasks import ship_package
from marginbook.sources.workspace import materialize, scratch_scope

# These limits cap the broadcast probes and the collected histogram at about a million keys. A larger corpus gets
# larger partitions, and with fewer probes per boundary the search takes more passes.
MAX_PARTS = 200_000
_MAX_NEW_PROBES = 3 * MAX_PARTS
_PROBES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class Splitter:
    """A range boundary with the exact byte and row counts below it.

    `key` is the smallest key at or above the boundary, or None if the boundary is past the last key.
    """

    key: bytes | None
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[ColumnOrName],
    size: ColumnOrName,
    tolerance: float = 0.005,
    part_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Assign documents to shards, adding `size`, `shard` and `slot` columns.

    `slot` is the consecutive row index within a shard. Both `shard` and `slot` are zero-based and follow `order_by`,
    which is one or more integer columns, such as a hash and an id. Rows that tie on all of `order_by` stay together,
    so end it with an id as a tiebreaker. Nulls sort first, and a null or negative size counts as 0.

    Each boundary is within `tolerance` (a fraction of the shard size) of its target, or else at the nearest key.
    Some shards are empty if there are fewer keys than shards or one row is very large. The result has one partition
    per shard part.
    """
    if not 1 <= num_shards <= MAX_PARTS:
        raise ValueError(f"there must be between 1 and {MAX_PARTS} shards")
    packed_df = pack_rows(
        docs,
        key=_sort_key(order_by),
        size=F.greatest(to_column(size).cast("bigint"), F.lit(0)),
    )
    with scratch_scope():
        keys_df = materialize(packed_df.select("key", "size"))
        row_count, total_bytes = keys_df.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        num_parts = max(
            1,
            min(
                min(row_count, MAX_PARTS) // num_shards,
                -(-total_bytes // (num_shards * part_bytes)),
            ),
        )
        splitters = find_splitters(keys_df, num_shards * num_parts, tolerance)

    rows_below = np.array([0, *(splitter.rows_below for splitter in splitters)])
    first_slots = rows_below - np.repeat(rows_below[::num_parts], num_parts)
    boundaries = [splitter.key for splitter in splitters if splitter.key is not None]
    partitioned_df = packed_df.withColumns(
        {
            "part": _lookup_by_range(
                docs.sparkSession, boundaries, np.arange(num_shards * num_parts)
            ).cast("int"),
            "first_slot": _lookup_by_range(docs.sparkSession, boundaries, first_slots),
        }
    ).repartitionById(num_shards * num_parts, "part")
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("key"))
        - 1
    )
    return unpacked(
        partitioned_df,
        "size",
        shard=F.floor(F.col("part") / num_parts).cast("int"),
        slot=slot,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` to a new folder (`shard=<n>/`, one file per part) and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(folder)
        .to(sharded_df.schema.toNullable())
    )


def find_splitters(
    keys_df: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find the boundaries that split rows into key ranges of roughly equal byte size.

    `keys_df` must have `key` (fixed-length binary) and `size` columns. Only the histogram is collected to the
    driver, and it has a fixed number of buckets per range.
    """
    probes: list[bytes] = []
    while True:
        buckets = _build_histogram(keys_df, probes)
        bytes_below = [0, *accumulate(bucket.bytes for bucket in buckets)]
        rows_below = [0, *accumulate(bucket.rows for bucket in buckets)]
        edges = [*(bytes(bucket.lowest) for bucket in buckets), None]
        range_bytes = Fraction(bytes_below[-1], num_ranges)
        if not range_bytes:
            return [Splitter(None, 0, rows_below[-1])] * (num_ranges - 1)

        nearest_edges, unresolved, bounding_keys = [], Counter(), set()
        for target in (range_bytes * i for i in range(1, num_ranges)):
            idx = bisect_right(bytes_below, target) - 1
            edge = idx + (target - bytes_below[idx] > bytes_below[idx + 1] - target)
            nearest_edges.append(edge)
            bounding_keys |= {edges[idx], edges[idx + 1]}
            if (
                abs(bytes_below[edge] - target) > tolerance * range_bytes
                and buckets[idx].lowest < buckets[idx].highest
            ):
                unresolved[idx] += 1
        if not unresolved:
            return [
                Splitter(edges[edge], bytes_below[edge], rows_below[edge])
                for edge in nearest_edges
            ]
        per_boundary = min(_PROBES_PER_BOUNDARY, _MAX_NEW_PROBES // unresolved.total())
        new_probes = (
            _interpolate_keys(edges[i], buckets[i].highest, n * per_boundary)
            for i, n in unresolved.items()
        )
        probes = sorted(bounding_keys.union(*new_probes) - {None})


def _build_histogram(keys_df: DataFrame, probes: list[bytes]) -> list:
    """Collect statistics for the non-empty buckets between probes, in key order."""
    bucket = (
        _lookup_by_range(keys_df.sparkSession, probes, np.arange(len(probes) + 1))
        if probes
        else F.lit(0)
    )
    agg_exprs = alias_columns(
        bytes=F.sum("size"),
        rows=F.count("*"),
        lowest=F.min("key"),
        highest=F.max("key"),
    )
    return sorted(
        keys_df.withColumn("bucket", bucket).groupBy("bucket").agg(*agg_exprs).collect()
    )


def _interpolate_keys(min_key: bytes, max_key: bytes, count: int) -> set[bytes]:
    """Return up to `count` evenly spaced keys above `min_key`, including `max_key` so the bucket always shrinks."""
    low = int.from_bytes(min_key)
    high = int.from_bytes(max_key)
    return {
        (high - (high - low) * step // count).to_bytes(len(min_key))
        for step in range(count)
    }


def _lookup_by_range(
    spark: SparkSession, boundaries: list[bytes], values: np.ndarray
) -> Column:
    """Return a column of `values[i]`, where i is the number of boundaries at or below the row's `key`."""
    ship_package(spark)
    broadcast_lookup = spark.sparkContext.broadcast((np.array(boundaries, "S"), values))

    def search(keys: pa.Array) -> pa.Array:
        (key_bytes, offsets), (sorted_boundaries, range_values) = (
            to_byte_array(keys),
            broadcast_lookup.value,
        )
        return pa.array(
            range_values[
                np.searchsorted(
                    sorted_boundaries, key_bytes.view(f"S{offsets[1]}"), "right"
                )
            ]
        )

    return F.arrow_udf(search, "bigint")("key")


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Encode integer columns as a single order-preserving binary key."""
    min_long = F.lit(-(2**63))
    unsigned = (
        F.coalesce(to_column(column).cast("bigint"), min_long).bitwiseXOR(min_long)
        for column in order_by
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(column), 16, "0") for column in unsigned)))
