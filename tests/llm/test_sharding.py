"""Tests for histogram sort sharding: boundary accuracy, contiguous slots and a single shuffle."""

import random
import re
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from marginbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_final_plan, make_df, collect_sorted_rows

ROW_SCHEMA = "topic bigint, doc_id bigint, bytes bigint"


def collect_sorted_by_position(df):
    rows = sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


@pytest.mark.parametrize(("tolerance", "part_bytes"), [(0.02, 10**9), (0, 9000)])
def test_shard_boundaries_are_within_tolerance_with_hot_key(
    spark, tolerance, part_bytes
):
    rng = random.Random(0)
    topics = [
        5 if doc_id % 3 == 0 else int(rng.paretovariate(0.4)) % 2**63 - 9
        for doc_id in range(3000)
    ]
    input_rows = [
        (topic, doc_id, rng.randrange(100)) for doc_id, topic in enumerate(topics)
    ]
    result = assign_shards(
        make_df(spark, ROW_SCHEMA, input_rows),
        7,
        ["topic", "doc_id"],
        "bytes",
        tolerance,
        part_bytes,
    )
    rows = collect_sorted_by_position(result)
    assert [(row.topic, row.doc_id, row.size) for row in rows] == sorted(input_rows)
    cumulative_bytes = [0, *accumulate(row.size for row in rows)]
    for shard in range(1, 7):
        target_offset = cumulative_bytes[-1] * shard / 7
        max_error = max(
            tolerance * cumulative_bytes[-1] / 7,
            min(abs(total - target_offset) for total in cumulative_bytes),
        )
        assert (
            abs(sum(row.size for row in rows if row.shard < shard) - target_offset)
            <= max_error + 1e-6
        )
    assert len(re.findall(r"\bExchange ", get_final_plan(result))) == 1


def test_write_shards_handles_nulls_ties_oversized_row_and_conflicting_columns(
    spark, location
):
    input_rows = [
        (None, None, None),
        (1, 1, 5),
        (1, 1, 5),
        (2, 2, -3),
        (3, 3, 10**12),
        (4, 4, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, ROW_SCHEMA, input_rows), "key", "part", "shard", "SIZE"
    )
    stored_df = write_shards(
        assign_shards(docs, 4, ["topic", "doc_id"], "bytes"), location
    )
    rows = collect_sorted_by_position(stored_df)
    assert [(row.doc_id, row.size) for row in rows] == [
        (None, 0),
        (1, 5),
        (1, 5),
        (2, 0),
        (3, 10**12),
        (4, 1),
    ]
    assert rows[1].shard == rows[2].shard
    assert collect_sorted_rows(stored_df.select("key", "part", "row").distinct()) == [
        ("mine",) * 3
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_sharding_handles_empty_and_zero_byte_input(spark, location, count):
    sharded_df = assign_shards(
        make_df(spark, ROW_SCHEMA, [(0, n, 0) for n in range(count)]),
        3,
        [F.xxhash64("doc_id")],
        "bytes",
    )
    assert [
        row.shard
        for row in collect_sorted_by_position(write_shards(sharded_df, location))
    ] == [0] * count
