"""Test source mixing: targets against iterative redistribution, exact quotas, and sampling distributions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marginbook.llm.hypergeometric import draw, draw_multivariate, split_quotas
from marginbook.llm.mixing import MixConfig, permute, plan_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    settings,
)


def redistribute_capped_weights(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(weights[source] for source in sizes.keys() - capped)
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 2], 6000
    sample = draw_multivariate(
        F.lit(counts).cast("array<bigint>"), F.lit(4), F.xxhash64("id")
    )
    frequencies = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample).collect()
    )
    for outcome, observed in frequencies.items():
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_draw_from_large_population_has_expected_mean_and_stddev(spark):
    sample = draw(
        *(F.lit(value).cast("bigint") for value in (10**12, 400, 5 * 10**11)),
        F.xxhash64("id"),
    )
    mean, stddev = (
        spark.range(1000)
        .select(sample.alias("drawn"))
        .agg(F.avg("drawn"), F.stddev("drawn"))
        .first()
    )
    assert (mean, stddev) == (pytest.approx(200, abs=1.3), pytest.approx(10, abs=1))


@pytest.mark.parametrize("shards", [1, 7, 130])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [700, 1, 0, 300]
    ranges = split_quotas(
        make_df(spark, "source_no int, quota bigint", list(enumerate(quotas))),
        shards,
        0,
    ).collect()
    assigned = sorted(
        (row.source_no, row.first_draw + offset)
        for row in ranges
        for offset in range(row.draws)
    )
    assert assigned == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    totals = [
        sum(row.draws for row in ranges if row.shard == shard)
        for shard in range(shards)
    ]
    assert max(totals) - min(totals) <= 1


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_blocks_are_permuted(spark, count):
    permuted = [
        row[0]
        for row in spark.range(count)
        .select(permute(F.col("id"), F.lit(count), F.lit(3)))
        .collect()
    ]
    assert sorted(permuted) == list(range(count))
    assert sum(new_index == index for index, new_index in enumerate(permuted)) < 9


def test_mix_meets_source_targets_and_is_independent_of_partitioning(spark):
    sources = (
        ["hot"] * 200 + ["B"] * 4 + ["a"] * 25 + ["é"] * 120 + ["z"] * 80 + [None] * 70
    )
    rows = [(n, text(n, 5 + n % 40), source) for n, source in enumerate(sources)] + [
        (-1, None, "empty")
    ]
    config = MixConfig((5, 2, 1), block_words=64, shard_words=2000)
    allocations_df = plan_mix(make_df(spark, DOCUMENT_SCHEMA, rows), config).accounts()
    assert "Python" not in get_final_plan(allocations_df)

    sizes = Counter()
    sampled_words = Counter()
    shard_sizes = Counter()
    for _, value, source in rows:
        sizes[source] += len(words(value))
    targets = redistribute_capped_weights(
        sizes, dict(zip(["B", "a", "empty", "hot", "z", "é", None], (5, 2, 1) * 3))
    )
    for row in allocations_df.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in [row.size * copies for copies in range(4)]
        sampled_words[row.source] += row.taken
        for shard in row.shards:
            shard_sizes[shard] += row.size
    assert targets["B"] == 3 * sizes["B"]
    assert all(abs(sampled_words[source] - targets[source]) <= 5 for source in sizes)
    assert len(shard_sizes) == 7 and max(shard_sizes.values()) < 1.3 * min(
        shard_sizes.values()
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            plan_mix(make_df(spark, DOCUMENT_SCHEMA, rows[::-1]), config).accounts()
        ) == collect_sorted_rows(allocations_df)


def test_mixes_edge_case_rows_with_named_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c d", "x"),
        (None, "e f", None),
        (2, "", "x"),
        (3, "g " * 6, "y"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "size", "places", "shard"
    )
    mixed = (
        plan_mix(docs, MixConfig({"x": 2, None: 1}, block_words=2, shard_words=6))
        .documents()
        .collect()
    )
    assert Counter(
        (row.doc_id, row.text, row.epoch, row.size) for row in mixed
    ) == Counter((*row[:2], epoch, "mine") for row in rows[1:4] for epoch in (0, 1))
    slots = defaultdict(list)
    for row in mixed:
        slots[row.shard].append(row.slot)
    assert slots == {0: [0, 1, 2], 1: [0, 1, 2]}


@pytest.mark.parametrize(
    ("texts", "copies"),
    [([], 0), ([None, ""], 0), ([text(0, 100_000)], 3)],
    ids=range(3),
)
def test_oversized_budget_is_capped_by_available_data(spark, texts, copies):
    assert (
        plan_mix(documents(spark, texts), MixConfig((1,), budget=9)).documents().count()
        == copies
    )
