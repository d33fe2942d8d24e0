"""Tests that compare running measures over groups split across partitions with a plain Python reference."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest

from marginbook.operators import ordered
from tests.support import make_df, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "over all rows"])
def test_running_measures_are_correct_across_partitions(spark, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "z", *["hot"] * 5]), pos, rng.randint(-9, 9))
        for pos in rng.sample(range(999), 300)
    ]
    expected = set()
    for key, pos, value in rows:
        group = [
            (other_pos, other_value)
            for other_key, other_pos, other_value in rows
            if not keys or other_key == key
        ]
        preceding = {
            other_pos: other_value
            for other_pos, other_value in group
            if other_pos < pos
        }
        next_pos = min(
            (other_pos for other_pos, _ in group if other_pos > pos), default=None
        )
        sums = (sum(preceding.values()), sum(other_value for _, other_value in group))
        expected.add(
            (
                key,
                pos,
                value,
                len(preceding) + 1,
                *sums,
                max(preceding, default=None),
                next_pos,
            )
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        result = ordered.with_running_measures(
            make_df(spark, "key string, at int, value int", rows),
            keys,
            ["at"],
            place=ordered.rank(),
            so_far=ordered.sum_before("value", "bigint"),
            overall=ordered.group_sum("value", "bigint"),
            before=ordered.lag_value("at"),
            after=ordered.lead_value("at"),
        )
        assert set(map(tuple, result.collect())) == expected


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [Decimal(rng.randint(1, 60)).scaleb(-8) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 401)
    }
    counts = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians = ordered.exact_median(
        make_df(spark, "key int, value decimal(24,8), row_count long", counts),
        ["key"],
        "value",
        "median",
        min_rows=2,
    )
    assert dict(medians.collect()) == {
        size: statistics.median(values) for size, values in groups.items() if size > 1
    }
