"""Tests for lookup joins, including their handling of large tables and hot keys."""

from pyspark.sql import functions as F

from marginbook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
    build_id_bitmap_filter,
)
from tests.support import get_final_plan, make_df, collect_sorted_rows, settings

NUM_ROWS = 60_000


def make_skewed_data(spark, hot_key):
    """Return a DataFrame in which half the rows have `hot_key`, and its row counts per key."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(NUM_ROWS, numPartitions=8).select(
        F.col("id").alias("row_id"), key.alias("key")
    )
    return df, df.groupBy("key").count()


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, "key string, value int", [("a", 0), (None, 0), ("", 0)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], null_keys_match=True)
    ) == [(None, 2), ("", None), ("a", 1)]


def test_broadcast_depends_only_on_actual_lookup_size(spark, as_if_large):
    df, counts = make_skewed_data(spark, 0)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        small_df = broadcast_if_small(counts.filter("count > 1"))
        large_df = broadcast_if_small(counts)
    assert "BroadcastHashJoin" in get_final_plan(join_lookup(df, small_df, ["key"]))
    assert "Broadcast" not in get_final_plan(join_lookup(df, large_df, ["key"]))


def test_salting_balances_hot_or_null_key_without_changing_results(spark, as_if_large):
    for hot_key, matches in ((0, NUM_ROWS // 2), (None, 0)):
        df, counts = make_skewed_data(spark, hot_key)
        with settings(
            spark, {HOT_KEY_SETTING: "1000", "spark.sql.shuffle.partitions": "10"}
        ):
            joined = join_skewed_lookup(df, counts, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
            partition_stats = (
                joined.groupBy("task").agg(F.count("*"), F.sum("count")).collect()
            )
        assert max(size for _, size, _ in partition_stats) < NUM_ROWS / 5
        assert sum(size for _, size, _ in partition_stats) == NUM_ROWS
        assert sum(count_sum for *_, count_sum in partition_stats) == NUM_ROWS // 2 * (
            matches + 1
        )


def test_hundreds_of_hot_keys_are_all_salted_given_enough_partitions(
    spark, as_if_large
):
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS row_id", "id % 240 AS key"
    )
    lookup_df = spark.range(240, numPartitions=1).selectExpr(
        "id AS key", "-id AS value"
    )
    with settings(spark, {HOT_KEY_SETTING: "50", "spark.sql.shuffle.partitions": "64"}):
        joined = join_skewed_lookup(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        key_stats = collect_sorted_rows(
            joined.groupBy("key", "value").agg(
                F.count("*"), F.min("task") < F.max("task")
            )
        )
    assert key_stats == [(key, -key, NUM_ROWS // 240, True) for key in range(240)]


def test_aqe_splits_skewed_join_of_dataframe_with_its_own_aggregate(spark, as_if_large):
    df, counts = make_skewed_data(spark, 0)
    small_thresholds = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_thresholds):
        assert "skew=true" in get_final_plan(join_lookup(df, counts, ["key"]))


def test_bitmap_filter_keeps_matching_ids_of_any_magnitude_and_preserves_duplicates(
    spark,
):
    target_ids = [0, 31, 32, 63, 64, -1, 2**62 + 5, 2**63 - 1, -(2**63)]
    bitmap_filter = build_id_bitmap_filter(
        make_df(spark, "row_id long", [(row_id,) for row_id in [*target_ids, 63, None]])
    )
    df = make_df(
        spark,
        "row_id long",
        [(row_id,) for row_id in [*target_ids, 64, None, 1, 62, 65, -2]],
    )
    assert collect_sorted_rows(bitmap_filter(df)) == [
        (row_id,) for row_id in sorted([*target_ids, 64])
    ]
