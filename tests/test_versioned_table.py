"""Tests for versioned table write operations and their atomicity on failure."""

import pytest
from pyspark.sql import functions as F

from marginbook.functions.periods import OTHER_PERIODS
from marginbook.sources.stored import open_table
from tests.support import make_df, collect_sorted_rows, stored

INITIAL_ROWS = [
    (1, "2025-01", "a"),
    (2, "2025-02", "b"),
    (3, "", "c"),
    (4, None, "d"),
    (None, "2025/03", "e"),
]


def rows(spark, *records):
    return make_df(spark, "id long, period string, value string", records)


@pytest.fixture(params=["written", "adopted"])
def table(request, spark, location, tmp_path):
    versioned_table = open_table(spark, location, key=["id"], by_period=True)
    initial_df = rows(spark, *INITIAL_ROWS)
    if request.param == "written":
        versioned_table.overwrite(initial_df)
    else:
        initial_df.write.parquet(str(tmp_path / "given"))
        versioned_table.adopt(str(tmp_path / "given"), initial_df.schema)
    return versioned_table


def values(df):
    return "".join(sorted(row.value for row in df.collect()))


def test_changes_apply_in_order_and_old_versions_stay_readable(spark, table, location):
    table.upsert(rows(spark, (1, "2025-01", "f"), (None, "2025/03", "g")))
    table.upsert(rows(spark, (1, "2025-01", "h")))
    table.delete(rows(spark, (2, None, None), (3, None, None)))
    table.append(rows(spark, (2, "2025-02", "i")))
    history = [values(table.read(version=version)) for version in range(1, 6)]
    assert history == ["abcde", "bcdfg", "bcdgh", "dgh", "dghi"]
    assert collect_sorted_rows(table.read(version=1)) == collect_sorted_rows(
        rows(spark, *INITIAL_ROWS)
    )
    assert values(stored(spark, location)) == "dghi"
    table.compact()
    assert values(table.read()) == "dghi"
    assert all("00000006" in path for path in table.read().inputFiles())


def test_replace_periods_overwrites_upserts_even_with_empty_replacement(spark, table):
    table.upsert(rows(spark, (1, "2025-01", "f"), (2, "2025-02", "g"), (3, "", "h")))
    table.replace_periods(
        table.draft(rows(spark, (1, "2025-01", "i"), (9, "2025-09", "j"))),
        ["2025-01", "2025-02"],
    )
    assert values(table.read()) == "dehi"
    assert values(table.read(["2025-01", "2025-02"])) == "i"


def test_failed_write_preserves_previous_version(spark, table, location):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df)
    assert table.latest().number == 1
    assert values(stored(spark, location)) == "abcde"


def test_empty_upsert_or_append_does_not_create_version(table):
    table.upsert(table.read().filter("id < 0"))
    table.append(table.read().filter("id < 0"))
    assert table.latest().number == 1


def test_schema_evolution_adds_nullable_columns_and_rejects_type_changes(spark, table):
    table.append(rows(spark, (7, "2025-01", "f")).withColumn("note", F.lit("new")))
    assert collect_sorted_rows(table.read().groupBy("note").count()) == [
        (None, 5),
        ("new", 1),
    ]
    with pytest.raises(TypeError, match="value"):
        table.append(rows(spark, (8, "2025-01", "g")).withColumn("value", F.lit(1)))


def test_rejects_stale_commit_after_concurrent_write(spark, table, location):
    draft = table.draft(table.read(["2025-01"]))
    open_table(spark, location, key=["id"]).upsert(rows(spark, (1, "2025-01", "f")))
    with pytest.raises(FileExistsError):
        table.replace_periods(draft, ["2025-01"])
    assert values(stored(spark, location)) == "bcdef"


def test_malformed_periods_are_read_and_replaced_as_one_partition(spark, table):
    assert values(table.read([OTHER_PERIODS])) == "cde"
    table.replace_periods(table.draft(rows(spark, (3, "", "f"))), [OTHER_PERIODS])
    assert values(table.read()) == "abf"
    assert table.periods_changed_since(1) == [OTHER_PERIODS]
    table.upsert(rows(spark, (1, "2025-01", "g")))
    assert table.periods_changed_since(2) is None


def test_merge_small_parts_reduces_part_count_and_preserves_rows(spark, table):
    for i, value in enumerate("fghi"):
        table.upsert(rows(spark, (1 + i % 2, "2025-01", value)))
        if value == "h":
            table.delete(rows(spark, (1, None, None)))
        table.merge_small_parts(at_count=2)
    assert values(table.read()) == "cdei"
    assert [(part.role, part.merges) for part in table.latest().parts][-2:] == [
        ("removals", 0),
        ("changes", 2),
    ]
