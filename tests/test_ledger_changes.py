"""Tests for the stored output and idempotency of jobs that modify the ledger."""

import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from marginbook.operators.revisions import REVISED_COLUMNS
from marginbook.plans.forecast.run import apply_cross_period
from marginbook.plans.ledger import access, changes, history
from marginbook.plans.loading.work_columns import migrate_ledger_work_columns
from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources.inputs import read_ledger, read_table
from marginbook.sources.stored import open_table
from tests.support import (
    get_final_plan,
    make_df,
    add_row_ids,
    collect_sorted_rows,
    stored,
)

IDEMPOTENT_JOBS = [
    changes.insert_generic_rows,
    changes.update_specialty_rows,
    changes.remove_duplicate_postings,
    history.refresh_profit_summary,
    apply_cross_period,
    migrate_ledger_work_columns,
]


@pytest.fixture
def revised_tables(make_tables):
    rows = [(SPECIALTY, "K1"), (SPECIALTY, "K2"), (GENERIC, "K2")]
    revisions = [
        (1, datetime(2025, 3, 1), None),
        (1, datetime(2025, 2, 1), 30),
        (3, None, 1),
        (99, None, 1),
    ]
    return make_tables(
        ledger_lines=add_row_ids(
            "row_id",
            [
                {
                    "product_class": product_class,
                    "customer_id": customer_id,
                    "cogs": 10,
                    "selling_expense": 5,
                }
                for product_class, customer_id in rows
            ],
        ),
        ledger_revisions=add_row_ids(
            "revision_id",
            [
                {
                    "row_id": row_id,
                    "revised_at": revised_at,
                    "cogs": cogs,
                    "selling_expense": 8,
                }
                for row_id, revised_at, cogs in revisions
            ],
        ),
    )


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS, ids=lambda job: job.__name__)
def test_rerun_commits_no_new_version(spark, awkward_tables, location, job):
    job(spark, awkward_tables, location)
    job(spark, awkward_tables, location)
    assert open_table(spark, location).latest().number == 2


def test_insert_assigns_unused_ids_and_preserves_existing_rows(
    spark, awkward_tables, location
):
    changes.insert_generic_rows(spark, awkward_tables, location)
    ledger = stored(spark, location)
    assert ledger.count() == ledger.select("row_id").distinct().count()
    existing_df = ledger.filter("posted_line_id IS NULL").drop("posted_line_id")
    assert collect_sorted_rows(existing_df) == collect_sorted_rows(
        read_ledger(spark, awkward_tables)
    )
    assert collect_sorted_rows(
        ledger.filter("posted_line_id IS NOT NULL")
        .select("cogs", "voucher_no")
        .distinct()
    ) == [(None, None)]


def test_revision_overwrites_with_null_but_preserves_selling_expense(
    spark, revised_tables, location
):
    result = changes.update_specialty_rows(spark, revised_tables, location)
    assert collect_sorted_rows(result.select("row_id", "cogs", "selling_expense")) == [
        (1, None, 5),
        (2, 10, 5),
        (3, 10, 5),
    ]
    input_df = read_ledger(spark, revised_tables).drop(*REVISED_COLUMNS)
    assert collect_sorted_rows(
        stored(spark, location).select(input_df.columns)
    ) == collect_sorted_rows(input_df)
    rejected_df = stored(spark, location, "misdirected_revisions").select(
        "row_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (3, "not_specialty"),
        (99, "unknown_row"),
    ]


def test_union_of_removed_postings_and_deduplicated_ledger_equals_input(
    spark, awkward_tables, location
):
    changes.remove_duplicate_postings(spark, awkward_tables, location)
    assert changes.remove_duplicate_postings(spark, awkward_tables, location).isEmpty()
    input_df = read_ledger(spark, awkward_tables)
    removed_df = stored(spark, location, "removed_postings").select(input_df.columns)
    assert collect_sorted_rows(
        stored(spark, location).union(removed_df)
    ) == collect_sorted_rows(input_df)


def test_refresh_upserts_only_groups_affected_by_revisions(
    spark, revised_tables, location
):
    summary = history.refresh_profit_summary(spark, revised_tables, location)
    assert collect_sorted_rows(summary) == [
        (None, "K1", 1, 1, -15, -5),
        (None, "K2", 2, 0, -30, -30),
    ]
    upserted = spark.read.parquet(open_table(spark, location).latest().parts[-1].path)
    assert collect_sorted_rows(upserted.select("customer_id")) == [("K1",)]


@pytest.mark.usefixtures("at_both_sizes")
def test_refresh_reflects_write_backs_inserts_deletes_and_withdrawn_revisions(
    spark, make_tables, location
):
    sale = {"product_class": SPECIALTY, "restored_revenue": 100}
    rows = add_row_ids(
        "row_id", [{**sale, "customer_id": customer} for customer in "ABCDE"]
    )
    revisions = add_row_ids(
        "revision_id", [{"row_id": 1, "cogs": 60}, {"row_id": 4, "cogs": 1}]
    )
    history.refresh_profit_summary(
        spark,
        make_tables(ledger_lines=rows[:4], ledger_revisions=revisions[1:]),
        location,
    )
    previous_parts = open_table(spark, location).latest().parts

    tables = make_tables(
        ledger_lines=[rows[0], *rows[2:]], ledger_revisions=revisions[:1]
    )
    ledger_location = f"{location}-ledger"
    changes.update_specialty_rows(spark, tables, ledger_location)
    current_tables = {
        "ledger_lines": stored(spark, ledger_location),
        "ledger_revisions": read_table(spark, tables, "ledger_revisions"),
    }
    assert collect_sorted_rows(
        history.refresh_profit_summary(spark, current_tables, location).drop("period")
    ) == [
        ("A", 1, 1, 40, 40),
        *((customer, 1, 0, 100, 100) for customer in "CDE"),
    ]
    new_paths = [
        part.path
        for part in open_table(spark, location).latest().parts
        if part not in previous_parts
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*new_paths).select("customer_id")
    ) == [("A",), ("B",), ("D",), ("E",)]


def test_history_supports_point_in_time_queries(spark, revised_tables):
    versions = history.specialty_revision_history(spark, revised_tables)
    for as_of, cogs in [
        (datetime(2025, 1, 31), 10),
        (datetime(2025, 2, 1), 30),
        (datetime(2026, 1, 1), None),
    ]:
        assert collect_sorted_rows(
            history.get_snapshot_as_of(versions, as_of).select("row_id", "cogs")
        ) == [(1, cogs), (2, 10)]


def test_written_ledger_is_partitioned_by_period_and_sorted_within_files(
    spark, awkward_tables, location
):
    access.write_ledger(spark, awkward_tables, location)
    january = open_table(spark, location).read(["2025-01"])
    assert all("2025-01" in path for path in january.inputFiles())
    assert collect_sorted_rows(january) == collect_sorted_rows(
        read_ledger(spark, awkward_tables).filter("period = '2025-01'")
    )
    (path,) = (urlparse(uri).path for uri in january.inputFiles())
    keys = pq.read_table(path, columns=["product_class", "item_code"]).drop_null()
    assert keys == keys.sort_by([(name, "ascending") for name in keys.column_names])


def test_period_filter_prunes_ledger_partitions(spark, awkward_tables, location):
    ledger = access.write_ledger(spark, awkward_tables, location)
    for path in Path(location).glob("data/*/*/*.parquet"):
        if path.parent.name not in ("period_folder=2025-01", "period_folder=other"):
            path.write_bytes(b"deliberately unreadable")
    january = ledger.filter("period = '2025-01'")
    assert re.search(r"PartitionFilters: \[.*= 2025-01", get_final_plan(january))
    assert collect_sorted_rows(january) == collect_sorted_rows(
        read_ledger(spark, awkward_tables).filter("period = '2025-01'")
    )


def test_high_cardinality_id_columns_get_bloom_filters(spark, make_tables):
    rows = [
        {"row_id": number, "source_id": str(number), "invoice_id": f"F{number}"}
        for number in range(200)
    ]
    (path,) = (
        urlparse(uri).path
        for uri in access.write_ledger(
            spark, make_tables(ledger_lines=rows)
        ).inputFiles()
    )
    bloom_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{path}') WHERE bloom_filter_length > 0"
    )
    assert sorted(bloom_columns.fetchall()) == [("invoice_id",), ("source_id",)]


@pytest.mark.parametrize(("repeats", "is_pushed_down"), [(2, True), (500, False)])
def test_lookup_finds_rows_for_short_and_long_key_lists(
    spark, awkward_tables, repeats, is_pushed_down
):
    keys = make_df(
        spark, "item_code string", [("B",), ("",), (None,), ("unknown",)] * repeats
    )
    matched_df = access.lookup_lines(spark, awkward_tables, keys)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        read_ledger(spark, awkward_tables).filter("item_code = 'B'")
    )
    assert ("In(item_code" in get_final_plan(matched_df)) == is_pushed_down
