"""Tests that jobs updating a few columns shuffle as few full rows as possible, since ledger rows are wide."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marginbook.operators import discounts, joins
from marginbook.plans.forecast.run import apply_cross_period, run_forecast
from marginbook.plans.ledger.changes import update_specialty_rows
from marginbook.plans.loading.work_columns import migrate_ledger_work_columns
from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources.inputs import read_ledger, read_table
from marginbook.sources.sizes import estimate_size_bytes
from marginbook.streaming.write_back import stream_specialty_write_back
from tests.exact_jobs import REFERENCE_SQL_BY_JOB
from tests.support import assert_matches_sql, add_row_ids, settings, count_shuffled_rows

BASE_SALE = {"period": "2025-01", "customer_id": "K", "item_code": "A"}
BASE_ROW = {**BASE_SALE, "product_class": SPECIALTY, "qty": 1}
BASE_POOL = {**BASE_SALE, "pool_id": 1, "kind": "cross", "amount": 100}


@pytest.fixture
def whole_rows_shuffled(monkeypatch):
    """Record, for each ledger write, how many shuffled rows include the pass-through column `voucher_no`."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer, *args, **options):
        if "voucher_no" in writer._df.columns:
            counts.append(count_shuffled_rows(writer._df, "voucher_no"))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [stream_specialty_write_back, update_specialty_rows],
    ids=lambda job: job.__name__,
)
def test_revisions_shuffle_only_affected_rows(
    spark, make_tables, whole_rows_shuffled, job
):
    revisions = [
        {"row_id": row_id, "cogs": cogs}
        for cogs, row_id in enumerate([1, 1, 63, 300, 299, 300])
    ]
    tables = make_tables(
        ledger_lines=add_row_ids("row_id", [BASE_ROW] * 300),
        ledger_revisions=add_row_ids("revision_id", revisions),
    )
    assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)
    # A row and its previous version may each be shuffled to find the latest, which is shuffled again to join its revision.
    assert 0 < sum(whole_rows_shuffled) <= 3 * len(revisions)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [apply_cross_period, migrate_ledger_work_columns, run_forecast],
    ids=lambda job: job.__name__,
)
def test_adding_columns_and_partitioning_by_period_share_one_shuffle(
    spark, make_tables, whole_rows_shuffled, job
):
    rows = [
        *[BASE_ROW] * 28,
        {**BASE_ROW, "product_class": GENERIC},
        {**BASE_ROW, "product_class": None},
    ]
    line = {"id": 1, "cperiod": "2025-01", "drugstype": GENERIC, "nnum": 1}
    tables = make_tables(
        ledger_lines=add_row_ids("row_id", rows),
        discount_pools=[BASE_POOL],
        source_lines=[line],
    )
    assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)
    assert sum(whole_rows_shuffled) == len(rows)


@pytest.mark.usefixtures("as_if_large")
def test_file_count_scales_with_period_size_despite_customer_skew(
    spark, make_tables, location, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_SLICE", 100)
    periods = [*["2025-01"] * 300, *["2025-02"] * 20, "2025/03", "", None]
    rows = add_row_ids("row_id", [{**BASE_ROW, "period": period} for period in periods])
    tables = make_tables(ledger_lines=rows, discount_pools=[BASE_POOL])
    assert_matches_sql(
        apply_cross_period(spark, tables, location),
        REFERENCE_SQL_BY_JOB[apply_cross_period],
        tables,
    )
    january, february, other = (
        [pq.read_metadata(path).num_rows for path in partition_dir.glob("*.parquet")]
        for partition_dir in sorted(Path(location).glob("data/*/period_folder=*"))
    )
    assert (len(january), february, other) == (3, [20], [3])
    assert max(january) < 125


def test_allocation_reports_broadcast_when_required_terms_fit_threshold(
    spark, make_tables, as_if_large
):
    tables = make_tables(
        ledger_lines=add_row_ids("row_id", [BASE_ROW] * 3), discount_pools=[BASE_POOL]
    )
    ledger = read_ledger(spark, tables)
    allocation = discounts.allocate_item_pools(
        ledger, read_table(spark, tables, "discount_pools")
    )
    with settings(
        spark,
        {joins.BROADCAST_LIMIT_SETTING: str(estimate_size_bytes(allocation.terms) - 1)},
    ):
        assert (
            allocation.is_broadcast(),
            count_shuffled_rows(allocation.onto(ledger), "voucher_no"),
        ) == (True, 0)
    assert (
        allocation.is_broadcast(),
        count_shuffled_rows(allocation.onto(ledger), "voucher_no"),
    ) == (False, 3)
