"""Tests for job sequences on a shared ledger and for reruns with new data."""

from datetime import datetime
from decimal import Decimal

import pytest

from marginbook.operators.report import REPORT_LABELS
from marginbook.plans.forecast import sql
from marginbook.plans.forecast.restatement import restate_late_entries
from marginbook.plans.forecast.run import apply_cross_period, run_forecast
from marginbook.plans.ledger.changes import insert_generic_rows, update_specialty_rows
from marginbook.plans.loading.work_columns import migrate_ledger_work_columns
from marginbook.plans.reports.lines import publish_report
from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources.inputs import read_ledger, table_path
from marginbook.sources.stored import open_table
from tests.support import assert_matches_sql, add_row_ids, collect_sorted_rows, stored

BASE_SALE = {"period": "2025-01", "customer_id": "K", "item_code": "A"}
BASE_LEDGER_ROW = {
    "cperiod": "2025-01",
    "cinvoicecustid": "K",
    "material_code": "A",
    "drugstype": GENERIC,
    "nnum": 1,
}
EPOCH_SECONDS_2026 = 1_770_000_000


@pytest.mark.usefixtures("at_both_sizes")
def test_published_view_shows_current_totals(spark, make_tables, tmp_path):
    def append_ledger_rows(*rows):
        input_rows = [
            {"row_id": amount, "period": period, "agri_deduction": amount}
            for period, amount in rows
        ]
        ledger = read_ledger(spark, make_tables(ledger_lines=input_rows))
        ledger.write.mode("append").parquet(table_path(tmp_path, "ledger_lines"))

    append_ledger_rows(("2025-01", 1))
    publish_report(spark, str(tmp_path), "growing_report")
    append_ledger_rows(("2025-01", 10), ("2025-02", 5))
    spark.sql("REFRESH TABLE growing_report")
    totals = spark.table("growing_report").select(REPORT_LABELS["agri_deduction_total"])
    assert collect_sorted_rows(totals) == [(5,), (11,), (11,)]


@pytest.mark.usefixtures("at_both_sizes")
def test_row_ids_stay_unique_and_revision_ids_stay_accurate_across_jobs(
    spark, make_tables, location
):
    inputs = {
        "ledger_lines": [
            {**BASE_SALE, "row_id": 1, "product_class": SPECIALTY, "qty": 1, "cogs": 10}
        ],
        "ledger_revisions": [
            {"revision_id": 7, "row_id": 1, "cogs": 60, "discount_total": 2}
        ],
        "item_costs": [
            {"cost_id": 1, "period": "2025-01", "item_code": "A", "unit_cost": 3}
        ],
        "discount_pools": [{**BASE_SALE, "pool_id": 1, "kind": "cross", "amount": 12}],
    }
    mistyped = make_tables(
        **inputs,
        source_lines=[
            {**BASE_LEDGER_ROW, "id": 5, "cperiod": "2025/01"},
            {**BASE_LEDGER_ROW, "id": 6},
        ],
    )
    corrected = make_tables(
        **inputs,
        source_lines=[{**BASE_LEDGER_ROW, "id": 5}, {**BASE_LEDGER_ROW, "id": 6}],
    )
    revised, calculated = (7, 60, 2), (None, 3, 4)
    steps = [
        (insert_generic_rows, mistyped, (None, 10, None)),
        (update_specialty_rows, mistyped, revised),
        (run_forecast, corrected, calculated),
        (update_specialty_rows, corrected, revised),
        (apply_cross_period, corrected, (None, 60, 4)),
        (run_forecast, corrected, calculated),
    ]
    ids_per_step = []
    for job, tables, expected in steps:
        result = job(spark, tables, location)
        rows = [row.asDict() for row in stored(spark, location).collect()]
        ids_per_step.append({row["row_id"] for row in rows})
        assert len(ids_per_step[-1]) == len(rows)
        (specialty_row,) = (row for row in rows if row["row_id"] == 1)
        assert (
            specialty_row.get("revision_id"),
            specialty_row["cogs"],
            specialty_row["discount_total"],
        ) == expected
    assert (
        ids_per_step[0] < ids_per_step[2] == ids_per_step[-1]
        and len(ids_per_step[-1]) == 4
    )
    assert collect_sorted_rows(result.select("is_new", "line_id")) == [
        (False, 1),
        (False, 2**62 + 5),
        (True, 5),
        (True, 6),
    ]
    assert collect_sorted_rows(stored(spark, location, "stale_postings")) == [
        (2**62 + 5, 5, "2025/01", None)
    ]


def test_run_with_duplicate_row_id_is_not_committed(spark, make_tables, location):
    duplicate_rows = [{**BASE_SALE, "row_id": 1, "product_class": SPECIALTY}] * 2
    with pytest.raises(ValueError, match="row id 1 "):
        run_forecast(
            spark,
            make_tables(
                ledger_lines=duplicate_rows, source_lines=[{**BASE_LEDGER_ROW, "id": 5}]
            ),
            location,
        )
    assert open_table(spark, location).latest().number == 1


@pytest.mark.usefixtures("at_both_sizes")
def test_new_pool_rewrites_only_its_period(spark, make_tables, location):
    sales = add_row_ids(
        "row_id",
        [
            {**BASE_SALE, "period": period, "qty": 1}
            for period in ("2025-01", "2025-02", "2025/02")
        ],
    )
    apply_cross_period(spark, make_tables(ledger_lines=sales), location)
    pool = {
        **BASE_SALE,
        "pool_id": 1,
        "period": "2025-02",
        "kind": "cross",
        "amount": 9,
    }
    result = apply_cross_period(
        spark, make_tables(ledger_lines=sales, discount_pools=[pool]), location
    )
    assert collect_sorted_rows(result.select("row_id", "discount_total")) == [
        (1, 0),
        (2, 9),
        (3, 0),
    ]
    assert open_table(spark, location).periods_changed_since(2) == ["2025-02"]


def test_allocation_can_be_recomputed_from_migrated_work_columns(
    spark, make_tables, location
):
    sales = [
        {**BASE_SALE, "qty": 3, "source_id": " 05"},
        {**BASE_SALE, "qty": 1},
        {**BASE_SALE, "item_code": "B", "qty": -4},
    ]
    pools = [
        {**BASE_SALE, "kind": "cross", "amount": "-1200.5"},
        {**BASE_SALE, "kind": "catchup", "item_code": None},
    ]
    tables = make_tables(
        ledger_lines=add_row_ids("row_id", sales),
        discount_pools=add_row_ids("pool_id", pools),
        source_lines=[{"id": 5, "vbillcode": "D5"}] * 2,
        drug_catalog=[{"item_code": "B", "product": "balm"}],
    )
    migrated = migrate_ledger_work_columns(spark, tables, location)
    actual_df = migrated.select(
        "row_id", "doc_no", "product", "cross_pool_amount", "catchup_shared_pool_qty"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, "D5", None, "-1200.50000000", "0.00000000"),
        (2, None, None, "-1200.50000000", "0.00000000"),
        (3, None, "balm", None, "0.00000000"),
    ]
    input_df = read_ledger(spark, tables)
    assert collect_sorted_rows(
        stored(spark, location).select(input_df.columns)
    ) == collect_sorted_rows(input_df)
    apply_cross_period(spark, tables, location)
    row = stored(spark, location).filter("row_id = 1").first()
    assert (
        row.cross_item
        == Decimal(row.cross_pool_amount) / Decimal(row.cross_pool_qty) * row.qty
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_late_entries_restate_their_periods_and_periods_sharing_an_invoice(
    spark, make_tables, location
):
    lines = [
        {**BASE_LEDGER_ROW, "id": 1, "csaleinvoiceid": "F", "norigsubmny1": 8},
        {**BASE_LEDGER_ROW, "id": 2, "cperiod": "2025-02"},
        {
            **BASE_LEDGER_ROW,
            "id": 3,
            "cperiod": "2025-03",
            "csaleinvoiceid": "F",
            "norigmny1": 50,
            "createtime": EPOCH_SECONDS_2026,
        },
    ]
    provisional = {
        **BASE_SALE,
        "row_id": 9,
        "period": "2025-03",
        "product_class": GENERIC,
        "restored_revenue": 7,
    }
    inputs = {"source_lines": lines, "ledger_lines": [provisional]}
    columns = ("line_id", "change", "discount_total_change", "profit_change")
    expected = [(1, "restated", -4, 0), (3, "added", 4, 50), (9, "removed", 0, -7)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                restate_late_entries(spark, make_tables(**inputs), location).select(
                    *columns
                )
            )
            == expected
        )
        assert open_table(spark, location).latest().number == 4
    assert open_table(spark, location).periods_changed_since(3) == [
        "2025-01",
        "2025-03",
    ]

    pool = {
        **BASE_SALE,
        "pool_id": 1,
        "kind": "cross",
        "amount": 10,
        "booked_at": datetime(2025, 3, 1),
    }
    tables = make_tables(**inputs, discount_pools=[pool])
    changes = restate_late_entries(spark, tables, location)
    assert collect_sorted_rows(changes.select(*columns)) == [
        (1, "restated", 6, 0),
        *expected[1:],
    ]
    assert_matches_sql(changes, sql.LATE_ENTRY_CHANGES, tables)
    assert open_table(spark, location).periods_changed_since(4) == ["2025-01"]
