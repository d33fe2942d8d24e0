"""Tests for batch ingestion and table migration. The malformed values are synthetic."""

import pytest

from marginbook.operators import evolution, retyping
from marginbook.plans.loading.ingest import ingest_source_lines
from marginbook.plans.loading.migration import (
    migrate_staging_ledger,
    retype_key,
    retype_measures,
    retype_staging_strict,
)
from marginbook.policy import GENERIC
from marginbook.sources.inputs import read_table
from marginbook.sources.schemas import (
    FLAG,
    INTEGER,
    SOURCE_TO_LEDGER_NAMES,
    NUMBER,
    TEXT,
    build_schema,
)
from marginbook.sources.stored import open_table
from tests.support import make_df, collect_sorted_rows, stored

BASE_LEDGER_ROW = {
    "cperiod": "2025-01",
    "drugstype": GENERIC,
    "material_code": "A",
    "nnum": 1,
}
STAGED_ROWS = [
    {"cperiod": "2025-01", "srcid": " 7", "nnum": "1e1"},
    {"cperiod": "2025-02", "srcid": "8", "nnum": "2"},
    {"cperiod": "2025-02", "srcid": "9", "nnum": " 3 ", "pz_hj": "1,000"},
]


def test_add_missing_columns_is_idempotent_and_case_insensitive(spark):
    schema = build_schema((FLAG, "isVoid"), (TEXT, "note"))
    first_result = evolution.add_missing_columns(
        make_df(spark, "isvoid string", [("yes",)]), schema
    )
    second_result = evolution.add_missing_columns(first_result, schema)
    assert second_result.dtypes == [("isvoid", "string"), ("note", "string")]
    assert collect_sorted_rows(second_result) == [("yes", None)]


def test_alias_only_fills_nulls_in_canonical_column(spark):
    df = make_df(
        spark,
        "cperiod string, period string, NNUM int",
        [("alias", "proper", 1), ("alias", None, 2)],
    )
    merged = evolution.normalize_aliases(df, SOURCE_TO_LEDGER_NAMES)
    assert merged.columns == ["period", "qty"]
    assert collect_sorted_rows(merged) == [("alias", 2), ("proper", 1)]


def test_strict_cast_accepts_empty_strings_and_reports_invalid_values(spark):
    target_schema = build_schema((INTEGER, "key"), (NUMBER, "price qty"))
    typed = retyping.cast_columns(
        make_df(spark, "key string, price string, qty string", [("", None, " 2 ")]),
        target_schema,
    )
    assert collect_sorted_rows(retyping.cast_columns(typed, target_schema)) == [
        (None, None, 2)
    ]
    assert typed.schema.simpleString() == target_schema.simpleString()
    for row, error_pattern in [
        (("1", "1", "n/a"), "qty .*: n/a"),
        (("2147483648", "1", "1"), "key .*: 2147483648"),
    ]:
        with pytest.raises(Exception, match=error_pattern):
            retyping.cast_columns(
                make_df(spark, "key string, price string, qty string", [row]),
                target_schema,
            ).collect()


def test_migration_preserves_raw_strings_and_is_idempotent(
    spark, make_tables, location
):
    tables = make_tables(staging_lines=STAGED_ROWS)
    first_result = collect_sorted_rows(migrate_staging_ledger(spark, tables, location))
    assert (
        collect_sorted_rows(migrate_staging_ledger(spark, tables, location))
        == first_result
    )
    table = open_table(spark, location)
    input_df = read_table(spark, tables, "staging_lines")
    assert table.latest().number == 2
    assert collect_sorted_rows(table.read(version=1)) == collect_sorted_rows(input_df)
    assert collect_sorted_rows(
        stored(spark, location, "invalid_rows")
    ) == collect_sorted_rows(input_df.filter("srcid = '9'"))


def test_invalid_value_rejects_entire_period_and_is_reported(
    spark, make_tables, location
):
    retype_staging_strict(spark, make_tables(staging_lines=STAGED_ROWS), location)
    assert collect_sorted_rows(stored(spark, location).select("srcid", "nnum")) == [
        (7, 10)
    ]
    rejected_df = stored(spark, location, "loads").filter("outcome = 'refused'")
    assert collect_sorted_rows(rejected_df.select("cperiod", "offence.*")) == [
        ("2025-02", "pz_hj", "1,000")
    ]


def test_later_batches_add_only_new_lines_and_quarantine_keeps_raw_values(
    spark, make_tables, location
):
    first_batch = [
        {**BASE_LEDGER_ROW, "id": 1},
        {**BASE_LEDGER_ROW, "id": 2, "vdef__3": "2025-02-30"},
    ]
    for batch in (
        first_batch,
        [*first_batch, {**BASE_LEDGER_ROW, "id": 3}],
        first_batch,
    ):
        tables = make_tables(source_lines=batch, drug_catalog=[{"item_code": "A"}])
        result = ingest_source_lines(spark, tables, location)
    assert collect_sorted_rows(result.select("source_id", "reject_reason")) == [
        (1, None),
        (2, "date"),
        (3, None),
    ]
    assert collect_sorted_rows(
        stored(spark, location, "quarantine").select("source_id", "ship_date")
    ) == [(2, "2025-02-30")]


def test_batch_with_missing_column_is_rejected(spark, make_tables, tmp_path):
    lines = read_table(
        spark, make_tables(source_lines=[{**BASE_LEDGER_ROW, "id": 1}]), "source_lines"
    )
    lines.drop("nnum").write.parquet(str(tmp_path / "source_lines.parquet"))
    with pytest.raises(ValueError, match="nnum"):
        ingest_source_lines(spark, str(tmp_path))


@pytest.mark.usefixtures("at_both_sizes")
def test_line_is_permanently_released_from_quarantine_once_valid(
    spark, make_tables, location
):
    batch = [{**BASE_LEDGER_ROW, "id": 5}, {**BASE_LEDGER_ROW, "id": 6, "nnum": None}]
    for catalog, reasons in [
        ([], ["item", "item"]),
        ([{"item_code": "A"}], [None, "qty"]),
        ([], [None, "item"]),
    ]:
        loaded = ingest_source_lines(
            spark, make_tables(source_lines=batch, drug_catalog=catalog), location
        )
        assert collect_sorted_rows(loaded.select("source_id", "reject_reason")) == list(
            zip((5, 6), reasons)
        )


def test_strict_retype_is_all_or_nothing(spark, make_tables):
    valid_tables = make_tables(
        staging_lines=STAGED_ROWS[:2], ledger_lines=[{"row_id": 1, "source_id": " 7"}]
    )
    assert collect_sorted_rows(
        retype_measures(spark, valid_tables, strict=True).select("nnum")
    ) == [(2,), (10,)]
    assert collect_sorted_rows(retype_key(spark, valid_tables, strict=True)) == [(1, 7)]
    invalid_tables = make_tables(
        staging_lines=STAGED_ROWS, ledger_lines=[{"row_id": 1, "source_id": "7a"}]
    )
    for job in (retype_measures, retype_key):
        with pytest.raises(Exception, match="holds text that is no number"):
            job(spark, invalid_tables, strict=True)
