"""SQL equivalents of the ingestion and migration jobs."""

from pyspark.sql.types import StructType

from marginbook.plans.sql_terms import (
    GENERIC,
    SPECIALTY,
    try_cast_amount,
    try_cast_id,
    sum_or_zero,
    is_valid_period,
)
from marginbook.sources import schemas

_MEASURE_CASTS = {
    name: try_cast_amount(name) for name in schemas.STAGING_MEASURES.names
}
_NUMERIC_CASTS = {"srcid": try_cast_id("srcid"), **_MEASURE_CASTS}


def _select_list_sql(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _null_columns_sql(schema: StructType) -> str:
    return _select_list_sql(
        {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in schema
        }
    )


def _invalid_cell_count_sql(casts: dict[str, str]) -> str:
    return " + ".join(
        f"if({name} <> '' AND {cast_expr} IS NULL, 1, 0)"
        for name, cast_expr in casts.items()
    )


def _parse_date_sql(column: str) -> str:
    is_date = (
        f"regexp_full_match({column}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( .*)?')"
    )
    return f"CASE WHEN {is_date} THEN TRY_CAST({column}[1:10] AS DATE) END"


def _value_counts_sql(table: str, column: str, cast_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_values,
        count(*) FILTER ({column} = '') AS empty_values, count({cast_expr}) AS valid_values,
        count(*) FILTER ({column} <> '' AND {cast_expr} IS NULL) AS invalid_values, invalid_values = 0 AS convertible
    FROM {table}"""


RENAMED_SOURCE_LINES = f"""
SELECT {_select_list_sql({schemas.SOURCE_TO_LEDGER_NAMES.get(name, name): name for name in schemas.SOURCE_LINES.names})}
FROM source_lines"""

INGESTED_LINES = f"""
SELECT DISTINCT id AS source_id,
    * EXCLUDE (id) REPLACE ({_parse_date_sql("tax_invoice_date")} AS tax_invoice_date, {_parse_date_sql("ship_date")} AS ship_date),
    CASE WHEN NOT {is_valid_period("period")} THEN 'period'
        WHEN (product_class IN ({GENERIC}, {SPECIALTY})) IS NOT TRUE THEN 'class'
        WHEN (item_code IN (SELECT item_code FROM drug_catalog)) IS NOT TRUE THEN 'item'
        WHEN qty IS NULL THEN 'qty'
        WHEN tax_invoice_date <> '' AND {_parse_date_sql("tax_invoice_date")} IS NULL THEN 'date'
        WHEN ship_date <> '' AND {_parse_date_sql("ship_date")} IS NULL THEN 'date'
    END AS reject_reason
FROM ({RENAMED_SOURCE_LINES})"""

EXTENDED_LEDGER = (
    f"SELECT *, {_null_columns_sql(schemas.LEDGER_WORK_COLUMNS)} FROM ledger_lines"
)

NUMERIC_TEXT_COUNTS = " UNION ALL ".join(
    [
        _value_counts_sql("staging_lines", name, cast_expr)
        for name, cast_expr in _NUMERIC_CASTS.items()
    ]
    + [_value_counts_sql("ledger_lines", "source_id", try_cast_id("source_id"))]
)

_CLEANED_EXPRS = {
    name: f"if({name} = '' OR {cast_expr} IS NOT NULL, {name}, NULL)"
    for name, cast_expr in _NUMERIC_CASTS.items()
}

CLEANED_STAGING_TEXT = f"""
SELECT * REPLACE ({_select_list_sql(_CLEANED_EXPRS)}), {_invalid_cell_count_sql(_NUMERIC_CASTS)} AS invalid_cells FROM staging_lines"""

TYPED_STAGING_MEASURES = f"""
SELECT * REPLACE ({_select_list_sql(_MEASURE_CASTS)}), {_invalid_cell_count_sql(_MEASURE_CASTS)} AS invalid_cells FROM staging_lines"""

TYPED_SOURCE_IDS = f"""
SELECT row_id, {try_cast_id("source_id")} AS source_id,
    {_invalid_cell_count_sql({"source_id": try_cast_id("source_id")})} AS invalid_cells
FROM ledger_lines"""

MIGRATED_STAGING = f"""
SELECT * REPLACE ({_select_list_sql(_NUMERIC_CASTS)}), {_null_columns_sql(schemas.STAGING_ADDITIONS)},
    {_invalid_cell_count_sql(_NUMERIC_CASTS)} AS invalid_cells
FROM staging_lines"""

STRICT_LOAD_OUTCOMES = f"""
SELECT cperiod, count(*) AS staged_rows, count(*) FILTER (invalid_cells > 0) AS invalid_rows,
    if(invalid_rows = 0, 'converted', 'refused') AS outcome,
    if(invalid_rows = 0, staged_rows, 0) AS written_rows,
    if(invalid_rows = 0, {sum_or_zero("nnum")}, 0) AS qty,
    if(invalid_rows = 0, {sum_or_zero("norigmny1")}, 0) AS net_amount
FROM ({MIGRATED_STAGING}) GROUP BY cperiod"""
