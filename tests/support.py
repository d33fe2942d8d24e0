"""Helpers for building test tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from marginbook.sources.inputs import table_path
from marginbook.sources.schemas import INPUT_SCHEMAS
from marginbook.sources.stored import open_table

# Force large-table query plans: no broadcast joins, no partition coalescing and a low hot-key threshold.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    HOT_KEY_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. Missing values become null; decimals may be numbers or strings."""
    arrow_schema = to_arrow_schema(schema)
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    unknown_columns = {name for row in rows for name in row} - set(arrow_schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, arrow_schema)


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = spark.createDataFrame([], ddl).schema
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def add_row_ids(id_column, rows):
    """Return the rows with sequential IDs, starting at 1, in the given column."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def round_half_up(fraction, places=8):
    """Round an exact fraction to a Decimal, with ties rounded away from zero."""
    magnitude = math.floor(abs(fraction) * 10**places * 2 + 1) // 2
    return Decimal(f"{magnitude if fraction > 0 else -magnitude}e-{places}")


def write_tables(directory, **rows):
    """Write all input tables to the directory and return its path."""
    assert set(rows) <= set(INPUT_SCHEMAS)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), table_path(directory, name)
        )
    return str(directory)


def run_sql(sql, tables_dir):
    """Run a DuckDB query over a directory of input tables and return column names, normalized types and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(table_path(tables_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return (
            result.columns,
            [_normalize_type(str(dtype)) for dtype in result.types],
            result.fetchall(),
        )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted by value for deterministic comparison."""
    return _sort_rows(tuple(row) for row in df.collect())


def stored(spark, location, side_table=None):
    """Read the current version of the table at a location, or of one of its side tables."""
    table = open_table(spark, location)
    return (table.side_table(side_table) if side_table else table).read()


def assert_matches_sql(df, sql, tables_dir):
    """Assert that a DataFrame matches a DuckDB query: decimals exactly, and floats within a 1e-9 tolerance."""
    columns, dtypes, rows = run_sql(sql, tables_dir)
    assert [(name, _normalize_type(dtype)) for name, dtype in df.dtypes] == list(
        zip(columns, dtypes)
    )
    actual = collect_sorted_rows(df)
    expected = _sort_rows(rows)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"(job, SQL) differ in {mismatches} at {actual_row[:4]}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Run the query so that adaptive query execution finalizes the physical plan, and return the plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Run the query and count the records written by shuffles whose schema includes the column."""
    df.collect()
    count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange" and column in list(node.schema().fieldNames()):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return count


def run_concurrently(*actions):
    """Run the actions concurrently, since small jobs leave cores idle, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]


def _normalize_type(type_name):
    """Normalize a Spark or DuckDB type name, dropping width and precision as the engines widen sums differently."""
    name = type_name.lower().split("(")[0]
    return (
        "integer"
        if "int" in name
        else {"varchar": "string", "timestamp_ntz": "timestamp"}.get(name, name)
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
