"""Tests that compare each job's output rows and schema with small hand-computed examples."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginbook.sources.schemas import INPUT_SCHEMAS
from tests.examples import audits, discounts, forecast, ledger, pricing, reports
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    add_row_ids,
    collect_sorted_rows,
    settings,
    write_tables,
)

JOB_MODULES = (audits, discounts, forecast, ledger, pricing, reports)
EXAMPLES = {
    job: example for module in JOB_MODULES for job, example in module.EXAMPLES.items()
}


def build_input_rows(table_name, header, *rows):
    return add_row_ids(
        INPUT_SCHEMAS[table_name].names[0],
        [dict(zip(header.split(), row, strict=True)) for row in rows],
    )


@pytest.fixture(
    scope="module", params=[{}, LARGE_DATA_SETTINGS], ids=["small", "large"]
)
def results(request, spark, tmp_path_factory):
    """Return a future of each job's dtypes and rows. Jobs run concurrently because small jobs leave cores idle."""

    def run_example(job, input_dir):
        tables = write_tables(
            input_dir,
            **{
                name: build_input_rows(name, *rows)
                for name, rows in EXAMPLES[job].tables.items()
            },
        )
        result_df = job(spark, tables)
        return result_df.dtypes, collect_sorted_rows(result_df)

    with settings(spark, request.param), ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_example, job, tmp_path_factory.mktemp("example"))
            for job in EXAMPLES
        }


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_rows(spark, results, job):
    type_aliases = {
        "amount": "decimal(24,8)",
        "total": "decimal(38,8)",
        "fine": "decimal(38,10)",
    }
    columns = (column.split() for column in EXAMPLES[job].columns.split(","))
    expected_df = make_df(
        spark,
        ", ".join(
            f"{name} {type_aliases.get(dtype, dtype)}" for name, dtype in columns
        ),
        EXAMPLES[job].rows,
    )
    assert results[job].result() == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
