"""Tests for the command-line interface."""

import pytest

from marginbook import cli
from marginbook.policy import SPECIALTY
from tests.support import collect_sorted_rows


def test_report_reads_ledger_saved_by_another_job(
    spark, make_tables, location, tmp_path
):
    tables = make_tables(
        ledger_lines=[
            {
                "row_id": 1,
                "product_class": SPECIALTY,
                "restored_revenue": 100,
                "cogs": 10,
            }
        ],
        ledger_revisions=[{"revision_id": 1, "row_id": 1, "cogs": 30}],
    )
    output_path = str(tmp_path / "profit")
    cli.main(["update_specialty_rows", tables, "--location", location])
    cli.main(["profit", tables, "--ledger", location, "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(1, 70)]


def test_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["income_statement", "anywhere", "--periods", "2025-01"])
    assert "takes no --periods" in capsys.readouterr().err


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "Close the open periods" in capsys.readouterr().out
