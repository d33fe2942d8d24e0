"""Tests for physical plan properties that only matter on large tables."""

import re

import pytest

from marginbook.operators.joins import BROADCAST_LIMIT_SETTING
from marginbook.operators.winners import deduplicate_lines
from marginbook.plans.forecast import stages
from marginbook.plans.reports import customers, lines, statements
from marginbook.sources.inputs import read_deliveries
from tests.support import get_final_plan, settings


def find_shuffle_exchanges(plan):
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "job", [stages.allocate_freight, stages.cost_of_sales, stages.selling_expense]
)
def test_monthly_pools_and_rates_are_broadcast_without_shuffling_fact_rows(
    spark, sample_tables, job
):
    main_branch = get_final_plan(job(spark, sample_tables)).split("FileScan")[0]
    assert "BroadcastHashJoin" in main_branch
    assert not find_shuffle_exchanges(main_branch)


def test_report_shuffles_ledger_only_for_sorting(spark, sample_tables):
    plan = get_final_plan(lines.profit_report(spark, sample_tables))
    assert find_shuffle_exchanges(plan.split("FileScan")[0]) == ["rangepartitioning"]
    assert "Window" not in plan


def test_large_report_pushes_period_filter_to_both_scans_and_shuffles_once(
    spark, sample_tables
):
    aqe_broadcast_only = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "2k",
    }
    with settings(spark, aqe_broadcast_only):
        plan = get_final_plan(
            lines.profit_report(spark, sample_tables).filter("period = '2025-03'")
        )
    assert [
        plan.count(text)
        for text in ("FileScan", "EqualTo(period,2025-03)", "[IsNull(period)]")
    ] == [3, 2, 1]
    assert "SortMergeJoin" not in plan
    assert find_shuffle_exchanges(plan.split("FileScan")[0])[-1] == "rangepartitioning"


def test_report_query_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    report = lines.profit_report(spark, sample_tables)
    plan = get_final_plan(
        report.filter("period = '2025-03'").selectExpr("sum(base_margin)")
    )
    assert "EqualTo(period,2025-03)" in plan
    assert "customer_name" not in plan
    assert "rangepartitioning" not in plan


def test_income_statement_with_subtotals_scans_ledger_once(spark, sample_tables):
    assert (
        get_final_plan(statements.income_statement(spark, sample_tables)).count(
            "FileScan"
        )
        == 1
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_tables):
    deduplicated = deduplicate_lines(read_deliveries(spark, sample_tables))
    for result in (deduplicated, customers.top_bottom_customers(spark, sample_tables)):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(result))
