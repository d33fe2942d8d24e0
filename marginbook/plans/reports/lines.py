"""The line-level profit report, plus a standalone query for each of its derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession

from marginbook.functions import measures
from marginbook.functions.columns import alias_columns
from marginbook.functions.money import TOTAL_TYPE, finish_totals
from marginbook.operators import ordered, report
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_ledger, open_table
from marginbook.sources.versioned import VersionedTable

REPORT_VIEW = "sales_profit_report"


def profit_report(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every ledger row with its margin, margin band and profit, ordered by invoice date and item."""
    return report.build_line_report(read_ledger(spark, tables), policy)


def publish_report(
    spark: SparkSession,
    tables: Tables,
    view: str = REPORT_VIEW,
    policy: Policy = DEFAULT_POLICY,
    location: str | None = None,
) -> DataFrame:
    """Create or replace the report's SQL view, using finance's column labels, and return it.

    If `location` is set, the view reads the versioned ledger there and its definition is saved for `open_report`.
    """
    if location:
        return save_report(open_ledger(spark, tables, location), view, policy)
    return _create_view(read_ledger(spark, tables), view, policy)


def save_report(
    ledger: VersionedTable,
    view: str = REPORT_VIEW,
    policy: Policy = DEFAULT_POLICY,
    version: int | None = None,
) -> DataFrame:
    """Save the report definition alongside the ledger and open the report. No rows are copied.

    The report is pinned to `version` if given; otherwise it reads the latest ledger version when opened.
    """
    ledger.side_table("report").annotate(
        view=view, policy=policy.to_json(), ledger_version=version
    )
    return open_report(ledger.folder.spark, ledger.folder.uri)


def open_report(spark: SparkSession, location: str) -> DataFrame:
    """Load the last published report for the ledger at `location` and register its SQL view. Works in any session."""
    ledger = open_table(spark, location)
    definition = ledger.side_table("report").latest().notes
    if not definition:
        raise FileNotFoundError(f"no report has been published at {location}")
    return _create_view(
        ledger.read(version=definition["ledger_version"]),
        definition["view"],
        Policy.from_json(definition["policy"]),
    )


def _create_view(ledger: DataFrame, view: str, policy: Policy) -> DataFrame:
    report.with_labels(
        report.build_line_report(ledger, policy)
    ).createOrReplaceTempView(view)
    return ledger.sparkSession.table(view)


def label_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the report's 81 stored columns, renamed to their display labels."""
    return report.with_labels(read_ledger(spark, tables))


def order_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the row IDs and sort keys in report order."""
    return report.sort_for_report(
        read_ledger(spark, tables).select("row_id", *report.REPORT_ORDER)
    )


def report_loss_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the loss-making lines, numbered in report order.

    `agri_deduction_total` is computed over the unfiltered ledger, so it includes profitable lines.
    """
    ledger = read_ledger(spark, tables)
    output_cols = (
        *report.REPORT_ORDER,
        *report.PERIOD_CLASS_KEYS,
        "customer_name",
        "profit",
    )
    losses = (
        ledger.withColumn("profit", measures.profit().cast(TOTAL_TYPE))
        .filter("profit < 0")
        .select("row_id", *output_cols)
    )
    numbered = ordered.with_running_measures(
        losses, [], [*report.REPORT_ORDER, "row_id"], list_no=ordered.rank()
    )
    return report.with_agri_deduction_total(
        numbered.select("row_id", "list_no", *output_cols), ledger
    )


def agri_deduction_total(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row with the total agricultural deduction for its period and product class."""
    ledger = read_ledger(spark, tables)
    return report.with_agri_deduction_total(
        ledger.select("row_id", *report.PERIOD_CLASS_KEYS), ledger
    )


def unit_freight(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row's freight per unit."""
    return _compute_row_measure(spark, tables, unit_freight=measures.unit_freight())


def base_margin(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row's margin at the base price."""
    return _compute_row_measure(spark, tables, base_margin=measures.base_margin())


def base_margin_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row's base margin as a share of its factored base revenue."""
    return _compute_row_measure(
        spark, tables, base_margin_rate=measures.base_margin_rate()
    )


def margin_band(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each row's margin band."""
    return _compute_row_measure(
        spark, tables, margin_band=measures.margin_band(policy=policy)
    )


def other_expenses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the sum of each row's four period fees."""
    return _compute_row_measure(spark, tables, other_expenses=measures.other_expenses())


def sales_profit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row's profit before period fees."""
    return _compute_row_measure(spark, tables, sales_profit=measures.sales_profit())


def profit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each row's profit."""
    return _compute_row_measure(spark, tables, profit=measures.profit())


def _compute_row_measure(
    spark: SparkSession, tables: Tables, **measure_exprs: Column
) -> DataFrame:
    return finish_totals(
        read_ledger(spark, tables).select("row_id", *alias_columns(**measure_exprs))
    )
