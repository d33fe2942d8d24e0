"""Period close workflow: check scope, calculate, validate, commit each month and publish the report.

All open periods are calculated together, because an invoice can span two periods, and staged once as a draft.
Each period is then committed from the draft as a single ledger version, whose notes also mark the period as
finished. Data and progress are therefore committed atomically, and an interrupted close can resume without
recalculating.

Control totals are computed from the calculated DataFrame rather than the written files. The draft is reconciled
against them before any period becomes visible, and the ledger is reconciled before the report is published.
"""

import logging
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.functions.measures import profit
from marginbook.functions.money import finish_totals, or_zero, total
from marginbook.operators.forecast import ForecastInputs, forecast_periods
from marginbook.operators.months import collect_valid_periods
from marginbook.operators.report import PERIOD_CLASS_KEYS
from marginbook.plans.forecast.checks import run_scope
from marginbook.plans.forecast.run import write_forecast_draft, resolve_run_periods
from marginbook.plans.reports.lines import save_report
from marginbook.policy import FORECAST_CLASSES, GENERIC, DEFAULT_POLICY, Policy
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Tables
from marginbook.sources.stored import open_ledger
from marginbook.sources.versioned import Draft, VersionedTable
from marginbook.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class CloseMismatchError(RuntimeError):
    """Raised when the saved ledger rows do not match the calculated results."""


@dataclass(frozen=True)
class CloseProgress:
    """Checkpoint of a period close, stored in the ledger's version notes.

    Attributes:
        opening_version: Ledger version at the start of the close.
        periods: Periods being closed.
        draft: Serialized reference to the draft containing the calculated rows.
        finished: Periods already committed.
    """

    opening_version: int
    periods: list[str]
    draft: dict[str, Any]
    finished: list[str]

    def expected_version(self) -> int:
        """Return the expected ledger version, assuming this close is the only writer."""
        return self.opening_version + 1 + len(self.finished)


class PeriodClose:
    """Period close for the ledger at `location`. Resumes an interrupted close or starts a new one."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        location: str | None,
        policy: Policy = DEFAULT_POLICY,
    ):
        self._spark = spark
        self._tables = tables
        self._policy = policy
        self._ledger = open_ledger(spark, tables, location)
        self.progress = self._stopped_close() or self._begin()
        self._verify(self._ledger.read_draft(Draft.from_json(self.progress.draft)))

    def pending(self) -> list[str]:
        """Return the periods that have not been committed yet."""
        return [
            period
            for period in self.progress.periods
            if period not in self.progress.finished
        ]

    def save(self, period: str) -> None:
        """Commit one period's inserts and updates, and mark it as finished."""
        progress = replace(self.progress, finished=[*self.progress.finished, period])
        self._ledger.replace_periods(
            Draft.from_json(progress.draft), [period], close=asdict(progress)
        )
        self.progress = progress
        log.info("saved period %s", period)

    def finish(self) -> DataFrame:
        """Commit pending periods, validate the ledger, publish the report and return before/after totals."""
        for period in self.pending():
            self.save(period)
        self._verify(self._ledger.read(self.progress.periods))
        save_report(
            self._ledger, policy=self._policy, version=self._ledger.latest().number
        )
        self._ledger.annotate(close=None, last_close=asdict(self.progress))
        return self._effect()

    def _stopped_close(self) -> CloseProgress | None:
        version = self._ledger.latest()
        if not version.notes.get("close"):
            return None
        progress = CloseProgress(**version.notes["close"])
        if progress.expected_version() != version.number:
            log.warning(
                "the ledger has changed since the close was stopped; calculating it again"
            )
            return None
        return progress

    def _begin(self) -> CloseProgress:
        ledger = self._ledger
        inputs = ForecastInputs.read(self._spark, self._tables)
        periods = resolve_run_periods(inputs.deliveries)
        _check_scope(ledger, inputs)
        opening_version = ledger.latest().number
        ledger_df = ledger.read(version=opening_version)
        opening_df = ledger.read(periods, opening_version)
        forecast_df = forecast_periods(ledger_df, inputs, periods, self._policy)
        draft, *_ = run_concurrently(
            self._spark,
            lambda: write_forecast_draft(
                ledger, ledger_df, forecast_df, inputs, periods
            ),
            lambda: ledger.side_table("calculated_totals").overwrite(
                _compute_control_totals(forecast_df)
            ),
            lambda: ledger.side_table("opening_totals").overwrite(
                _compute_control_totals(opening_df)
            ),
        )
        progress = CloseProgress(opening_version, periods, asdict(draft), finished=[])
        ledger.annotate(close=asdict(progress))
        return progress

    def _verify(self, saved_df: DataFrame) -> None:
        """Abort the close unless the rows match the control totals and the scope check's expected row counts.

        Specialty revenue must also be unchanged since the start of the close.
        """
        join_keys = list(PERIOD_CLASS_KEYS)
        side_table = self._ledger.side_table
        metrics = F.struct("rows", "revenue", "profit", "checksum")
        is_generic = F.col("product_class") == GENERIC
        expected_row_count = F.when(is_generic, F.col("source_rows")).otherwise(
            F.col("ledger_rows")
        )
        mismatched_periods = collect_valid_periods(
            side_table("run_scope")
            .read()
            .filter("in_scope")
            .join(
                _compute_control_totals(saved_df).select(
                    *join_keys, metrics.alias("saved")
                ),
                join_keys,
                "full",
            )
            .join(
                side_table("calculated_totals")
                .read()
                .select(*join_keys, metrics.alias("calculated")),
                join_keys,
                "full",
            )
            .join(
                side_table("opening_totals")
                .read()
                .select(*join_keys, metrics.alias("opening")),
                join_keys,
                "full",
            )
            .filter(
                ~F.equal_null("saved", "calculated")
                | (or_zero("saved.rows") != or_zero(expected_row_count))
                | (~is_generic & ~F.equal_null("saved.revenue", "opening.revenue"))
            )
        )
        if mismatched_periods:
            self._ledger.annotate(close=None)
            raise CloseMismatchError(
                f"the saved rows of {mismatched_periods} differ from the calculated ones; close them again"
            )

    def _effect(self) -> DataFrame:
        periods = self.progress.periods
        summary_df = (
            self._spark.range(1, numPartitions=1)
            .withColumn("period", F.explode(F.lit(periods).cast("array<string>")))
            .withColumn("product_class", F.explode(F.lit(list(FORECAST_CLASSES))))
        )
        for snapshot, table_name in (
            ("before", "opening_totals"),
            ("after", "calculated_totals"),
        ):
            totals_df = self._ledger.side_table(table_name).read()
            summary_df = summary_df.join(
                totals_df.alias(snapshot), list(PERIOD_CLASS_KEYS), "left"
            )
        metrics = {
            f"{metric}_{snapshot}": or_zero(f"{snapshot}.{metric}")
            for metric in ("rows", "revenue", "profit")
            for snapshot in ("before", "after")
        }
        return finish_totals(
            summary_df.select(*PERIOD_CLASS_KEYS, *alias_columns(**metrics))
        )


def close_periods(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Close the open periods, or carry on with a close that was stopped.

    Returns, per period and class, the row count, revenue and profit before and after.
    """
    return PeriodClose(spark, tables, location, policy).finish()


def resume_period_close(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate failure recovery by interrupting a close after half its periods are committed, then resuming it.

    The two runs share no state other than the ledger. Returns the same result as `close_periods`.
    """
    location = resolve_output_folder(spark, location, "ledger").uri
    interrupted_close = PeriodClose(spark, tables, location, policy)
    pending_periods = interrupted_close.pending()
    for period in pending_periods[: len(pending_periods) // 2]:
        interrupted_close.save(period)
    return close_periods(spark, tables, location, policy)


def _check_scope(ledger: VersionedTable, inputs: ForecastInputs) -> None:
    scope_table = ledger.side_table("run_scope")
    scope_table.overwrite(
        run_scope(ledger.read(), inputs.deliveries, inputs.base_prices)
    )
    unpriced_count = (
        scope_table.read().filter("in_scope").agg(F.sum("unpriced_lines")).first()[0]
    )
    if unpriced_count:
        log.warning(
            "%d generic lines will be posted without a base price; see %s",
            unpriced_count,
            scope_table.folder.uri,
        )


def _compute_control_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("product_class").isin(*FORECAST_CLASSES))
        .withColumn("profit", profit())
        .groupBy(*PERIOD_CLASS_KEYS)
        .agg(
            *alias_columns(
                rows=F.count("*"),
                revenue=total("restored_revenue"),
                profit=total("profit"),
                checksum=F.bit_xor(F.xxhash64("row_id", "discount_total", "profit")),
            )
        )
    )
