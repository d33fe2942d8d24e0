"""Command-line interface for running jobs: `python -m marginbook JOB TABLES [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marginbook import plans, streaming
from marginbook.session import build_session
from marginbook.sources.files import SharedPath
from marginbook.sources.inputs import Tables, read_table, table_path
from marginbook.sources.schemas import INPUT_SCHEMAS
from marginbook.sources.stored import open_table

_JOB_OPTIONS = ("location", "periods", "cutoff", "strict")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose first parameters are `spark` and `tables`, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its first rows or write the full result to `--output`."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(spark, _tables(spark, args.tables, args.ledger), **options)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(truncate=30)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="marginbook",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "tables", metavar="TABLES", help="the folder of the input tables"
    )
    parser.add_argument("--location", help="where a job that writes keeps its table")
    parser.add_argument(
        "--periods",
        nargs="+",
        metavar="YYYY-MM",
        help="the periods to run the forecast for",
    )
    parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="the time, in UTC, from which entries are late",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail a conversion rather than clear a bad value",
    )
    parser.add_argument(
        "--ledger",
        help="read the ledger from this versioned table instead of from TABLES",
    )
    parser.add_argument(
        "--output", help="save the result in this new folder instead of showing it"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="of the output",
    )
    return parser


def _tables(spark: SparkSession, input_dir: str, ledger_path: str | None) -> Tables:
    if not ledger_path:
        return input_dir
    existing_tables = [
        name
        for name in INPUT_SCHEMAS
        if SharedPath(spark, table_path(input_dir, name)).exists()
    ]
    inputs = {name: read_table(spark, input_dir, name) for name in existing_tables}
    return inputs | {"ledger_lines": open_table(spark, ledger_path).read()}
