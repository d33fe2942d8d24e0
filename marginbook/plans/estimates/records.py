"""Persist model parameters and evaluation metrics as single-row tables, with a new version for each fit."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def save_parameters(model: VersionedTable, **parameters: Any) -> None:
    """Save parameters (numbers, strings or lists of them) as the model's next version."""
    single_row_df = model.folder.spark.range(1, numPartitions=1)
    model.overwrite(
        single_row_df.select(
            *(F.lit(value).alias(name) for name, value in parameters.items())
        )
    )


def load_parameters(model: VersionedTable) -> dict[str, Any]:
    """Load the most recently saved parameters."""
    return model.read().first().asDict()


def report_metrics(model: VersionedTable, metrics: DataFrame) -> None:
    """Save one row of evaluation metrics to the `quality` side table and log it."""
    metrics_table = model.side_table("quality")
    metrics_table.overwrite(metrics)
    log.info(
        "test results in %s: %s",
        metrics_table.folder.uri,
        load_parameters(metrics_table),
    )
