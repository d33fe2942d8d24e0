"""Utilities for running this package's Python functions on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import marginbook
from marginbook.functions.columns import ColumnOrName
from marginbook.llm.arrays import SLICE_BYTES, list_spans, slice_texts
from marginbook.llm.columns import text_or_empty
from marginbook.sources.files import ScratchFolder, generate_unique_name
from marginbook.sources.workspace import get_shared_folder

ArrayFunction = Callable[[pa.Array], pa.Array]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(marginbook.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = (
            ScratchFolder(get_shared_folder(spark)).path
            / f"{generate_unique_name(package_dir.name)}.zip"
        ).absolute()
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe for Python UDFs by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_texts(
    spark: SparkSession,
    func: ArrayFunction,
    text: ColumnOrName,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of whole, non-null texts. It must return one value per text."""
    return _make_sliced_udf(
        spark, func, lambda texts: slice_texts(texts, slice_bytes), return_type
    )(sanitize_text(text))


def map_lists(
    spark: SparkSession, func: ArrayFunction, lists: ColumnOrName, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of whole lists. It must return one value per list."""
    return _make_sliced_udf(spark, func, list_spans, return_type)(lists)


def _make_sliced_udf(
    spark: SparkSession,
    func: ArrayFunction,
    split_batch: Callable[[pa.Array], Iterator[slice]],
    return_type: str,
) -> Callable[[ColumnOrName], Column]:
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in split_batch(batch):
                yield func(batch[span])
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()
