"""Idempotent sinks that write micro-batches to versioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import scratch_scope


def foreach_batch_writer(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch, then drops the batch's scratch tables.

    The checkpoint is stored in the table's directory, because batch ids are only valid for that checkpoint.
    """
    writer = stream.writeStream.foreachBatch(scratch_scope()(process_batch))
    return writer.option("checkpointLocation", (table.folder / "progress").uri)


def upsert_changes(aggregates: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Return a writer that keeps a table in sync with a streaming aggregation by upserting changed groups."""
    return foreach_batch_writer(
        aggregates, table, lambda batch_df, _: upsert_batch(table, batch_df)
    ).outputMode("update")


def upsert_batch(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a micro-batch and compact the table's small parts."""
    table.upsert(batch_df)
    table.merge_small_parts()


def append_idempotently(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch unless it is already committed. The rows and batch id are committed together.

    Small parts are compacted, and files are sorted by `sort_by` to enable data skipping on those columns.
    """
    if batch_id > table.latest().notes.get("batch_id", -1):
        table.append(
            batch_df.sortWithinPartitions(*sort_by) if sort_by else batch_df,
            batch_id=batch_id,
        )
        table.merge_small_parts(sort_by=sort_by)
