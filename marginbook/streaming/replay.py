"""Replay a stored table through a streaming job to backfill its output or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marginbook.operators.joins import semi_join
from marginbook.sources.files import SharedPath, generate_unique_name
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize

_MANIFEST_FILE = "files_per_delivery.json"
_ACK_FILE = "received.json"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read Parquet files from a directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(path)


def replay(
    df: DataFrame,
    table: VersionedTable,
    job: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = 3,
    stop_after: int = 2,
) -> None:
    """Replay unprocessed rows through the job that maintains `table`, one micro-batch per delivery.

    Rows are identified by their first column, the id, so a growing table can be replayed incrementally.
    An interrupted replay is completed first. The job stops after `stop_after` deliveries, then restarts
    from its checkpoint once the remaining deliveries have arrived.
    """
    spark = df.sparkSession
    input_dir = table.folder / "inbox"
    runs_dir = table.folder / "shipments"

    def process_run(run_id: str) -> None:
        file_counts = (runs_dir / run_id / _MANIFEST_FILE).read_json()
        delivery_ids = sorted(file_counts)
        for delivery_group in filter(
            None, (delivery_ids[:stop_after], delivery_ids[stop_after:])
        ):
            for delivery_id in delivery_group:
                if not (input_dir / f"{run_id}-{delivery_id}").exists():
                    (runs_dir / run_id / f"delivery={delivery_id}").move_to(
                        input_dir / f"{run_id}-{delivery_id}"
                    )
            stream = read_parquet_stream(
                spark, input_dir.uri, df.schema, max(file_counts.values())
            )
            job(stream).trigger(availableNow=True).start().awaitTermination()
        (runs_dir / run_id / _ACK_FILE).publish_json(delivery_ids)

    previous_run_ids = runs_dir.names() if runs_dir.exists() else []
    if previous_run_ids and not (runs_dir / previous_run_ids[-1] / _ACK_FILE).exists():
        process_run(previous_run_ids[-1])
    if input_dir.exists():
        processed_df = spark.read.schema(df.schema).parquet(
            input_dir.uri, recursiveFileLookup=True
        )
        new_ids = materialize(
            df.select(df.columns[0]).subtract(processed_df.select(df.columns[0]))
        )
        if new_ids.isEmpty():
            return
        df = semi_join(df, new_ids, identity=F.spark_partition_id())
    new_run_id = f"{len(previous_run_ids):08d}"
    _write_delivery_files(
        df, table.folder / generate_unique_name("packing"), num_deliveries
    ).move_to(runs_dir / new_run_id)
    process_run(new_run_id)


def _write_delivery_files(
    df: DataFrame, output_dir: SharedPath, num_deliveries: int
) -> SharedPath:
    """Write round-robin partitions, so that duplicates and related rows are spread across deliveries."""
    assigned_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_deliveries
    )
    assigned_df.write.partitionBy("delivery").parquet(output_dir.uri)
    first_partition = output_dir / "delivery=0"
    if not first_partition.exists():
        # Empty input: write an empty delivery so that the job can still create its table.
        df.write.parquet(first_partition.uri)
    file_counts = {
        name.removeprefix("delivery="): sum(
            file.endswith(".parquet") for file in (output_dir / name).names()
        )
        for name in output_dir.names()
        if name.startswith("delivery=")
    }
    (output_dir / _MANIFEST_FILE).publish_json(file_counts)
    return output_dir
