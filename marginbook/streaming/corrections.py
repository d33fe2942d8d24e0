"""Match credit notes and re-issues to the invoice lines they correct, regardless of arrival order.

Previously seen lines are stored in a table rather than in stream-stream join state. That state would grow
without bound and put all lines of a hot document in one partition. The table is sorted by entry time,
and each micro-batch scans it once, reading only the time ranges around its own lines.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.columns import any_of, all_not_null, alias_columns
from marginbook.functions.money import TOTAL_TYPE, add
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small, semi_join
from marginbook.operators.winners import deduplicate_lines
from marginbook.sources.inputs import Tables, read_table, with_ledger_names
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize
from marginbook.streaming.replay import replay
from marginbook.streaming.sinks import append_idempotently, foreach_batch_writer

CORRECTION_WINDOW = timedelta(days=90)

_DOCUMENT_KEYS = ("doc_no", "item_code")
# Entry times are 32-bit, so there are at most 1,658 buckets of this size.
_TIME_BUCKET_SECONDS = 30 * 24 * 60 * 60


def match_corrections(
    source_lines: DataFrame,
    pairs: VersionedTable,
    window: timedelta = CORRECTION_WINDOW,
) -> DataStreamWriter:
    """Append each matched pair to `pairs` exactly once, in the micro-batch where its second line arrives."""
    spark = pairs.folder.spark
    history = pairs.side_table("seen_lines")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(deduplicate_lines(batch), spark)
        prior_lines = (
            _find_related_lines(
                history.read().filter(_time_range_filter(batch, window)), batch
            )
            if history.exists()
            else None
        )
        new_lines = (
            batch if prior_lines is None else batch.join(prior_lines, "id", "left_anti")
        )
        candidates = new_lines.withColumn("is_new", F.lit(True))
        if prior_lines is not None:
            candidates = materialize(
                candidates.unionByName(prior_lines.withColumn("is_new", F.lit(False)))
            )
        # Write pairs first: if the job fails between the two writes, the retried batch still treats its lines as new.
        append_idempotently(pairs, correction_pairs(candidates, window), batch_id)
        append_idempotently(history, new_lines, batch_id, sort_by=["create_time", "id"])

    lines = (
        with_ledger_names(source_lines)
        .filter(all_not_null("doc_no", "item_code", "create_time"))
        .select(
            "id",
            "doc_no",
            "origin_doc_no",
            "item_code",
            "qty",
            F.col("create_time").cast("bigint"),
        )
    )
    return foreach_batch_writer(lines, pairs, process_batch)


def correction_pairs(
    lines: DataFrame, window: timedelta, lines_per_cell: int = 1000
) -> DataFrame:
    """Join each correction to the lines for the same item in its origin document, entered within `window`.

    At least one line in each pair must be `is_new`. Only the same or adjacent time buckets are joined. Skewed keys
    are salted on both sides, and each side is replicated so that every salt combination forms its own join key (cell).
    """
    window_seconds = int(window.total_seconds())
    bucket = F.floor(F.col("create_time") / max(window_seconds, 1))
    line = F.struct("id", "qty", "create_time", "is_new")
    originals = lines.select(
        *_DOCUMENT_KEYS, *alias_columns(span=bucket, original=line)
    )
    corrections = lines.filter(F.col("origin_doc_no") != F.col("doc_no")).select(
        "item_code",
        *alias_columns(
            doc_no="origin_doc_no",
            span=F.explode(F.sequence(bucket - 1, bucket + 1)),
            correction=line,
        ),
    )
    join_keys = [*_DOCUMENT_KEYS, "span"]
    sides = ("original", "correction")
    skewed_keys = broadcast_if_small(
        originals.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            *(
                F.ceil(F.count(side) / lines_per_cell).alias(f"{side}_pieces")
                for side in sides
            )
        )
        .filter(F.greatest("original_pieces", "correction_pieces") > 1)
    )
    salted_keys = [*join_keys, "original_piece", "correction_piece"]
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_salts, other_num_salts = (
            F.greatest(f"{side}_pieces", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            join_skewed_lookup(df, skewed_keys, join_keys, identity=f"{this_side}.id")
            .withColumn(
                f"{this_side}_piece", F.pmod(F.xxhash64(f"{this_side}.id"), num_salts)
            )
            .withColumn(
                f"{other_side}_piece",
                F.explode(F.sequence(F.lit(0), other_num_salts - 1)),
            )
            .select(*salted_keys, this_side)
            # An explicit count stops AQE from coalescing partitions with few input rows but large join output.
            .repartition(num_partitions, *salted_keys)
        )

    seconds_apart = F.col("correction.create_time") - F.col("original.create_time")
    return (
        salt_and_replicate(corrections, "correction", "original")
        .join(salt_and_replicate(originals, "original", "correction"), salted_keys)
        .filter(
            (F.abs(seconds_apart) <= window_seconds)
            & (F.col("correction.is_new") | F.col("original.is_new"))
        )
        .select(
            *alias_columns(
                correction_id="correction.id",
                original_id="original.id",
                seconds_apart=seconds_apart,
                net_qty=add("correction.qty", "original.qty").cast(TOTAL_TYPE),
            )
        )
    )


def _time_range_filter(batch: DataFrame, window: timedelta) -> Column:
    """Build a predicate for entry times that may be within `window` of any line in the batch."""
    window_seconds = int(window.total_seconds())
    ranges = []
    for (bucket,) in sorted(
        batch.select(F.floor(F.col("create_time") / _TIME_BUCKET_SECONDS))
        .distinct()
        .collect()
    ):
        start = bucket * _TIME_BUCKET_SECONDS - window_seconds
        end = (bucket + 1) * _TIME_BUCKET_SECONDS + window_seconds
        ranges.append(
            (ranges.pop()[0] if ranges and start <= ranges[-1][1] else start, end)
        )
    return any_of(
        [F.lit(False), *(F.col("create_time").between(*bounds) for bounds in ranges)]
    )


def _find_related_lines(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return prior lines that share an item and a document (`doc_no` or `origin_doc_no`) with a line in the batch."""
    document = F.explode(F.array_compact(F.array("doc_no", "origin_doc_no"))).alias(
        "document"
    )
    related_lines = semi_join(
        history.select("*", document), batch.select(document, "item_code"), "id"
    )
    return materialize(deduplicate_lines(related_lines.drop("document")))


def stream_correction_matching(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Stream the source lines, match corrections to their originals, and return the stored pairs."""
    pairs = open_table(spark, location, "correction-pairs")
    replay(
        read_table(spark, tables, "source_lines"),
        pairs,
        lambda stream: match_corrections(stream, pairs),
    )
    return pairs.read()
