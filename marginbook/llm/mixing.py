"""Mix sources according to target weights, using only DataFrame functions.

1. Compute each source's target word count: its weighted share of the budget, capped at `max_epochs` times its size.
2. Order each source's documents randomly and cycle through them until the target is reached. Split that stream into
   blocks of whole documents; the block count is the source's exact quota.
3. Split the quotas across shards with a tree of hypergeometric draws (see `hypergeometric`).
4. Permute each source's blocks, assign a disjoint range to each shard, and shuffle the documents within each shard.

Planning uses only ids and sizes. Text is shuffled only to join it to the final plan and to repartition it by shard.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.llm.columns import let, pack_rows, unpacked, word_count
from marginbook.llm.hypergeometric import split_quotas
from marginbook.operators.joins import join_lookup
from marginbook.operators.ordered import sum_before, with_running_measures
from marginbook.sources.workspace import materialize

# The source count is capped because every tree node lists all sources and per-source tables are broadcast.
MAX_SOURCES = 10_000

_SWAP_ROUNDS = 24
_DOCUMENT_KEY = ["id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a data mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0. Alternatively, a sequence of weights
            assigned cyclically to the sources in code point order, nulls last.
        budget: The word count of the mix, as a multiple of the total input word count.
        max_epochs: The maximum times a document is sampled. A source's shortfall is redistributed by weight.
        block_words: The size in words of the blocks assigned to shards.
        shard_words: The size in words of a shard. Each shard is shuffled by a single task.
        seed: The seed for all random choices.
    """

    weights: dict[str | None, float] | tuple[float, ...]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_words: int = 4_000_000
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "there must be weights, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_words) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_words must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling decisions and shard assignments for a data mix.

    Attributes:
        docs: The input documents, packed by `pack_rows` alongside their key columns.
        choices: One row per distinct document, with the number of `copies` sampled.
        slots: One row per copy, with its `epoch`, its `shard` and its `slot` in that shard.
    """

    docs: DataFrame
    choices: DataFrame
    slots: DataFrame

    def accounts(self) -> DataFrame:
        """Return `id`, `source`, `size`, `source_size`, `target`, words `taken` and `shards` per distinct document."""
        doc_shards = self.slots.groupBy("number").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return self.choices.join(doc_shards, "number", "left").select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            *alias_columns(taken=F.col("size") * F.size(shards), shards=shards),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: one row per sampled copy of a document, with `epoch`, `shard` and `slot`.

        Each partition holds whole shards sorted by slot, so files written from it are already in random order.
        """
        positions = F.collect_list(F.struct("epoch", "shard", "slot")).alias("places")
        assignments = self.slots.groupBy(*_DOCUMENT_KEY).agg(positions)
        docs = (
            self.docs.dropDuplicates(_DOCUMENT_KEY)
            if self.has_repeated_rows()
            else self.docs
        )
        sampled = join_lookup(
            docs, assignments, _DOCUMENT_KEY, "inner", null_keys_match=True
        )
        shuffled = (
            sampled.select("row", F.inline("places"))
            .repartition("shard")
            .sortWithinPartitions("shard", "slot")
        )
        return unpacked(shuffled, "epoch", "shard", "slot")

    def has_repeated_rows(self) -> bool:
        """Return whether the input has duplicate documents. If not, skipping deduplication saves a shuffle of all text."""
        return not self.choices.filter(F.col("rows") > 1).isEmpty()


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Build a deterministic plan of how many times each document is sampled and which shards receive its copies.

    Documents are sampled whole, so a source misses its target by at most half a document, and usually by far less.
    Null or empty texts have no words and are never sampled. Null is a valid source and a valid id. Rows with the
    same id, source and text count as one document. Empty input produces an empty mix.
    """
    rows = pack_rows(
        docs,
        id=id_column,
        source=F.col(source_column).cast("string"),
        text_hash=F.xxhash64(text_column),
        size=word_count(text_column),
    )
    sizes = materialize(
        rows.groupBy(*_DOCUMENT_KEY, "size").agg(F.count("*").alias("rows"))
    )
    sources = _with_targets(
        materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        config,
    )
    samples = materialize(
        _sample_documents(
            join_lookup(sizes, F.broadcast(sources), ["source"], null_keys_match=True),
            config,
        )
    )
    return MixPlan(
        rows.drop("size"), samples, _assign_copies_to_shards(samples, config)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_no` and the `target` word count, allocated by water-filling.

    Sources saturate in order of capacity per unit weight. The words per unit weight left for the remaining sources
    rise as long as only saturated sources are excluded and fall afterwards, so the maximum is the fill level.
    """
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; group them into fewer"
        )
    source_no = F.col("source_no")
    size = F.col("source_size")
    if isinstance(config.weights, dict):
        named_weights = {
            name: weight for name, weight in config.weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)),
            F.lit([float(w) for w in named_weights.values()]),
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        weight = F.zeroifnull(
            F.when(F.isnull("source"), float(config.weights.get(None, 0))).otherwise(
                mapped_weight
            )
        )
    else:
        weight = F.lit([float(weight) for weight in config.weights])[
            source_no % len(config.weights)
        ]
    capacity = size * config.max_epochs
    all_sources = Window.partitionBy()
    fill_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), source_no
    )
    allocated = F.zeroifnull(
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return materialize(
        sources.withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", weight)
        .withColumn(
            "level",
            F.try_divide(
                F.sum(size).over(all_sources) * float(config.budget) - allocated,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                capacity,
                F.col("weight") * F.zeroifnull(F.max("level").over(all_sources)),
            ),
        )
        .drop("weight", "level")
    )


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's word `offset` in its randomly ordered source, its `copies` and a unique `number`.

    The final, partial epoch takes the documents that fit entirely, plus the one that best fills the remaining gap.
    """
    size, offset = F.col("size"), F.col("offset")
    docs = docs.withColumn("lot", F.xxhash64(F.lit(config.seed), *_DOCUMENT_KEY))
    ordered = with_running_measures(
        docs,
        ["source_no"],
        ["lot", "id", "text_hash"],
        offset=sum_before("size", "bigint"),
    )
    target_words = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    ordered = materialize(
        ordered.withColumns(
            {
                "offset": offset.cast("bigint"),
                "passes": F.call_function("div", target_words, source_size),
                "rest": target_words % source_size,
                "number": F.monotonically_increasing_id(),
            }
        )
    )
    fits = offset + size <= F.col("rest")
    overflow = ordered.filter(~fits & (size > 0))
    gaps = overflow.groupBy("source_no").agg(
        *alias_columns(gap_at=F.min(offset), gap=F.max(F.col("rest") - offset))
    )
    fill_error = F.abs(size - F.col("gap"))
    fillers = (
        overflow.join(F.broadcast(gaps), "source_no")
        .filter(fill_error < F.col("gap"))
        .groupBy("source_no", "gap_at")
        .agg(F.min_by("number", F.struct(fill_error, offset)).alias("number"))
    )
    copies = F.col("passes") + (fits | F.isnotnull("gap_at")).cast("int")
    return (
        ordered.join(F.broadcast(fillers.drop("source_no")), "number", "left")
        .withColumns(
            {
                "copies": F.when(size > 0, copies).otherwise(0),
                "last_offset": F.coalesce("gap_at", offset),
            }
        )
        .drop("lot", "rest", "gap_at")
    )


def _assign_copies_to_shards(samples: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document copy, with its `epoch`, `shard` and `slot`."""
    epoch = F.col("epoch")
    offset = F.when(epoch < F.col("passes"), F.col("offset")).otherwise(
        F.col("last_offset")
    )
    midpoint = epoch * F.col("source_size") + offset + F.shiftright("size", 1)
    copies = (
        samples.filter(F.col("copies") > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1))
        )
        .withColumn(
            "block", F.call_function("div", midpoint, F.lit(config.block_words))
        )
    )
    quotas = materialize(
        copies.groupBy("source_no").agg((F.max("block") + 1).alias("quota"))
    )
    num_blocks = quotas.agg(F.zeroifnull(F.sum("quota"))).first()[0]
    ranges = split_quotas(
        quotas,
        max(1, -(-num_blocks * config.block_words // config.shard_words)),
        config.seed,
    )
    draw_index = F.explode(
        F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)
    )
    draws = materialize(ranges).select("source_no", "shard", draw_index.alias("draw"))

    draw = permute(
        F.col("block"), F.col("quota"), F.xxhash64(F.lit(config.seed), "source_no")
    )
    assigned = (
        copies.join(F.broadcast(quotas), "source_no")
        .withColumn("draw", draw)
        .join(draws, ["source_no", "draw"])
    )
    sort_key = F.xxhash64(F.lit(config.seed), epoch, *_DOCUMENT_KEY)
    slot = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, epoch, *_DOCUMENT_KEY)
        )
        - 1
    )
    return assigned.select(
        "number", *_DOCUMENT_KEY, "epoch", "shard", slot.cast("bigint").alias("slot")
    )


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a random permutation of [0, `count`) using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, round_key: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return F.when(
                F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
            ).otherwise(position)

        return let(F.pmod(F.pmod(round_key, count) - position, count), maybe_swap)

    round_keys = F.transform(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)),
        lambda round_no: F.xxhash64(key, round_no),
    )
    return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)
