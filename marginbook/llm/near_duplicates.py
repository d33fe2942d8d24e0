"""Self-join on the Jaccard similarity of word shingles, using an LSH forest and exact verification.

1. Deduplicate identical texts, so any number of exact copies becomes one entry.
2. Index the distinct texts in an LSH forest (see `lsh_forest`).
3. Shorten all prefixes until a link (a similar pair) exactly at the threshold would be found with the target recall.
   Compare the members of each node exactly, in tiles (see `tiles`). In dense groups of near duplicates, a bound
   establishes most links at once (see `cores`), and only the remaining pairs are compared.
4. Estimate each text's missed links from the links found. For texts below the target recall, such as those with many
   borderline links, shorten the prefix as needed and search again until all texts meet the target.
5. Emit only link counts and a spanning forest from each tile. The connected components are the clusters.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.functions.columns import alias_columns
from marginbook.llm.arrays import mix64
from marginbook.llm.columns import pack_rows, text_or_empty, unpacked
from marginbook.llm.cores import find_cores, mark_centroid_samples
from marginbook.llm.lsh_forest import LshForest, nodes
from marginbook.llm.shingles import Shingles
from marginbook.llm.tiles import (
    merge_groups,
    assign_groups,
    in_tiles,
    filter_active_nodes,
    with_blocks,
    with_target_groups,
)
from marginbook.operators.graph import connected_components
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.sources.workspace import (
    keeping_only_result,
    materialize,
    materialize_with_metrics,
)

_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall target and tuning settings for the near-duplicate search.

    Attributes:
        threshold: The minimum Jaccard similarity for two texts to be linked.
        recall: The target probability of finding all of a text's links.
        forest: The LSH forest dimensions and the number of words per shingle.
        block_bytes: The bytes of text per block; a task compares two blocks at a time.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    forest: LshForest = LshForest()
    block_bytes: int = 1024 * 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if not self.prefixes:
            raise ValueError(
                "the forest has too few trees to reach this recall at this threshold"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that 4 of 5 shingles meets a threshold of 0.8."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def prefixes(self) -> list[int]:
        """The prefix lengths, longest first, at which one link at the threshold is found with the target recall."""
        lengths = range(self.forest.depth, 0, -1)
        return [
            prefix
            for prefix in lengths
            if self.forest.miss(self.threshold, prefix) <= 1 - self.recall
        ]


DEFAULT_SEARCH_CONFIG = SearchConfig()


def jaccard_join(
    docs: DataFrame,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id` and `n_links`, the number of other rows at or above the similarity threshold.

    A cluster is a connected component of linked rows, and `class_id` is its lowest id. Words are split on whitespace
    and lowercased. A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. All rows are preserved, and duplicate rows are linked to each other. Null ids are ignored when choosing
    `class_id`, unless every id in the cluster is null.
    """
    rows = _cluster_documents(docs, search, id_column, text_column, count_links=True)
    return unpacked(
        rows, class_id=F.coalesce("keeper.id", "id"), n_links=F.zeroifnull("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster: the one with the lowest id."""
    rows = _cluster_documents(docs, search, id_column, text_column, count_links=False)
    is_canonical = F.equal_null("id", "keeper.id") & (
        F.col("digest") == F.col("keeper.digest")
    )
    return unpacked(
        rows.where(F.isnull("keeper")).unionByName(
            rows.where(is_canonical).dropDuplicates(["digest"])
        )
    )


def _cluster_documents(
    docs: DataFrame,
    search: SearchConfig,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    """Return the packed rows, with `n_links` and the cluster's canonical row (`keeper`) set on linked rows."""
    digest = F.unhex(F.substring(F.sha2(text_or_empty(text_column), 256), 1, 32))
    rows = pack_rows(docs, id=id_column, text=text_or_empty(text_column), digest=digest)
    return join_skewed_lookup(
        rows.drop("text"),
        _cluster_texts(rows, search, count_links),
        ["digest"],
        identity="id",
    )


@keeping_only_result
def _cluster_texts(
    rows: DataFrame, search: SearchConfig, count_links: bool
) -> DataFrame:
    signature = search.forest.signature(rows.sparkSession, "text")
    texts = materialize(
        rows.select(
            "id",
            "digest",
            *alias_columns(bytes=F.octet_length("text"), signature=signature),
        )
        .groupBy("digest", "bytes", "signature")
        .agg(*alias_columns(id=F.min("id"), copies=F.count("*")))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    links = _find_links(
        rows, texts.drop("signature"), search.forest.plant(texts), search, count_links
    )
    return _build_clusters(texts, links)


def _find_links(
    rows: DataFrame,
    texts: DataFrame,
    tries: DataFrame,
    search: SearchConfig,
    count_links: bool,
) -> DataFrame:
    """Search progressively shorter prefixes until every text meets the target recall, and return the link summaries."""
    prev_prefix = None
    prefix = search.prefixes[0]
    active_texts = None
    links = None
    cores = None
    while prefix:
        members = nodes(tries, prefix).withColumn("searching", F.lit(True))
        if prev_prefix:
            members = join_skewed_lookup(
                members, active_texts, ["text_id"], identity="node"
            ).fillna({"searching": False})
        members = filter_active_nodes(members)
        groups = assign_groups(texts, members)
        assigned = _assign_cores_and_blocks(
            groups if count_links else merge_groups(groups), cores, search
        )
        if (
            not prev_prefix
            and not (large_groups := assigned.where(F.col("blocks") > 1)).isEmpty()
        ):
            large_groups = _with_text(mark_centroid_samples(large_groups), rows)
            cores = materialize(
                find_cores(
                    large_groups,
                    search.exact_threshold,
                    search.forest.shingle_words,
                    count_links,
                )
            )
            links = cores.withColumnRenamed("core", "leader")
            assigned = _assign_cores_and_blocks(assigned, cores, search)
        candidates = _with_text(with_target_groups(assigned, members), rows)
        new_links = materialize(
            _LinkVerifier(search, prefix, prev_prefix).over(in_tiles(candidates))
        )
        links = (
            new_links
            if links is None
            else links.unionByName(new_links, allowMissingColumns=True)
        )
        prev_prefix = prefix
        active_texts, prefix = _find_below_target_recall(links, search, prev_prefix)
    return links


def _find_below_target_recall(
    links: DataFrame, search: SearchConfig, prev_prefix: int
) -> tuple[DataFrame, int | None]:
    """Return the texts below the target recall and the longest prefix sufficient for all (None if there are none)."""

    def meets_recall(prefix: int) -> Column:
        # Add one link at the threshold to the estimate, in case the text has one but none like it has been found.
        return (
            F.sum(f"missed_{prefix}") + search.forest.miss(search.threshold, prefix)
            <= 1 - search.recall
        )

    required_prefix = F.greatest(
        F.lit(1), *(F.when(meets_recall(prefix), prefix) for prefix in search.prefixes)
    )
    below_target = (
        links.dropna()
        .groupBy("text_id")
        .agg(required_prefix.alias("needed"))
        .where(F.col("needed") < prev_prefix)
    )
    below_target, (prefix,) = materialize_with_metrics(below_target, F.min("needed"))
    return below_target.select("text_id", F.lit(True).alias("searching")), prefix


def _assign_cores_and_blocks(
    texts: DataFrame, cores: DataFrame | None, search: SearchConfig
) -> DataFrame:
    """Add each text's `core` and block. Each core becomes a separate group with a negative id."""
    if cores is None:
        return with_blocks(
            texts.withColumn("core", F.lit(None).cast("bigint")), search.block_bytes
        )
    texts = texts.drop("core", "block", "blocks").join(
        broadcast_if_small(cores.drop("links")), "text_id", "left"
    )
    return with_blocks(
        texts.withColumn("group", F.coalesce(F.bitwise_not("core"), "group")),
        search.block_bytes,
    )


def _with_text(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each candidate to its text, taken from the lowest-id row that contains it."""
    id_hash = F.xxhash64("id").alias("first_row")
    lookup = materialize(candidates.select("*", id_hash).drop("id", "bytes"))
    text_rows = rows.select("digest", F.make_valid_utf8("text").alias("text"), id_hash)
    joined = text_rows.join(broadcast_if_small(lookup), ["digest", "first_row"]).drop(
        "digest", "first_row"
    )
    return joined.dropDuplicates(["text_id"])


def _build_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `n_links` and `keeper` for texts that have an exact or near duplicate."""
    components = connected_components(
        links.select(*alias_columns(node="text_id", other="leader"))
    )
    link_counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        components.withColumnRenamed("node", "text_id"), "text_id"
    )
    members = materialize(
        texts.join(linked, "text_id", "left")
        .select(
            "digest",
            "id",
            *alias_columns(
                n_links=F.col("copies") - 1 + F.zeroifnull("links"),
                component=F.coalesce("component", "text_id"),
            ),
        )
        .where(F.col("n_links") > 0)
    )
    min_id_row = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "digest"))
    canonical_rows = broadcast_if_small(
        members.groupBy("component").agg(min_id_row.alias("keeper"))
    )
    return join_skewed_lookup(
        members, canonical_rows, ["component"], "inner", "digest"
    ).select("digest", "n_links", "keeper")


@dataclass(frozen=True)
class _LinkVerifier:
    """Finds the links in a tile that match at length `prefix` but not at the previously searched length, `reached`."""

    search: SearchConfig
    prefix: int
    reached: int | None

    @property
    def schema(self) -> pa.Schema:
        """The output schema per linked text: component root (`leader`), linked row count and estimated missed links."""
        missed_fields = {
            f"missed_{prefix}": pa.float64() for prefix in self.search.prefixes
        }
        return pa.schema(
            {
                "text_id": pa.int64(),
                "leader": pa.int64(),
                "links": pa.int64(),
                **missed_fields,
            }
        )

    def over(self, candidates: DataFrame) -> DataFrame:
        """Verify the candidate pairs in every tile."""
        tiles = candidates.groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: self._summarize(tile), from_arrow_schema(self.schema)
        )

    def _summarize(self, tile: pa.Table) -> pa.Table:
        left, right, similarity = self._links(tile)
        text_ids = tile["text_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        count = tile.num_rows
        link_counts = np.bincount(left, copies[right], count) + np.bincount(
            right, copies[left], count
        )
        columns = [
            text_ids,
            text_ids[_find_component_roots(left, right, count)],
            link_counts.astype(np.int64),
        ]
        # Each link found with probability p implies an expected (1 - p) / p similar links that were missed.
        unique_similarities, inverse = np.unique(similarity, return_inverse=True)
        for prefix in self.search.prefixes:
            miss_prob = self.search.forest.miss(unique_similarities, prefix)
            expected_misses = (miss_prob / (1 - miss_prob))[inverse]
            columns.append(
                np.bincount(left, expected_misses, count)
                + np.bincount(right, expected_misses, count)
            )
        return pa.table(
            [values[link_counts > 0] for values in columns], schema=self.schema
        )

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles = Shingles(
            tile["text"].combine_chunks(), self.search.forest.shingle_words
        )
        block_ids = tile["home"].to_numpy()
        low, high = (
            np.flatnonzero(block_ids == tile[block][0].as_py())
            for block in ("low", "high")
        )
        intersection, union = shingles.overlaps(low, high)
        threshold = self.search.exact_threshold
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        pairs = np.nonzero(
            np.triu(is_similar, 1) if np.array_equal(low, high) else is_similar
        )
        left = low[pairs[0]]
        right = high[pairs[1]]
        similarity = intersection[pairs] / union[pairs]
        if not len(left):
            return left, right, similarity

        digits = self.search.forest.digits(shingles)
        is_active = tile["searching"].to_numpy()
        is_new = (is_active[left] | is_active[right]) & _share_prefix(
            digits[:, :, : self.prefix], left, right
        )
        if self.reached:
            is_new &= ~_share_prefix(digits[:, :, : self.reached], left, right)
        return left[is_new], right[is_new], similarity[is_new]


def _share_prefix(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the text pairs that share a prefix in at least one tree."""
    keys = np.zeros(prefixes.shape[:2], np.uint64)
    for position in range(prefixes.shape[2]):
        keys = mix64(keys + prefixes[:, :, position])
    chunks = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(left), _PAIRS_PER_BATCH)
    )
    return np.concatenate(
        [(keys[left[chunk]] == keys[right[chunk]]).any(axis=1) for chunk in chunks]
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, count: int
) -> np.ndarray:
    """Return the lowest index in the connected component of each of the `count` texts."""
    roots = np.arange(count)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
