"""Cluster most of a large group of near-duplicate candidates in one pass, without an all-pairs comparison.

A group's centroid is the set of shingles present in the majority of a small sample of its texts. For a Jaccard
threshold t, a text that is missing m of those c shingles and has e extra ones has deviation `m + t * e`. Two texts
have an intersection of at least `c - m1 - m2` shingles and a union of at most `c + e1 + e2`, so they are guaranteed
to match if their deviations sum to at most `(1 - t) * c`. Texts within half of that bound form the core, a clique in
the similarity graph. The choice of centroid only affects performance, never which pairs match.

When only connected components are needed, a core does not have to be a clique. It is then expanded along the edges
within each block, which also handles groups whose texts deviate too much for the bound.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.llm.shingles import Shingles
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.sources.workspace import materialize

_CENTROID_SAMPLE_SIZE = 9


def mark_centroid_samples(candidates_df: DataFrame) -> DataFrame:
    """Add a `votes` flag marking the texts sampled to compute the centroid of each `group`."""
    bucket = F.pmod(F.hash("text_id"), F.lit(_CENTROID_SAMPLE_SIZE)).alias("seat")
    samples_df = candidates_df.groupBy("group", bucket).agg(
        F.min("text_id").alias("text_id")
    )
    return candidates_df.join(
        samples_df.select("text_id", F.lit(True).alias("votes")), "text_id", "left"
    )


def find_cores(
    candidates_df: DataFrame, threshold: Fraction, shingle_words: int, count_links: bool
) -> DataFrame:
    """Return each core member's `text_id`, `core` (the core's lowest text id) and `links` (its other rows, counted).

    `candidates_df` holds texts assigned to blocks and flagged by `mark_centroid_samples`. If `count_links` is false,
    a core contains all texts connected within their block to the sample nearest the centroid. That sample is the
    same in every block.
    """

    def find_core_members(block: pa.Table) -> pa.Table:
        shingles = Shingles(block["text"].combine_chunks(), shingle_words)
        is_sample = block["is_vote"].to_numpy()
        centroid_size, n_missing, n_extra = shingles.deviations(is_sample)
        deviation = n_missing * threshold.denominator + n_extra * threshold.numerator
        in_core = (
            2 * deviation
            <= (threshold.denominator - threshold.numerator) * centroid_size
        )
        if not count_links:
            nearest_sample = np.lexsort(
                (block["text_id"].to_numpy(), deviation, ~is_sample)
            )[0]
            is_seed = (
                in_core
                if in_core[nearest_sample]
                else np.arange(block.num_rows) == nearest_sample
            )
            in_core = _reachable_from_seeds(is_seed, shingles, threshold)
        return block.filter(in_core & ~is_sample).select(["group", "text_id", "copies"])

    # Keep each sampled text as a member of its own block, and replicate it to every block in its group as a sample.
    sample_blocks = F.when(
        F.col("votes"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array())
    target_blocks = F.posexplode(F.concat(F.array("block"), sample_blocks)).alias(
        "place", "block"
    )
    exploded_df = candidates_df.select(
        "group", "text_id", "copies", "text", target_blocks
    ).withColumn("is_vote", F.col("place") > 0)
    blocks = exploded_df.groupBy("group", "block")
    members_df = materialize(
        blocks.applyInArrow(
            find_core_members, "group bigint, text_id bigint, copies bigint"
        )
    )
    cores_df = broadcast_if_small(
        members_df.groupBy("group").agg(
            *alias_columns(core=F.min("text_id"), rows=F.sum("copies"))
        )
    )
    return join_skewed_lookup(
        members_df, cores_df, ["group"], "inner", "text_id"
    ).select("text_id", "core", (F.col("rows") - F.col("copies")).alias("links"))


def _reachable_from_seeds(
    is_seed: np.ndarray, shingles: Shingles, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the seeds and all texts reachable from them, by breadth-first search on exact Jaccard edges."""
    non_seeds = np.flatnonzero(~is_seed)
    frontier = np.flatnonzero(is_seed)
    visited = is_seed.copy()
    intersection, union = shingles.overlaps(non_seeds, np.arange(len(is_seed)))
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    while len(frontier):
        frontier = non_seeds[adjacency[:, frontier].any(axis=1) & ~visited[non_seeds]]
        visited[frontier] = True
    return visited
