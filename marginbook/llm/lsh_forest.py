"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each text has one label of MinHash digits per tree. The sorted labels form a prefix trie: a node is a contiguous range
of rows, and a row is the only member of its node at depths beyond its longest common prefix with an adjacent row. The
table is range-partitioned, which spreads skewed nodes across tasks, and sorted once to support every prefix length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName
from marginbook.llm.arrays import to_byte_array, mix64
from marginbook.llm.shingles import Shingles
from marginbook.llm.tasks import map_texts, ship_package
from marginbook.sources.workspace import materialize

_DIGIT = np.dtype(">u2")


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters: `trees` labels of `depth` digits per text, over shingles of `shingle_words` words."""

    trees: int = 32
    depth: int = 8
    shingle_words: int = 5
    seed: int = 0

    def miss(self, similarity: float | np.ndarray, prefix: int) -> float | np.ndarray:
        """Return the false negative probability for two texts at the given similarity and prefix length."""
        return (1 - similarity**prefix) ** self.trees

    def digits(self, shingles: Shingles) -> np.ndarray:
        """Compute the label digits as an array of shape (texts, trees, depth)."""
        minhashes = shingles.minhashes(self.trees * self.depth, self.seed)
        return (
            mix64(minhashes.astype(np.uint64))
            .astype(_DIGIT)
            .reshape(-1, self.trees, self.depth)
        )

    def signature(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Compute all labels for the full text, concatenated into one binary value."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    labels.tobytes()
                    for labels in self.digits(Shingles(texts, self.shingle_words))
                ]
            )

        return map_texts(spark, compute_signatures, text, "binary")

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build the prefix tries from (`text_id`, `signature`) rows.

        Returns `label` (the tree index followed by the digits), `text_id` and `shared`, an upper bound on the length
        of the label's longest common prefix with any other label. Rows known to share no prefix are dropped.
        """
        ship_package(signatures.sparkSession)
        width = self.depth * _DIGIT.itemsize
        tree = F.col("tree")
        tree_digit = F.unhex(F.lpad(F.hex(tree), 2 * _DIGIT.itemsize, "0"))
        entries = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        ).select(
            F.concat(
                tree_digit, F.substring("signature", tree * width + 1, width)
            ).alias("label"),
            "text_id",
        )
        sorted_entries = entries.repartitionByRange(
            "label", "text_id"
        ).sortWithinPartitions("label")
        return materialize(
            sorted_entries.mapInArrow(
                _with_shared_prefixes, "label binary, text_id bigint, shared smallint"
            )
        )


def nodes(tries: DataFrame, prefix: int) -> DataFrame:
    """Return (`node`, `text_id`) at depth `prefix` for texts that may share a node with another text."""
    node = F.xxhash64(F.substring("label", 1, (1 + prefix) * _DIGIT.itemsize))
    return tries.filter(F.col("shared") >= prefix).select(node.alias("node"), "text_id")


def _with_shared_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = (
            to_byte_array(batch["label"])[0].view(_DIGIT).reshape(batch.num_rows, -1)
        )
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                axis=1, dtype=np.int16
            )
            - 1
        )
        # Rows in adjacent batches are not visible, so assume a full-length shared prefix for the first and last rows.
        prefix_lengths = np.pad(prefix_lengths, 1, constant_values=labels.shape[1])
        shared = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
        yield batch.append_column("shared", pa.array(shared)).filter(shared > 0)
