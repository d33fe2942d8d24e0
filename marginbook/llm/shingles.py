"""MinHash signatures and exact word-shingle overlaps for a small batch of texts within a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import (
    to_byte_array,
    factorize,
    distinct,
    hash_segments,
    hash_windows,
    minhash_multipliers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    combine_codes,
    ranges,
    split_words,
)

_HASHES_PER_BATCH = 1 << 17
_CELLS_PER_BATCH = 1 << 22


class Shingles:
    """Lowercased `width`-word shingles of each text. A shorter text, even an empty one, yields a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words, word_offsets = split_words(pc.utf8_lower(texts))
        words = pc.dictionary_encode(words)
        word_counts = np.diff(word_offsets)
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
        # Word ids start at 1 because 0 is reserved for padding short texts.
        self._words = np.zeros(padded_offsets[-1], np.int64)
        self._words[ranges(padded_offsets[:-1], word_counts)] = (
            words.indices.to_numpy() + 1
        )
        self._vocabulary = words.dictionary
        self._width = width
        self._starts = ranges(padded_offsets[:-1], np.diff(padded_offsets) - width + 1)
        self._offsets = lengths_to_offsets(np.diff(padded_offsets) - width + 1)

    def minhashes(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return the MinHash signatures, one row of `num_hashes` values per text.

        The probability that two signatures match at a given position is the Jaccard similarity of their texts.
        """
        word_hashes = np.insert(hash_segments(*to_byte_array(self._vocabulary)), 0, 1)
        hashes = hash_windows(word_hashes[self._words], self._width)[
            self._starts
        ].astype(np.uint32)
        multipliers = minhash_multipliers(num_hashes, seed)[:, None]
        step = max(1, _HASHES_PER_BATCH // len(hashes))
        signature_batches = [
            np.minimum.reduceat(
                multipliers[start : start + step] * hashes, self._offsets[:-1], axis=1
            )
            for start in range(0, num_hashes, step)
        ]
        return np.concatenate(signature_batches).T

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes for the texts indexed by `left` and `right`.

        Shingles are compared exactly, not by hash. Intersections are computed by multiplying incidence matrices
        restricted to shingles found in more than one text, so comparing a text with itself is not meaningful.
        """
        (shingles, texts), num_texts = self._incidence, len(self._offsets) - 1
        sizes = np.bincount(texts)
        is_shared = np.bincount(shingles) > 1
        texts = texts[is_shared[shingles]]
        columns = lengths_to_offsets(is_shared)[shingles[is_shared[shingles]]]

        intersections = np.zeros((len(left), len(right)), np.int64)
        num_shared = int(is_shared.sum())
        step = max(1, _CELLS_PER_BATCH // num_texts)
        for start in range(0, num_shared, step):
            cells = slice(*np.searchsorted(columns, [start, start + step]))
            incidence = np.zeros((num_texts, min(step, num_shared - start)), np.float32)
            incidence[texts[cells], columns[cells] - start] = 1
            intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
        return intersections, sizes[left, None] + sizes[right] - intersections

    def deviations(
        self, is_reference: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Compare each text with the consensus set: the shingles found in a majority of the reference texts.

        Returns the size of the consensus set and the per-text counts of missing and extra shingles.
        """
        shingles, texts = self._incidence
        is_consensus = (
            2 * np.bincount(shingles, is_reference[texts]) > is_reference.sum()
        )
        consensus_counts = np.bincount(texts, is_consensus[shingles]).astype(np.int64)
        return (
            int(is_consensus.sum()),
            is_consensus.sum() - consensus_counts,
            np.bincount(texts) - consensus_counts,
        )

    @cached_property
    def _incidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted, distinct (shingle id, text index) pairs, as two parallel arrays."""
        shingles = self._words[self._starts]
        num_texts = len(self._offsets) - 1
        for shift in range(1, self._width):
            shingles = combine_codes(shingles, self._words[self._starts + shift])
        return np.divmod(
            distinct(
                factorize(shingles) * num_texts + offsets_to_segment_ids(self._offsets)
            ),
            num_texts,
        )
