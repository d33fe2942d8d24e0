"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Each internal node stores
the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves and
their ancestors, so a word of n symbols takes O(n log n) time in the worst case.
"""

import numpy as np

from marginbook.llm.arrays import lengths_to_offsets, ranges

_NO_SYMBOL = -1
_PLACE_BITS = 32
_PLACE_MASK = (1 << _PLACE_BITS) - 1

# Below this many words of the same padded width, vectorization overhead outweighs the speedup.
_MIN_VECTORIZED_BATCH = 16
_LEAVES_PER_BATCH = 1 << 16


class MergeTable:
    """A tokenizer's BPE merge rules. Row r of `merges` holds the left, right and merged token IDs for rank r."""

    def __init__(self, merges: np.ndarray):
        self._no_rank = len(merges)
        self._merged = merges[:, 2]
        self._ranks = {
            pair: rank
            for rank, pair in enumerate((merges[:, 0] << 32 | merges[:, 1]).tolist())
        }
        pairs = sorted(self._ranks)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._pair_ranks = np.array([*map(self._ranks.get, pairs), self._no_rank])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no rule applies. Return the resulting token IDs and word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Reserve an extra leaf so that every word ends in a sentinel, which also precedes its first symbol.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, min(len(bucket), -(-len(bucket) * width // _LEAVES_PER_BATCH))
            ):
                positions = ranges(offsets[batch], lengths[batch])
                symbol_mask = np.arange(width) < lengths[batch, None]
                rows = np.full((len(batch), width), _NO_SYMBOL)
                rows[symbol_mask] = symbols[positions]
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    rows = self._merge_in_lockstep(rows)
                else:
                    rows = np.array([self._merge_word(row) for row in rows.tolist()])
                symbols[positions] = rows[symbol_mask]
        token_mask = symbols != _NO_SYMBOL
        return symbols[token_mask], lengths_to_offsets(token_mask)[offsets]

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Merge one word, padded to a power-of-two length. `_NO_SYMBOL` marks padding and each merge's right symbol."""
        width = len(symbols)
        next_pos = [*range(1, width), width - 1]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(pos: int) -> int:
            return (
                self._ranks.get(
                    symbols[pos] << 32 | symbols[next_pos[pos]], self._no_rank
                )
                << _PLACE_BITS
                | pos
            )

        tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> _PLACE_BITS) < self._no_rank:
            left = tree[1] & _PLACE_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, value = width + pos, encode_leaf(pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols

    def _merge_in_lockstep(self, rows: np.ndarray) -> np.ndarray:
        """Vectorize `_merge_word` over words of equal width. Each step merges every unfinished word's root pair."""
        num_words, width = rows.shape
        symbols = rows.ravel()
        positions = np.arange(num_words * width).reshape(num_words, width)
        next_pos = np.minimum(positions + 1, positions[:, -1:]).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def encode_leaves(pos: np.ndarray) -> np.ndarray:
            pairs = symbols[pos] << 32 | symbols[next_pos[pos]]
            indices = np.searchsorted(self._pairs, pairs)
            return (
                np.where(
                    self._pairs[indices] == pairs,
                    self._pair_ranks[indices],
                    self._no_rank,
                )
                << _PLACE_BITS
                | pos
            )

        # Level k concatenates the nodes at height k across all trees; the last level holds the roots.
        levels = [encode_leaves(positions.ravel())]
        while len(levels[-1]) > num_words:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] >> _PLACE_BITS < self._no_rank]):
            left = roots & _PLACE_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged[roots >> _PLACE_BITS],
                _NO_SYMBOL,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = encode_leaves(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                parent_level[nodes >> 1] = np.minimum(
                    child_level[nodes], child_level[nodes ^ 1]
                )
                nodes = nodes >> 1
        return symbols.reshape(num_words, width)
