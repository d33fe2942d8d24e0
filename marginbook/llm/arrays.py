"""Helpers for vectorized document processing within a task, storing texts and ragged lists as arrays with offsets."""

from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to bound memory usage and keep the arrays in the CPU cache.
SLICE_BYTES = 512 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and per-value offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of Unicode code points and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and offsets, mapping whitespace, punctuation and other word separators to 0."""
    code_points, offsets = to_code_points(texts)
    return _build_normalization_table().take(code_points), offsets


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        ord(char.lower()[0]) if category(char)[0] in "LMN" else 0
        for char in map(chr, range(0x10000))
    ]
    return table


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch texts into slices of about `limit` bytes without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 16, limit
    )


def list_spans(lists: pa.Array, limit: int = SLICE_BYTES // 4) -> Iterator[slice]:
    """Batch lists into slices of about `limit` elements without splitting any list."""
    return slice_by_size(np.diff(flatten_lists(lists)[1]) + 1, limit)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), lengths_to_offsets(is_word)[offsets]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def combine_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine `left` and the codes in `right` into one integer key per distinct pair. Inputs must be non-negative."""
    base = int(right.max(initial=0)) + 1
    if (int(left.max(initial=0)) + 1) * base >= 2**63:
        left = factorize(left)
    return left * base + right


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each segment of code points or bytes. Segments must be non-empty."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return np.add.reduceat(
        mix64((positions << 21 | values).view(np.uint64)), offsets[:-1]
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `window_size` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, window_size):
        combined = combined * _HASH_MULTIPLIER + hashes[shift : shift + n_windows]
    return mix64(combined)


def minhash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate `count` odd 32-bit multipliers that act as independent permutations of well-mixed hashes."""
    return (
        mix64(
            np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed % 2**32 << 32)
        ).astype(np.uint32)
        | 1
    )
