"""Shared encoder utilities: tokenizer loading and a cache of previously encoded words."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marginbook.llm.arrays import lengths_to_offsets, ranges, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger than the default slice size, because encoding cost scales with the number of distinct words per slice.
ENCODING_SLICE_BYTES = 2 * 1024 * 1024

# An encoded batch of texts: (concatenated token ids, per-text offsets into them).
Encoded = tuple[np.ndarray, np.ndarray]

# Tokenizer pipeline steps that are known to neither look across whitespace nor preserve it.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_LOCAL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_CACHE_BYTES = 32 * 1024 * 1024


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Broadcast a fixed-size `tokenizers` JSON file, defaulting to the one in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def encodes_word_by_word(config: dict) -> bool:
    """Return whether encoding each word separately is guaranteed to match encoding the full text."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[:1]
        == [_WORD_LOCAL_SPLIT]
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class WordCache:
    """Encodes texts word by word, passing only cache misses to `encode`.

    The cache holds about `capacity` bytes. When full, it evicts the newer half, since frequent words appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], Encoded], capacity: int = _CACHE_BYTES
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int32)

    def __call__(self, texts: pa.Array) -> Encoded:
        while self._words.nbytes + self._ids.nbytes > self._capacity:
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        words, word_offsets = split_words(texts)
        words = pc.dictionary_encode(words)
        entries = self._entries(words.dictionary.cast(pa.string()))
        codes = words.indices.to_numpy()
        starts = self._offsets[entries]
        stops = self._offsets[entries + 1]
        lengths = (stops - starts)[codes]
        return (
            self._ids[ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and inserting any that are missing."""
        matches = pc.index_in(self._words, words)
        entries = np.full(len(words), -1)
        entries[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = words.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encode(misses.to_numpy(zero_copy_only=False).tolist())
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + offsets[1:]], dtype=np.int32
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), np.concatenate([self._ids, ids], dtype=np.int32)
        return entries


def make_text_encoder(
    config: dict, encode: Callable[[list[str]], Encoded]
) -> Callable[[pa.Array], Encoded]:
    """Wrap `encode` to accept an Arrow array of texts, using a `WordCache` if the tokenizer supports it."""
    return (
        WordCache(encode)
        if encodes_word_by_word(config)
        else lambda texts: encode(texts.to_pylist())
    )


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> Callable[[pa.Array], Encoded]:
    """Return an encoder backed by the `tokenizers` library, without truncation, padding or special tokens.

    The encoder is cached and reused across a worker's tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Encoded:
        batches = (
            tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
            for start in range(0, len(texts), 256)
        )
        id_lists = [encoding.ids for batch in batches for encoding in batch]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    return make_text_encoder(json.loads(tokenizer_json), encode)
