"""Byte-pair encoding (BPE) and decoding of full texts, matching the output of the `tokenizers` library.

Normalization and pre-tokenization are delegated to that library because they depend on its Unicode tables.
Merging (see `merge_tree`), special tokens and decoding are implemented here. No shuffle is required.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginbook.llm.arrays import (
    to_list_array,
    to_code_points,
    flatten_lists,
    lengths_to_offsets,
)
from marginbook.llm.merge_tree import MergeTable
from marginbook.llm.tasks import map_lists, map_texts
from marginbook.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    Encoded,
    broadcast_tokenizer,
    make_text_encoder,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add a column with each text's token ids, without inserting special tokens, truncating or padding.

    Null or empty text gives an empty array. Special tokens that appear in the text map to their ids. All rows are
    preserved, including duplicates. Raises `ValueError` if the tokenizer uses unsupported options.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _validate_tokenizer(json.loads(tokenizer.value))

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = _load_encoder(tokenizer.value)(texts)
        return to_list_array(ids.astype(np.int32), offsets)

    ids = map_texts(
        docs.sparkSession, encode_texts, text_column, "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn(ids_column, ids)


def decode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    A byte-level decoder restores the original text. If the tokenizer has no decoder, tokens are joined with
    spaces. A null or empty list decodes to an empty string, and null or unknown ids are skipped.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _validate_tokenizer(json.loads(tokenizer.value))
    ids = F.col(ids_column).cast("array<int>")
    return docs.withColumn(
        text_column,
        map_lists(
            docs.sparkSession,
            lambda batch: _load_decoder(tokenizer.value)(batch),
            ids,
            "string",
        ),
    )


class Encoder:
    """Encodes texts as token ids using a parsed tokenizer config."""

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = _build_char_id_table(vocabulary, "")
        self._final_ids = _build_char_id_table(
            vocabulary, model["end_of_word_suffix"] or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_vocab_overrides = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, None)]
        )

    def __call__(self, texts: list[str]) -> Encoded:
        words = []
        text_offsets = [0]
        special_ids_by_index = {}
        for text in texts:
            for part in self._specials.split(text):
                if part in self._special_ids:
                    # Insert a single-symbol placeholder word, which cannot be merged. Its id is set below.
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append(" ")
                else:
                    words += [
                        word for word, _ in self._split(self._normalize(part)) if word
                    ]
            text_offsets.append(len(words))
        code_points, offsets = to_code_points(words)
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        in_vocab = symbols >= 0
        ids, offsets = self._merges.apply(
            symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        )
        return ids, offsets[text_offsets]


class Decoder:
    """Decodes lists of token ids using a parsed tokenizer config."""

    def __init__(self, config: dict):
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        self._byte_level = config["decoder"] is not None
        to_bytes = _decode_byte_level_token if self._byte_level else str.encode
        # Reserve one extra entry that all out-of-range ids map to.
        token_ids = range(max(tokens) + 2)
        self._tokens = pa.array(
            [
                to_bytes(tokens[token_id]) if token_id in tokens else None
                for token_id in token_ids
            ]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.minimum(
                ids.fill_null(unknown_id).to_numpy().astype(np.uint32), unknown_id
            )
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets),
            b"" if self._byte_level else b" ",
        )
        if self._byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> Callable[[pa.Array], Encoded]:
    config = json.loads(tokenizer_json)
    return make_text_encoder(config, Encoder(config))


@lru_cache(maxsize=1)
def _load_decoder(tokenizer_json: str) -> Decoder:
    return Decoder(json.loads(tokenizer_json))


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in config["added_tokens"])
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or (decoder and decoder["type"] != "ByteLevel")
        or unsupported
    ):
        raise ValueError(
            f"expected plain BPE with a byte-level decoder or none; unsupported options: {unsupported}"
        )


def _build_char_id_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of its character plus `suffix`. Missing tokens and the last entry are -1."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1)
    table[list(ids)] = list(ids.values())
    return table


# Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code_point): byte
    for code_point, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
}


def _decode_byte_level_token(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
