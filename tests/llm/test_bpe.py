"""Test BPE merges against a brute-force reference, and encoding and decoding against the `tokenizers` library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marginbook.llm import bpe
from marginbook.llm.arrays import lengths_to_offsets
from marginbook.llm.merge_tree import MergeTable
from marginbook.llm.tokenizing import WordCache, make_text_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
)
from tests.support import make_df


def brute_force_merge(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


def split(ids, offsets):
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("count", [10, 2000], ids=["one_by_one", "in_lockstep"])
@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first(count, seed):
    rng = random.Random(seed)
    merges = [
        (0, 0, 3),
        *(
            (rng.randrange(new_id), rng.randrange(new_id), new_id)
            for new_id in [4, 5, 6, 7, 8] * 4
        ),
    ]
    rng.shuffle(merges)
    words = [
        [0] * 7,
        [],
        [1],
        *(rng.choices(range(3), k=rng.randrange(40)) for _ in range(count)),
    ]
    symbols = np.array([symbol for word in words for symbol in word])
    merged = MergeTable(np.array(merges)).apply(
        symbols, lengths_to_offsets([len(word) for word in words])
    )
    assert split(*merged) == [brute_force_merge(word, merges) for word in words]


def test_random_unicode_encoding_matches_tokenizers_library(tokenizer_path):
    rng = random.Random(1)
    alphabet = [
        *map(chr, range(0x3100)),
        *map(chr, range(0x1F600, 0x1F620)),
        *" \n'sa" * 900,
        *["<|endoftext|>"] * 50,
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1500)]
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = make_text_encoder(definition, bpe.Encoder(definition))(pa.array(texts))
    assert split(*encoded) == [encoding.ids for encoding in expected]


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: (
            np.array([len(word) for word in words]),
            np.arange(len(words) + 1),
        ),
        capacity=99,
    )
    for value in (text(seed, 30) for seed in range(5)):
        assert split(*cache(pa.array([value, ""]))) == [
            [len(word) for word in value.split()],
            [],
        ]


def test_document_encoding_and_decoding_match_tokenizers_library(spark, tokenizer_path):
    texts = [*EDGE_CASE_TEXTS, "one", "a" * 20_001, text(0, 40_000)]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        tokenizer.encode(value or "", add_special_tokens=False).ids for value in texts
    ]
    assert [row.ids for row in rows] == expected_ids
    assert [row.decoded for row in rows] == tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert {row["a.b"] for row in rows} == {"mine"}
    if tokenizer.decoder:
        assert [row.decoded for row in rows] == [value or "" for value in texts]


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_bytes(
    spark, tokenizer_path
):
    ids_df = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(0, None), (1, [None, -1, 10**6, 64, 127])],
    )
    decoded = [
        row.decoded for row in collect_sorted_by_id(bpe.decode(ids_df, tokenizer_path))
    ]
    assert decoded == ["", Tokenizer.from_file(tokenizer_path).decode([64, 127])]


def test_handles_empty_input_and_rejects_unsupported_options(
    spark, tokenizer_path, tmp_path
):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    definition["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "dropout.json"))
