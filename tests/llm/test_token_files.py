"""Tests for Elias-Fano encoding and token files: lossless round trips, random access and encoded size."""

import math
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm import elias_fano
from marginbook.llm.elias_fano import EliasFano
from marginbook.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    text,
    with_conflicting_columns,
)
from tests.support import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    sequence = EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(0, len(sequence)).tolist() == values
    assert [sequence[index] for index in range(len(values))] == values


@pytest.mark.parametrize("count", [256, 257, 5000])
def test_elias_fano_selects_across_sample_boundaries_with_near_optimal_size(count):
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 700, count))
    encoded = elias_fano.encode(values)
    for start, stop in [
        (0, 1),
        (255, 256),
        (3, count),
        (256, 256),
        (count - 1, count),
        (count, count),
    ]:
        assert (
            EliasFano(encoded).select(start, stop).tolist()
            == values[start:stop].tolist()
        )
    assert 8 * len(encoded) / count < math.log2(values[-1] / count) + 2.6


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="non-decreasing"):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano(elias_fano.encode([1, 2])).select(1, 3)


@pytest.mark.usefixtures("as_if_large")
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, location, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 30_000),
        *(text(seed, seed) for seed in range(80)),
    ]
    rows = [(7 * (50 - index), doc_text, None) for index, doc_text in enumerate(texts)]
    rows += [
        (None, "no id", None),
        (-(2**63), "first", None),
        (2**63 - 1, "last", None),
        rows[20],
    ]
    write_token_files(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)),
        location,
        1,
        tokenizer_path,
        2000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected_ids = [
        [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 1]
        for _, doc_text, _ in rows
    ]
    offsets = [0, *accumulate(map(len, expected_ids))]
    actual = sorted(
        map(tuple, read_token_files(spark, location).collect()), key=lambda row: row[1]
    )
    assert actual == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, expected_ids)
    ]
    assert len(list(Path(location).glob("*.bin"))) > 4


def test_reads_by_doc_id_and_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    location = tmp_path / "with space"
    write_token_files(documents(spark, ["a", None, "a a"]), str(location), 70_000)
    (location / "tokens-000000-0000-lost.bin").write_bytes(b"\0" * 99)
    (entry,) = read_manifest(spark, str(location)).collect()
    token_file = TokenFile(pa.memory_map(str(location / entry.file)))
    assert token_file.tokens(token_file.find(2), token_file.find(2) + 1).tolist() == [
        320,
        320,
        70_000,
    ]
    assert np.fromfile(location / entry.file, "<u4", entry.tokens).tolist() == [
        320,
        70_000,
        70_000,
        320,
        320,
        70_000,
    ]
    with pytest.raises(KeyError):
        token_file.find(3)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.memory_map(str(location / "tokens-000000-0000-lost.bin")))


def test_empty_input_writes_empty_dataset(spark, location):
    write_token_files(documents(spark, []), location, 1)
    assert read_token_files(spark, location).collect() == []
