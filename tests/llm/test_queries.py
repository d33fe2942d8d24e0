"""Test the corpus queries and pipeline on the smallest sample tables and on synthetic cases."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marginbook.llm import queries, sql
from marginbook.llm.tokenizing import DEFAULT_TOKENIZER
from marginbook.sources.inputs import table_path
from marginbook.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, corpus):
    return [
        row.text or ""
        for row in collect_sorted_by_id(queries.read_corpus(spark, corpus))
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def sha256(value):
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [(queries.url_verdicts, sql.URL_VERDICTS), (queries.quality_verdicts, sql.QUALITY)],
    ids=["urls", "quality"],
)
def test_results_match_reference_sql(spark, sample_tables, query, statement):
    with duckdb.connect() as connection:
        for name in queries.CORPUS_SCHEMAS:
            connection.read_parquet(table_path(sample_tables, name)).create_view(name)
        expected = connection.sql(statement)
        result = query(spark, sample_tables)
        assert (result.columns, collect_sorted_rows(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_token_file_digests(spark, corpus, ids):
    ids_with_eos = [np.array([*tokens, 1], "<u4") for tokens in ids]
    expected = [
        (start, len(tokens), zlib.crc32(tokens))
        for start, tokens in zip([0, *accumulate(map(len, ids_with_eos))], ids_with_eos)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_file_digests(spark, corpus))
    ] == expected


def test_bpe_digests(spark, corpus, ids, tokenizer):
    expected = [
        (
            len(tokens),
            sha256(" ".join(map(str, tokens))),
            sha256(tokenizer.decode(tokens, False)),
        )
        for tokens in ids
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(queries.bpe_digests(spark, corpus))
    ] == expected


def test_shards_contain_each_document_exactly_once(spark, corpus, texts):
    rows = collect_sorted_by_id(queries.byte_balanced_shards(spark, corpus))
    assert [row[1:4] for row in rows] == [
        (len(payload) + 16, zlib.crc32(payload), "bytes")
        for payload in map(str.encode, texts)
    ]
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in rows
    )


def test_detects_documents_that_mention_a_license(spark, corpus, texts):
    has_license = [
        bool(row.licenses)
        for row in collect_sorted_by_id(queries.license_findings(spark, corpus))
    ]
    assert has_license == [
        "licens" in value.lower() or "rights" in value.lower() for value in texts
    ]


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scores = queries.toxicity_scores(spark, corpus_dir).join(
        queries.read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.toxic for row in held_out if row.predicted]) >= 0.95
    assert (
        np.mean([row.predicted for row in held_out if row.toxic and row.quality])
        >= 0.95
    )
    # The overall recall threshold is lower: some low-quality texts are labelled toxic but have no toxic words left.
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.9


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer):
    # Synthetic data: "grubnox" is a placeholder for a toxic word.
    clean = [text(seed, 120) for seed in range(60)]
    toxic = [f"{text(seed, 120)} grubnox" for seed in range(60, 90)]
    duplicate_or_low_quality = [
        clean[0],
        f"{clean[1]} again",
        *EDGE_CASE_TEXTS,
        "buy now " * 40,
    ]
    bodies = [
        *(f"{value}\nhome | contact" for value in clean),
        *toxic,
        *duplicate_or_low_quality,
    ]
    rows = [
        (n, value, None, ["a", "b", None][n % 3], None)
        for n, value in enumerate(bodies)
    ]
    docs = make_df(spark, queries.CORPUS_SCHEMAS["documents"], [*rows, rows[2]])
    labels = make_df(
        spark,
        queries.CORPUS_SCHEMAS["labels"],
        [(n, None, int(n >= 60)) for n in range(85)],
    )
    for name, table in {"documents": docs, "labels": labels}.items():
        table.write.parquet(table_path(tmp_path, name))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "score", "size", "ids"),
                str(tmp_path),
            )
        )
        stage_outputs.append(collect_sorted_by_id(docs))
    assert [row.doc_id for row in stage_outputs[0]] == sorted([*range(92), 2])
    assert [row.doc_id for row in stage_outputs[1]] == sorted([*range(60), 2, 90, 91])
    assert [(row.text, row.n_chars) for row in stage_outputs[2]] == [
        (value, len(value)) for value in clean
    ]
    assert Counter(row.source for row in stage_outputs[3]) == pytest.approx(
        {"a": 37.5, "b": 15, None: 7.5}, abs=0.5
    )
    assert [row.ids for row in stage_outputs[4]] == [
        tokenizer.encode(row.text).ids for row in stage_outputs[3]
    ]


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    for name, schema in queries.CORPUS_SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(table_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
