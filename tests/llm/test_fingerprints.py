"""Test closed syncmers against a brute-force reference, and their use in similarity and alignment."""

from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from marginbook.functions.columns import alias_columns
from marginbook.llm.fingerprints import (
    align_anchors,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import get_final_plan, make_df

SPARK_SEED = 42


def hash_ngram(ngram):
    """Return Spark's `xxhash64` of the n-gram's array of word hashes as an unsigned integer."""
    state = SPARK_SEED
    for word in ngram:
        state = xxh64_intdigest(
            xxh64_intdigest(word.encode(), SPARK_SEED).to_bytes(8, "little"), state
        )
    return state


def brute_force_fingerprints(value, k, s):
    tokens, anchors = words(value.lower()), []
    for start in range(len(tokens) - k + 1):
        smer_hashes = [
            hash_ngram(tokens[i : i + s]) ^ 2**63
            for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, hash_ngram(tokens[start : start + k]) >> 16))
    return anchors or [(0, hash_ngram(tokens) >> 16)]


@pytest.mark.parametrize(("k", "s"), [(6, 2), (9, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        "",
        "la " * 20,
        "A b\na  B " * 9,
        text(0, 3000),
        *(text(count, count) for count in range(1, 20)),
    ]
    result = with_fingerprints(documents(spark, texts), k, s)
    rows = collect_sorted_by_id(result)
    assert [list(map(tuple, row.anchors)) for row in rows] == [
        brute_force_fingerprints(value, k, s) for value in texts
    ]
    assert (
        max(curr.position - prev.position for prev, curr in pairwise(rows[3].anchors))
        <= k - s
    )
    assert "Python" not in get_final_plan(result)


def test_fingerprints_edge_case_duplicate_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE ",
        text(0, 100_000),
        text(0, 100_000) + " ka lo min ur the",
    ]
    rows = collect_sorted_by_id(
        with_fingerprints(
            with_conflicting_columns(documents(spark, texts), "anchors", "fingerprint")
        )
    )
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        3,
        9,
        10,
    ]
    assert len(rows[6].anchors) > 1
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_aligns_shared_passage_regardless_of_surrounding_text(spark):
    passage = text(1, 600)
    pairs = [
        (f"{text(2, 200)} {passage}", f"{text(3, 50)} {passage} {text(4, 150)}"),
        (passage,) * 2,
        (passage, None),
    ]
    pairs_df = make_df(
        spark,
        "doc_id int, text string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    pairs_df = with_fingerprints(
        with_fingerprints(pairs_df), text_column="other", prefix="other_"
    )
    columns = alias_columns(
        near=jaccard_similarity("anchor_set", "other_anchor_set"),
        at=align_anchors("anchors", "other_anchors"),
    )
    shifted, identical, unrelated = collect_sorted_by_id(
        pairs_df.select("doc_id", *columns)
    )
    assert (shifted.near, identical.near, unrelated.near) == (
        pytest.approx(0.6, abs=0.05),
        1,
        0,
    )
    assert (shifted.at.shift, identical.at.shift, unrelated.at) == (-150, 0, None)
    assert 200 <= shifted.at.first < 204 and 790 < shifted.at.last <= 794
