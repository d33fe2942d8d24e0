"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import near_duplicates
from marginbook.llm.lsh_forest import LshForest
from marginbook.llm.near_duplicates import (
    SearchConfig,
    drop_near_duplicates,
    jaccard_join,
)
from marginbook.llm.shingles import Shingles
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_words,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows


def mutate_text(original_words, num_edits, seed):
    mutated = list(original_words)
    rng = random.Random(seed)
    for pos in rng.sample(range(len(mutated)), num_edits):
        mutated[pos] = f"edit{seed}"
    return " ".join(mutated)


def brute_force_clusters(texts):
    """Return the expected `(class_id, n_links)` for each text, assuming sequential IDs from 0."""
    token_lists = [words((value or "").lower()) for value in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for tokens in token_lists
    ]
    bit_index = {shingle: bit for bit, shingle in enumerate(set().union(*shingle_sets))}
    masks = [
        (sum(1 << bit_index[shingle] for shingle in shingles), len(shingles))
        for shingles in shingle_sets
    ]
    adjacency = [
        [
            n
            for n, (other, other_size) in enumerate(masks)
            if 9 * (mask & other).bit_count() >= 4 * (size + other_size)
        ]
        for mask, size in masks
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[n] for n in neighbors) for neighbors in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (cluster_id, len(neighbors) - 1)
        for cluster_id, neighbors in zip(cluster_ids, adjacency)
    ]


def run_jaccard_join(spark, texts, config):
    return [
        (row.class_id, row.n_links)
        for row in collect_sorted_by_id(jaccard_join(documents(spark, texts), config))
    ]


def test_minhash_agreement_approximates_jaccard_similarity():
    shingles = Shingles(
        pa.array(
            [
                " ".join(generate_random_words(0, 304)[:204]),
                " ".join(generate_random_words(0, 304)[100:]),
            ]
        ),
        5,
    )
    first, second = shingles.minhashes(4000, seed=0)
    assert [
        matrix.item() for matrix in shingles.overlaps(np.array([0]), np.array([1]))
    ] == [100, 300]
    assert (first == second).mean() == pytest.approx(1 / 3, abs=0.03)


def test_clusters_exact_duplicates_borderline_pairs_chains_and_edge_cases(spark):
    chain = generate_random_words(1, 400)
    long_doc = generate_random_words(2, 60_000)
    texts = [
        mutate_text(
            generate_random_words(seed // 4 + 10, 150), seed % 4 + seed % 3, seed
        )
        for seed in range(160)
    ]
    texts += [
        " ".join(chain[start : start + 94]) for start in (*range(0, 100, 10), 101)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        " ".join(long_doc),
        mutate_text(long_doc, 900, 0),
        *[text(3, 40)] * 70,
    ]
    assert run_jaccard_join(spark, texts, SearchConfig()) == brute_force_clusters(texts)


@pytest.mark.usefixtures("as_if_large")
def test_tiles_large_cluster_and_shortens_prefixes_until_all_pairs_are_found(
    spark, monkeypatch
):
    prefix_lengths = []
    original_nodes = near_duplicates.nodes
    monkeypatch.setattr(
        near_duplicates,
        "nodes",
        lambda tries, prefix: prefix_lengths.append(prefix)
        or original_nodes(tries, prefix),
    )
    texts = [
        mutate_text(generate_random_words(0, 200), seed % 4, seed)
        for seed in range(150)
    ] + [text(seed, 30) for seed in range(40)]
    config = SearchConfig(recall=0.999, forest=LshForest(trees=24), block_bytes=60_000)
    assert run_jaccard_join(spark, texts, config) == brute_force_clusters(texts)
    assert len(prefix_lengths) == 2 and prefix_lengths[0] == 6 > prefix_lengths[1] > 2


@pytest.fixture
def visits(monkeypatch):
    """Record the number of document-to-tile assignments in each search pass."""
    counts = []
    original_in_tiles = near_duplicates.in_tiles

    def in_tiles_spy(texts):
        counts.append(original_in_tiles(texts).count())
        return original_in_tiles(texts)

    monkeypatch.setattr(near_duplicates, "in_tiles", in_tiles_spy)
    return counts


def test_resolves_dense_cluster_without_pairwise_comparison(spark, visits):
    texts = [
        mutate_text(generate_random_words(0, 200), 1, seed) for seed in range(300)
    ] + [mutate_text(generate_random_words(0, 200), 4, 300)]
    assert run_jaccard_join(
        spark, texts, SearchConfig(recall=0.99, block_bytes=40_000)
    ) == brute_force_clusters(texts)
    assert max(visits) < 1.1 * len(texts)


def test_keeps_one_document_per_cluster_for_loosely_similar_texts(spark):
    texts = [
        mutate_text(generate_random_words(0, 200), seed % 7, seed)
        for seed in range(1, 150)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, texts), SearchConfig(block_bytes=60_000)
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == sorted(
        {cluster_id for cluster_id, _ in brute_force_clusters(texts)}
    )


def test_deduplicates_cluster_exceeding_distance_bound_without_comparing_all_blocks(
    spark, visits
):
    texts = [mutate_text(generate_random_words(0, 250), 3, seed) for seed in range(800)]
    deduped_df = drop_near_duplicates(
        documents(spark, texts), SearchConfig(recall=0.99, block_bytes=400_000)
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == sorted(
        {cluster_id for cluster_id, _ in brute_force_clusters(texts)}
    )
    assert max(visits) < 2 * len(texts)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    base = generate_random_words(0, 100)
    rows = [
        (7, mutate_text(base, 1, 0), "x"),
        (7, mutate_text(base, 1, 0), "x"),
        (9, " ".join(base), None),
    ]
    rows += [
        (None, " ".join(base[1:]), "x"),
        (None, text(1, 9), "x"),
        (7, text(2, 9), "x"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "digest", "keeper", "class_id"
    )
    assert collect_sorted_rows(
        jaccard_join(docs).select("doc_id", "class_id", "n_links", "digest")
    ) == [
        (*row, "mine")
        for row in [
            (None, None, 0),
            (None, 7, 3),
            (7, 7, 0),
            (7, 7, 3),
            (7, 7, 3),
            (9, 7, 3),
        ]
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.text for row in deduped_df.collect()) == sorted(
        rows[i][1] for i in (0, 4, 5)
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_empty_and_single_document_inputs(spark, texts):
    assert run_jaccard_join(spark, texts, SearchConfig()) == brute_force_clusters(texts)
    assert [
        row.text for row in drop_near_duplicates(documents(spark, texts)).collect()
    ] == texts


def test_rejects_config_with_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="too few trees"):
        SearchConfig(threshold=0.1, forest=LshForest(trees=4))
