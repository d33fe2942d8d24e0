"""Tests for root tracing and connected components against naive reference results."""

import random

from marginbook.operators.graph import connected_components, trace_roots
from tests.support import make_df, settings


def test_trace_roots_handles_long_chains_stars_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 70)}
    star = dict.fromkeys(range(101, 160), 100)
    cycles = {200: 201, 201: 200, 202: 200, 203: 202, 210: 211, 211: 212, 212: 210}
    parents_df = make_df(spark, "node int, parent int", (chain | star | cycles).items())
    expected = (
        {n: (0, n) for n in chain}
        | dict.fromkeys(star, (100, 1))
        | dict.fromkeys(cycles, (None, None))
    )
    assert {
        node: (root, depth) for node, root, depth in trace_roots(parents_df).collect()
    } == expected


def test_finds_connected_components_spanning_multiple_chunks(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 120)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(301, 340)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    rng.shuffle(edges)
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    edges_df = make_df(spark, "node int, other int", edges).repartition(12)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert (
            dict(connected_components(edges_df, edges_per_chunk=8).collect())
            == component_ids
        )
