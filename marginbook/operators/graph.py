"""Graph algorithms over document links that converge in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor reruns only
one task. Intermediate outputs are deleted once the result is written.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.operators.joins import join_skewed_lookup
from marginbook.sources.workspace import keeping_only_result, materialize


@keeping_only_result
def trace_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by following `node` to `parent` links until reaching a node with no parent.

    Returns `node`, `root` and `depth`; the last two are null for nodes in or leading into a cycle. Uses pointer
    jumping: each iteration points a node at its ancestor's ancestor. If an iteration resolves no new nodes, the
    remaining nodes have no root and the loop stops.
    """
    links = materialize(
        parents.select(
            "node", *alias_columns(root="parent", depth=F.lit(1), arrived=F.lit(False))
        )
    )
    unresolved_count = None
    while unresolved_count != 0:
        next_hops = links.select(
            *alias_columns(
                root="node",
                next_root="root",
                next_depth="depth",
                next_arrived="arrived",
            )
        )
        updated_links = join_skewed_lookup(
            links.filter("NOT arrived"), next_hops, ["root"], identity="node"
        ).select(
            "node",
            *alias_columns(
                root=F.coalesce("next_root", "root"),
                depth=F.col("depth").cast("bigint") + F.zeroifnull("next_depth"),
                arrived=F.coalesce("next_arrived", F.lit(True)),
            ),
        )
        links = materialize(updated_links.unionByName(links.filter("arrived")))
        previous_count = unresolved_count
        unresolved_count = links.filter("NOT arrived").count()
        if unresolved_count == previous_count:
            break
    return links.select(
        "node",
        *(
            F.when(F.col("arrived"), F.col(name)).alias(name)
            for name in ("root", "depth")
        ),
    )


@keeping_only_result
def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each node with the smallest node in its component, given undirected (`node`, `other`) edges.

    Returns `node` and `component`. Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each
    iteration merges every node into the nearby node with the lowest hash and relabels the edges, until no edges
    remain. The hash seed is fixed per iteration, so task retries are deterministic.
    """
    levels = []
    while not levels or not edges.isEmpty():
        local_roots = materialize(
            _find_local_roots(edges, len(levels), edges_per_chunk)
        )
        levels.append(local_roots)
        edges = materialize(_contract_edges(edges, local_roots))

    labels = levels.pop()
    for local_roots in reversed(levels):
        root_labels = labels.select(*alias_columns(leader="node", final="leader"))
        joined_df = join_skewed_lookup(
            local_roots, root_labels, ["leader"], identity="node"
        )
        labels = joined_df.select("node", F.coalesce("final", "leader").alias("leader"))
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_skewed_lookup(
        labels, component_ids, ["leader"], "inner", "node"
    ).select("node", "component")


def _contract_edges(edges: DataFrame, local_roots: DataFrame) -> DataFrame:
    other_roots = local_roots.select(
        *alias_columns(other="node", other_leader="leader")
    )
    labeled_edges = join_skewed_lookup(edges, local_roots, ["node"], "inner", "other")
    labeled_edges = join_skewed_lookup(
        labeled_edges, other_roots, ["other"], "inner", "node", sample_from=edges
    )
    return (
        labeled_edges.filter(F.col("leader") != F.col("other_leader"))
        .select(
            *alias_columns(
                node=F.greatest("leader", "other_leader"),
                other=F.least("leader", "other_leader"),
            )
        )
        .distinct()
    )


def _find_local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within a chunk of edges.

    Searching a whole chunk, rather than only direct neighbors, eliminates most iterations.
    """

    # Nested so they are serialized with the task and executors do not need this package installed.
    def find_chunk_roots(chunk: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array(chunk["node"].chunks + chunk["other"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate([chunk["node_hash"], chunk["other_hash"]])
        hash_order = np.argsort(hashes, kind="stable")
        left, right = np.split(np.argsort(hash_order)[codes], 2)
        parent = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        return pa.table(
            {"node": nodes.take(hash_order), "leader": nodes.take(hash_order[parent])}
        )

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield from find_chunk_roots(pa.Table.from_batches(chunk)).to_batches()
                chunk, num_edges = [], 0
        if num_edges:
            yield from find_chunk_roots(pa.Table.from_batches(chunk)).to_batches()

    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    node_type = edges.schema["node"].dataType.simpleString()
    candidate_roots = hashed_edges.mapInArrow(
        find_partition_roots, f"node {node_type}, leader {node_type}"
    )
    return candidate_roots.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )
