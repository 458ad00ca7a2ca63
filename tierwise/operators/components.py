"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks the nodes randomly, assigns every node its lowest-ranked candidate as leader, and
rewrites the edges to connect leaders. The graph shrinks by a constant fraction per iteration in
expectation, so long chains take logarithmically many iterations, each cheaper than the last.

A node's candidates are its neighbours and any other nodes reachable within a bounded chunk of edges
in one task. This avoids a long tail of tiny iterations, and means a high-degree node shuffles one
row per chunk rather than one per edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tierwise.operators.joins import lookup_join
from tierwise.runtime import checkpoint


def connected_components(edges: DataFrame, chunk_edges: int = 200_000) -> DataFrame:
    """Return the `component` of each `node`, given undirected, non-null edges (`a`, `b`).

    A component is identified by one of its nodes. A self-loop only adds its node to the graph.
    """
    leader_mappings = [checkpoint(_choose_leaders(edges, 0, chunk_edges))]
    while edge_count := (
        edges := checkpoint(_contract_edges(edges, leader_mappings[-1]))
    ).count():
        coalesced_edges = edges.coalesce(math.ceil(edge_count / chunk_edges))
        leader_mappings.append(
            checkpoint(
                _choose_leaders(coalesced_edges, len(leader_mappings), chunk_edges)
            )
        )
        if edge_count <= chunk_edges:
            # All edges fit in one chunk, so no edges remain between its leaders.
            break

    resolved = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = resolved.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        joined = lookup_join(leaders, final_leaders, ["leader"])
        resolved = checkpoint(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return resolved.withColumnRenamed("leader", "component")


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in the component of each node 0, 1, ..., given in-memory edges (`a`, `b`)."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _choose_leaders(edges: DataFrame, iteration: int, chunk_edges: int) -> DataFrame:
    id_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *(
            xxhash64(lit(iteration), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ),
    )
    proposals = ranked.mapInArrow(
        partial(_propose_leaders_per_chunk, chunk_edges=chunk_edges),
        f"node {id_type}, leader {id_type}, rank bigint",
    )
    return proposals.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_edges = edges.where(col("a") != col("b"))
    return leader_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propose_leaders_per_chunk(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        pending = (
            batch_table if pending is None else pa.concat_tables([pending, batch_table])
        )
        while len(pending) >= chunk_edges:
            yield _propose_leaders(pending.slice(0, chunk_edges))
            pending = pending.slice(chunk_edges)
    if pending is not None and len(pending):
        yield _propose_leaders(pending)


def _propose_leaders(chunk: pa.Table) -> pa.RecordBatch:
    """Return the lowest-ranked node reachable from each node within a chunk of edges."""
    endpoints = pa.concat_arrays(
        [*chunk["a"].chunks, *chunk["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate(
        [chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()]
    )

    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    leaders = rank_order[local_connected_components(a, b, len(nodes))]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(leaders),
            "rank": ranks[leaders],
        }
    )
