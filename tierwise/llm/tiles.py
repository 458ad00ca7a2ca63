"""Exact pairwise text similarity within a group, using matrix products over tiles sized to fit one task.

Each member row has a `component`, a `node`, its `text` and a `copies` count. Members marked `core`
need not be compared with each other; *outer* (non-core) members are compared with their entire group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tierwise.llm.shingles import jaccard_matrix, overlap_matrix, compute_shingles
from tierwise.llm.texts import RaggedArray
from tierwise.operators.components import local_connected_components

_BLOCK_BYTES = 2 << 20


class SimilarityConfig(NamedTuple):
    """Shingle width in words, minimum similarity for linking texts, and maximum average texts per block."""

    width: int
    threshold: float
    block_texts: int


def block_counts(config: SimilarityConfig) -> list[Column]:
    """Return aggregate expressions for the number of `core_blocks` and `outer_blocks` a group needs."""
    size_fraction = least(octet_length("text") / _BLOCK_BYTES, lit(1))
    is_core = col("core")
    block_fraction = greatest(size_fraction, lit(1 / config.block_texts))
    conditions = {"core_blocks": is_core, "outer_blocks": ~is_core}
    return [
        ceil(F.sum(when(condition, block_fraction).otherwise(0))).alias(name)
        for name, condition in conditions.items()
    ]


def compare_in_tiles(
    members: DataFrame, config: SimilarityConfig, prior_groups: Column | None = None
) -> DataFrame:
    """Return rows with a `node`, a `leader` node it is connected to and a partial count of its `links`.

    `members` must include each group's `block_counts`. For overlapping groups, `prior_groups` lists a
    member's earlier groups, so that pairs sharing one are not counted twice.
    """
    is_core = col("core")
    outer_blocks = col("outer_blocks")
    node_hash = xxhash64("node")
    block = when(is_core, outer_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, outer_blocks)
    )
    last_paired_block = (
        when(is_core, outer_blocks).otherwise(outer_blocks + col("core_blocks")) - 1
    )
    prior_groups = (array() if prior_groups is None else prior_groups).cast(
        "array<bigint>"
    )
    tiles = (
        members.where(outer_blocks > 0)
        .withColumns({"block": block, "met_in": prior_groups})
        .withColumn(
            "opponent", explode(sequence(lit(0).cast("bigint"), last_paired_block))
        )
        .withColumns(
            {"low": least("block", "opponent"), "high": greatest("block", "opponent")}
        )
        .select("component", "low", "high", "block", "node", "copies", "text", "met_in")
        .groupBy("component", "low", "high")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, config)

    return tiles.applyInArrow(compare_tile, "node bigint, leader bigint, links bigint")


def _find_links_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare texts across the tile's two blocks, or within the block if there is only one."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    similarities = jaccard_matrix(
        compute_shingles(tile["text"], config.width), left, right
    )
    adjacency = (similarities >= config.threshold) & (left[:, None] != right)
    prior_groups = tile["met_in"].combine_chunks()
    if len(group_ids := prior_groups.flatten().to_numpy()):
        adjacency &= (
            overlap_matrix(
                RaggedArray.of_sizes(group_ids, prior_groups.value_lengths()),
                left,
                right,
            )[0]
            == 0
        )

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    left_matches, right_matches = np.nonzero(adjacency)
    representatives = nodes[
        local_connected_components(left[left_matches], right[right_matches], len(nodes))
    ]
    return pa.table({"node": nodes, "leader": representatives, "links": link_counts})
