"""Candidate generation for a set-similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). A bucket
of sets is partitioned by the token at one position of their MinHash signatures, so two sets land in
the same child bucket with probability equal to their similarity. Every bucket is split in two
independent ways, and the children are split recursively until they are small enough for brute-force
comparison. Enough independent runs are used to guarantee the target recall; they are processed
together, with one Spark job per level.

A child holding more than half of its parent is a dense cluster of similar sets, which further splits
would duplicate rather than separate. All of its members become candidates. As a result, no level has
more rows than the previous one, and the depth is logarithmic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tierwise.operators.components import local_connected_components
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

SIGNATURE_LENGTH = 128

# Bucket sizes at least halve at each level, so tables with fewer than 2**40 rows cannot exceed this depth.
_MAX_DEPTH = 40


def runs_for_recall(threshold: float, recall: float) -> int:
    """Return the runs needed for a pair at `threshold` to share a bucket at every depth with probability `recall`."""
    collision_prob = 1.0
    for _ in range(_MAX_DEPTH):
        collision_prob = 1 - (1 - threshold * collision_prob) ** 2
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def max_mismatches_for_recall(threshold: float, recall: float) -> int:
    """Return the signature mismatch count that a pair at `threshold` stays within with probability `recall`."""
    n = SIGNATURE_LENGTH
    cdf = accumulate(
        math.comb(n, k) * (1 - threshold) ** k * threshold ** (n - k) for k in range(n)
    )
    return sum(prob < recall for prob in cdf)


def find_candidate_links(
    signatures: DataFrame, threshold: float, recall: float, max_bucket_size: int
) -> DataFrame:
    """Return candidate edges (`a`, `b`) between the rows of `signatures` (`node`, `signature`), a few per node.

    Two nodes with similarity at or above `threshold` are connected, directly or transitively, with probability
    at least `recall`. The false negative budget is split evenly between bucketing and signature comparison.
    """
    step_recall = (1 + recall) / 2
    runs = explode(
        sequence(
            lit(0).cast("bigint"), lit(runs_for_recall(threshold, step_recall) - 1)
        )
    )
    roots = signatures.select(
        "node", "signature", runs.alias("path"), lit(math.inf).alias("size")
    )
    # Most sets land in singleton buckets after one split, so drop those before joining the signatures back.
    first_level = _drop_singleton_buckets(_split_buckets(roots).drop("signature")).join(
        signatures.select("node", "signature"), "node"
    )

    is_small = col("size") <= max_bucket_size
    is_dense = col("size") > col("parent_size") / 2
    levels = [checkpoint(first_level)]
    while not (to_split := levels[-1].where(~is_small & ~is_dense)).isEmpty():
        levels.append(
            checkpoint(
                _drop_singleton_buckets(
                    _split_buckets(_exclude_used_position(to_split))
                )
            )
        )
    buckets = reduce(DataFrame.unionByName, levels)

    compare = partial(
        _compare_within_buckets,
        most_mismatches=max_mismatches_for_recall(threshold, step_recall),
    )
    small_buckets = (
        buckets.where(is_small)
        .groupBy("path")
        .agg(collect_list(struct("node", "signature")).alias("members"))
    )
    dense_edges = buckets.where(~is_small & is_dense).select(
        col("node").alias("a"), col("first").alias("b")
    )
    return (
        small_buckets.select("members")
        .mapInArrow(compare, "a bigint, b bigint")
        .union(dense_edges)
        .distinct()
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to two child buckets, using its tokens at two positions derived from the bucket's path."""
    pair_index = pmod("path", floor(size("signature") / 2)).cast("int")
    return members.withColumn(
        "position", explode(array(2 * pair_index, 2 * pair_index + 1))
    ).select(
        "node",
        "signature",
        "position",
        xxhash64("path", "position", get("signature", col("position"))).alias("path"),
        col("size").cast("double").alias("parent_size"),
    )


def _exclude_used_position(members: DataFrame) -> DataFrame:
    """Remove the signature position that formed the bucket. All members agree on it, so it must not be reused."""
    return members.withColumn(
        "signature",
        F.filter("signature", lambda _, position: position != col("position")),
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets, and add each remaining bucket's `size` and minimum node (`first`) to its members."""
    bucket_stats = members.groupBy("path").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    return salted_join(members, bucket_stats.where("size > 1"), ["path"], "inner")


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], most_mismatches: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise in each small bucket, and link each member to its component's minimum node."""
    for batch in batches:
        members = batch["members"].flatten()
        offsets = batch["members"].offsets.to_numpy()
        nodes = members.field("node").to_numpy()
        signatures = members.field("signature")
        roots = nodes.copy()
        for start, end in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0]):
            node_order = np.argsort(nodes[start:end])
            tokens = (
                signatures[start:end]
                .flatten()
                .to_numpy()
                .reshape(end - start, -1)[node_order]
            )
            is_similar = (
                np.count_nonzero(tokens[:, None] != tokens, axis=2) <= most_mismatches
            )
            roots[start + node_order] = nodes[start + node_order][
                local_connected_components(*np.nonzero(is_similar), end - start)
            ]
        is_non_root = roots != nodes
        yield pa.record_batch({"a": nodes[is_non_root], "b": roots[is_non_root]})
