"""Count exact similarity links within neighbourhoods of candidate texts, minimising pairwise comparisons.

The number of links in a group of near duplicates is quadratic in its size, so links are counted rather
than enumerated. A neighbourhood's *centroid* is the set of majority shingles in a small sample of its
members. Texts within half the maximum distance of the centroid form its *core*; by the triangle inequality
they are all linked and need no comparison. The choice of centroid affects performance, not the result.

1. In a *tight* neighbourhood the non-core texts fit in a few blocks. Comparing them with all members
   takes time linear in the neighbourhood size.
2. A *loose* neighbourhood, such as pages sharing a template, is split into components connected by rare
   shingles. Each component gets its own centroid, and most are tight.
3. In components that are still loose, such as a long chain of revisions, texts are compared only within
   rare-shingle buckets, using one representative for texts that differ only in, say, a serial number.

Each member row has a `node`, its `text`, its exact duplicate count (`copies`) and its neighbourhood id
(`component`), which is the id of one of the neighbourhood's nodes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.frames import Arrays, apply_arrow_udf, expand_struct
from tierwise.llm.rare_shingles import RareShingles
from tierwise.llm.shingles import jaccard, majority_shingles, compute_shingles
from tierwise.llm.texts import unpack_lists
from tierwise.llm.tiles import SimilarityConfig, block_counts, compare_in_tiles
from tierwise.operators.components import connected_components
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

_VOTERS = 9
_TIGHT = "outer_blocks <= 4"
_MEMBER = ["component", "node", "copies", "core", "text"]


def compute_exact_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return rows of a `node`, a `leader` in its class and a partial `links` count; sum by node for the total."""
    links, loose_members = _link_tight_neighbourhoods(members, config)
    if loose_members is not None:
        split_links, loose_members = _link_tight_neighbourhoods(
            _split_neighbourhoods(loose_members, config), config
        )
        links = links.union(split_links)
    if loose_members is not None:
        links = links.union(_link_by_shared_shingles(loose_members, config))
    return checkpoint(links.where("links > 0"))


def _link_tight_neighbourhoods(
    members: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links in tight neighbourhoods and the members of loose ones (None if there are none)."""
    flag_core = partial(
        _flag_core_members, width=config.width, threshold=(1 + config.threshold) / 2
    )
    members = expand_struct(
        _with_centroid(members, config),
        apply_arrow_udf(flag_core, "core boolean", "text", "centre"),
    )
    members = checkpoint(members.select(*_MEMBER))
    component_stats = _compute_component_stats(members, config)
    members_with_stats = salted_join(members, component_stats, ["component"], "inner")
    tight_members = members_with_stats.where(_TIGHT)
    links = compare_in_tiles(tight_members, config).union(
        _count_core_links(tight_members)
    )
    if component_stats.where(f"NOT {_TIGHT}").isEmpty():
        return links, None
    return links, checkpoint(members_with_stats.where(f"NOT {_TIGHT}").select(*_MEMBER))


def _split_neighbourhoods(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split neighbourhoods into components that no link can cross, dropping isolated texts."""
    buckets = RareShingles(_with_centroid(members, config), config).meeting_places()
    edges = buckets.select(col("node").alias("a"), explode("places").alias("b")).where(
        "a != b"
    )
    components = connected_components(checkpoint(edges))
    return checkpoint(
        members.drop("component", "core").join(components.hint("shuffle_hash"), "node")
    )


def _link_by_shared_shingles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count links by comparing representative texts within each bucket.

    Each pair is counted once: in the centroid's bucket if both are in it, otherwise in their lowest shared bucket.
    """
    rare_shingles = RareShingles(_with_centroid(members, config), config)
    groups = rare_shingles.twins()
    is_representative = col("node") == col("stand_in")
    group_weights = groups.where(is_representative).select(
        "node", col("weight").alias("copies")
    )
    representatives = checkpoint(
        members.select(col("component").alias("centre"), "node", "core", "text").join(
            group_weights.join(rare_shingles.meeting_places(), "node").hint(
                "shuffle_hash"
            ),
            "node",
        )
    )
    bucketed = representatives.withColumn("component", explode("places"))
    bucketed = salted_join(
        bucketed, _compute_component_stats(bucketed, config), ["component"], "inner"
    )
    bucket = col("component")
    centroid_bucket = col("centre")
    prior_buckets = F.filter(
        "places",
        lambda other: (bucket != centroid_bucket)
        & ((other == centroid_bucket) | (other < bucket)),
    )
    links = checkpoint(
        compare_in_tiles(bucketed, config, prior_buckets)
        .union(_count_core_links(bucketed))
        .where("links > 0")
    )

    link_totals = links.groupBy(col("node").alias("stand_in")).agg(
        F.sum("links").alias("links")
    )
    inherited_links = when(~is_representative, col("links"))
    intra_group_links = when(col("twins_linked"), col("weight") - col("copies"))
    group_members = salted_join(
        groups.where("weight > copies"), link_totals, ["stand_in"]
    )
    return links.union(
        group_members.select(
            "node",
            "stand_in",
            zeroifnull(inherited_links) + zeroifnull(intra_group_links),
        )
    )


def _with_centroid(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    sample_bucket = pmod(xxhash64("node"), lit(_VOTERS))
    sampled_nodes = members.groupBy("component", sample_bucket).agg(
        F.min("node").alias("node")
    )
    samples = members.join(sampled_nodes.select("node"), "node").groupBy("component")
    centroid = apply_arrow_udf(
        partial(_compute_centroids, width=config.width), "centre binary", "texts"
    )
    centroids = expand_struct(
        samples.agg(collect_list("text").alias("texts")), centroid
    ).drop("texts")
    return salted_join(members, centroids, ["component"], "inner")


def _compute_component_stats(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    is_core = col("core")
    return checkpoint(
        members.groupBy("component").agg(
            F.min(when(is_core, col("node"))).alias("core_leader"),
            F.sum(when(is_core, col("copies"))).alias("core_copies"),
            *block_counts(config),
        )
    )


def _count_core_links(members_with_stats: DataFrame) -> DataFrame:
    return members_with_stats.where("core").select(
        "node", "core_leader", col("core_copies") - col("copies")
    )


def _compute_centroids(voters: pa.ListArray, width: int) -> Arrays:
    shingles = compute_shingles(voters.flatten(), width)
    ends = np.cumsum(voters.value_lengths()).tolist()
    return {
        "centre": [
            majority_shingles([shingles[row] for row in range(*bounds)]).tobytes()
            for bounds in pairwise([0, *ends])
        ]
    }


def _flag_core_members(
    texts: pa.Array, centres: pa.Array, width: int, threshold: float
) -> Arrays:
    shingles, centres = compute_shingles(texts, width), unpack_lists(centres, np.uint64)
    return {
        "core": [
            jaccard(shingles[row], centres[row]) >= threshold
            for row in range(len(shingles))
        ]
    }
