"""Prune candidate pairs among loosely similar texts using their rare shingles.

Implements the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). A text's prefix holds its rarest
shingles, more than a similar text could be missing, so the prefixes of two similar texts must overlap.
The shingles of a group's centre sort last and share one key, so only shingles outside it are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tierwise.llm.frames import Arrays, apply_arrow_udf, expand_struct
from tierwise.llm.shingles import compute_shingles
from tierwise.llm.texts import unpack_lists
from tierwise.llm.tiles import SimilarityConfig
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

_PROFILE_SCHEMA = "size int, checksum bigint, extras array<bigint>"
_SHINGLE_KEYS = ["component", "shingle"]


class RareShingles:
    """Index of the shingles that members (`component`, `node`, `copies`, `core`, `text`) have outside their `centre`."""

    def __init__(self, members_df: DataFrame, config: SimilarityConfig):
        self._threshold = config.threshold
        profile = apply_arrow_udf(
            partial(_compute_shingle_profiles, width=config.width),
            _PROFILE_SCHEMA,
            "text",
            "centre",
        )
        self._profiles = checkpoint(
            expand_struct(members_df, profile).drop("text", "centre")
        )
        self._extras = self._profiles.select(
            "component", "node", "core", explode("extras").alias("shingle")
        )
        agg_exprs = (
            count("*").alias("holders"),
            F.min("node").alias("first"),
            bool_or("core").alias("in_core"),
        )
        self._holders = self._extras.groupBy(*_SHINGLE_KEYS).agg(*agg_exprs)

    def meeting_places(self) -> DataFrame:
        """Return each `node`'s blocking keys (`places`). Linked nodes share a key, so a node with none has no links.

        A shingle's key is the smallest node that contains it. The centre and all shingles found in core
        members use the component id instead, so core members need only that key.
        """
        blocking_key = when(col("in_core"), col("component")).otherwise(col("first"))
        shared_shingles_df = checkpoint(
            self._holders.where("holders > 1").select(
                *_SHINGLE_KEYS, "holders", blocking_key.alias("place")
            )
        )
        keys_by_frequency_df = (
            salted_join(
                self._extras.where("NOT core"),
                shared_shingles_df,
                _SHINGLE_KEYS,
                "inner",
            )
            .groupBy("node")
            .agg(
                sort_array(collect_list(struct("holders", "shingle", "place")))[
                    "place"
                ].alias("shared")
            )
        )
        shared_keys = coalesce("shared", array())
        prefix_length = col("size") - floor(self._threshold * col("size")) + 1
        shared_prefix_length = greatest(
            prefix_length - (size("extras") - size(shared_keys)), lit(0)
        ).cast("int")
        non_core_keys = array_distinct(
            F.slice(
                array_append(shared_keys, col("component")), 1, shared_prefix_length
            )
        )
        blocking_keys = when(col("core"), array("component")).otherwise(non_core_keys)
        return self._profiles.join(keys_by_frequency_df, "node", "left").select(
            "node", blocking_keys.alias("places")
        )

    def twins(self) -> DataFrame:
        """Group equivalent nodes so that only one representative per group needs to be compared.

        Nodes are equivalent if they differ only in shingles unique to each, such as those around a serial
        number, and have the same number of them. They are therefore equally similar to every other text.

        Returns each `node` and its `copies`, with its group's representative (`stand_in`), total copies
        (`weight`) and whether similarity within the group meets the threshold (`twins_linked`).
        """
        unique_stats_df = (
            self._holders.where("holders = 1")
            .groupBy(col("first").alias("node"))
            .agg(count("*").alias("unique"), bit_xor("shingle").alias("of_unique"))
        )
        signatures_df = checkpoint(
            self._profiles.join(unique_stats_df, "node", "left").select(
                *("component", "node", "copies", "size"),
                zeroifnull("unique").alias("unique"),
                col("checksum").bitwiseXOR(zeroifnull("of_unique")).alias("of_shared"),
            )
        )
        group_keys = ["component", "of_shared", "unique"]
        groups_df = signatures_df.groupBy(*group_keys).agg(
            F.min("node").alias("stand_in"), F.sum("copies").alias("weight")
        )
        similarity = (col("size") - col("unique")) / (col("size") + col("unique"))
        return checkpoint(
            salted_join(signatures_df, groups_df, group_keys, "inner").select(
                "node",
                "copies",
                "stand_in",
                "weight",
                (similarity >= self._threshold).alias("twins_linked"),
            )
        )


def _compute_shingle_profiles(texts: pa.Array, centres: pa.Array, width: int) -> Arrays:
    shingles, centres = compute_shingles(texts, width), unpack_lists(centres, np.int64)
    shingle_sets = [
        np.unique(shingles[row].view(np.int64)) for row in range(len(shingles))
    ]
    return {
        "size": [len(shingle_set) for shingle_set in shingle_sets],
        "checksum": [
            np.bitwise_xor.reduce(shingle_set) for shingle_set in shingle_sets
        ],
        "extras": [
            np.setdiff1d(shingle_set, centres[row], assume_unique=True)
            for row, shingle_set in enumerate(shingle_sets)
        ],
    }
