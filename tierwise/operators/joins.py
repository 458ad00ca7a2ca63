"""Null-safe equi-joins that handle skewed join keys."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DatetimeType,
    NumericType,
    StringType,
)

from tierwise.functions.names import column, quoted

# Number of hash slots used to detect hot keys. Bounds the rows collected to the driver.
NUM_HASH_SLOTS = 65_536

# Maximum number of 64-bit cells in a Bloom filter, and of values in a pushed-down IN predicate.
_MAX_BLOOM_CELLS = 1 << 21
_MAX_PUSHDOWN_VALUES = 100

# This many keys per cell gives a Bloom filter false positive rate of about 4%.
_KEYS_PER_BLOOM_CELL = 8

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8

# Spark cannot hash maps or variants at any nesting depth, so salts use only columns of these types.
_HASHABLE_TYPES = (BinaryType, DatetimeType, NumericType, StringType)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join skewed `facts` to a `lookup` with few rows per key. Either side may be any size.

    Estimating the lookup's size runs a job, so checkpoint it if it is expensive to compute. It is
    broadcast if it is within the session's broadcast threshold; otherwise the hot keys are salted.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    num_shards: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of `facts`.

    A preliminary job counts the rows of `facts` per key hash slot. A slot larger than a quarter of an
    average shuffle partition is split into shards: each fact row goes to one shard, and each lookup
    row is replicated to all of them. Other rows are not replicated. If the hot keys are already
    known, pass `num_shards` as an expression on the keys to skip that job.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
    if num_shards is None and (num_shards := _shards_per_key(facts, keys)) is None:
        return null_safe_join(facts, lookup, keys, how)
    # Include the partition ID to spread exact duplicates, which would otherwise get the same salt.
    hashable_columns = [
        column(field.name)
        for field in facts.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    left = facts.withColumn(
        "_shard", pmod(xxhash64(spark_partition_id(), *hashable_columns), num_shards)
    )
    right = lookup.withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    return null_safe_join(left, right, [*keys, "_shard"], how).drop("_shard")


def bloom_prefilter(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Return the `facts` whose keys are in `lookup`, plus some false positives, without shuffling `facts`.

    The Bloom filter's size is bounded, so this can precede a join of any size.
    If `lookup_count` is given, the filter is sized for that many rows.
    """
    return facts.join(
        *_build_bloom_filter(
            lookup,
            keys,
            (
                _MAX_BLOOM_CELLS
                if lookup_count is None
                else _bloom_cell_count(lookup_count)
            ),
        ),
        "semi",
    )


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into possible matches with `lookup` and definite non-matches, shuffling neither."""
    cells, might_match = _build_bloom_filter(
        lookup, keys, _bloom_cell_count(lookup.count())
    )
    return facts.join(cells, might_match, "semi"), facts.join(
        cells, might_match, "anti"
    )


def selective_semi_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a semi-join whose cost scales with `lookup` rather than `facts`.

    `lookup` is read several times. If it has few rows, a predicate on the first key is also pushed
    down to the scan of `facts`.
    """
    lookup = lookup.select(*keys)
    key_values = [row[0] for row in lookup.take(_MAX_PUSHDOWN_VALUES + 1)]
    if can_push_down := len(key_values) <= _MAX_PUSHDOWN_VALUES:
        key_filter = column(keys[0]).isin(list(set(key_values) - {None}))
        facts = facts.where(
            key_filter | column(keys[0]).isNull() if None in key_values else key_filter
        )
    if can_push_down or fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, "left_semi")
    # A Bloom filter must be collected, and saves little unless `facts` outnumber the lookup rows shuffled anyway.
    if (fact_count := facts.count()) > 2 * (lookup_count := lookup.count()):
        # Enlarge the filter for very large `facts`, so there are fewer false positives than lookup rows.
        facts = bloom_prefilter(
            facts, lookup, keys, max(lookup_count, fact_count // 20)
        )
    return salted_join(facts, lookup, keys, "left_semi")


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Measure `frame`: is it within `allowance` times `spark.sql.autoBroadcastJoinThreshold`?"""
    max_bytes = multiplier * _get_broadcast_threshold(df.sparkSession)
    if max_bytes <= 0:
        return False
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            return False
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _bloom_cell_count(num_keys: int) -> int:
    return min(num_keys // _KEYS_PER_BLOOM_CELL + 1, _MAX_BLOOM_CELLS)


def _build_bloom_filter(
    lookup: DataFrame, keys: list[str], num_cells: int
) -> tuple[DataFrame, Column]:
    """Return the non-empty cells of a Bloom filter and the join condition that tests membership."""
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    cell_index = expr(f"pmod({hash_sql}, {num_cells})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    index_col = f"_cell_of_{keys[0]}"
    bits_col = f"_bits_of_{keys[0]}"
    cells = lookup.groupBy(cell_index.alias(index_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    return broadcast(cells), (cell_index == column(index_col)) & (
        bitmask.bitwiseAND(column(bits_col)) == bitmask
    )


def _shards_per_key(facts: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for each key's shard count (a power of two), or None if no key is hot."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_sql = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {NUM_HASH_SLOTS})"
    slots, row_counts = (
        values.to_numpy()
        for values in facts.groupBy(expr(slot_sql)).count().toArrow().columns
    )
    shard_counts = 2 ** np.ceil(
        np.log2(
            row_counts
            * min(4 * num_partitions, NUM_HASH_SLOTS // 2)
            / max(row_counts.sum(), 1)
        )
    )
    cases = [
        f"WHEN {slot_sql} IN ({', '.join(map(str, sorted(slots[shard_counts == num_shards])))}) THEN {num_shards:.0f}"
        for num_shards in np.unique(shard_counts[shard_counts > 1])
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
