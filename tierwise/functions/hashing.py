"""Deterministic pseudo-random values. Unlike `rand`, they are stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def hash_id(identifier: Column, seed: int = 0) -> Column:
    """Return a 64-bit hash of an ID, treating null and the empty string as distinct, valid IDs."""
    return xxhash64(lit(seed), identifier.isNull(), identifier)


def hash_to_unit_interval(identifier: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the ID and the seed."""
    return shiftrightunsigned(hash_id(identifier, seed), 11) / float(1 << 53)


def hash_to_integer(
    identifier: Column, seed: int, salt: str, upper_bound: int
) -> Column:
    """Hash an ID to a uniform integer in [0, upper_bound). Different salts give independent values."""
    return pmod(xxhash64(lit(seed), lit(salt), identifier), lit(upper_bound))
