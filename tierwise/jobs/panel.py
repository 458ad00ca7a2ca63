"""Deterministic user-level sampling, for testing tier logic on a fraction of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierwise.columns import USER
from tierwise.functions.hashing import hash_to_unit_interval
from tierwise.sources.tables import save_table


def sample_events_by_user(
    event_log: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample users with probability `share` and return all of their events.

    Sampling rows would shorten sessions and lower tiers; sampling users preserves both. Selection
    depends only on the user ID and the seed, so a larger sample is a superset of a smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    return event_log.where(hash_to_unit_interval(col(USER), seed) < share)


def write_panel(
    event_log: DataFrame, path: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write the result of `sample_events_by_user` to `path` and return the saved table."""
    return save_table(sample_events_by_user(event_log, share, seed), path)
