"""Expressions that assign, rank and validate tier labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    nullif,
    quote,
    raise_error,
    when,
)

from tierwise.rules import ACTIVE, ENGAGED, POWER, TIERS, ULTRA, TierRule


def assign_tier(sessions: Column, hours: Column, rule: TierRule) -> Column:
    """Assign a tier from session and hour totals. Sessions take precedence, so a user can skip the engaged tier."""
    return assign_tier_by_thresholds(
        sessions, hours, rule.engaged_hours, rule.power_sessions, rule.ultra_sessions
    )


def assign_tier_by_thresholds(
    sessions: Column,
    hours: Column,
    engaged_hours: Column | int,
    power_sessions: Column | int,
    ultra_sessions: Column | int,
) -> Column:
    """Assign a tier as in `assign_tier`, using thresholds that may vary by row."""
    return (
        when(sessions >= ultra_sessions, ULTRA)
        .when(sessions >= power_sessions, POWER)
        .when(hours >= engaged_hours, ENGAGED)
        .otherwise(ACTIVE)
    )


def is_valid_tier(label: Column) -> Column:
    """Check whether a label exactly matches one of the four tiers. Return false for null."""
    return label.isNotNull() & label.isin(*TIERS)


def tier_rank(label: Column) -> Column:
    """Return a tier's rank from 1 (lowest) to 4 (highest), or null for an invalid label."""
    return nullif(array_position(lit(list(TIERS)), label), lit(0))


def validate_tier(label: Column) -> Column:
    """Return the label unchanged, failing the job at evaluation time if it is not a valid tier."""
    message = concat(lit("unknown tier label: "), coalesce(quote(label), lit("null")))
    return when(is_valid_tier(label), label).otherwise(raise_error(message))
