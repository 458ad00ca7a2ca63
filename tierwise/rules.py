"""Engagement tiers and the settings for sessionization and tier assignment."""

from __future__ import annotations

from dataclasses import dataclass

# Tier labels from lowest to highest, each mapped to its user count column in reports.
TIER_COLUMNS = {
    "AU": "active_user",
    "EU": "engaged_user",
    "PU": "power_user",
    "UPU": "ultra_power_user",
}
TIERS = tuple(TIER_COLUMNS)
ACTIVE, ENGAGED, POWER, ULTRA = TIERS


def checked_span(span_hours: int) -> int:
    """Validate that the session span is at least one hour and return it."""
    if span_hours < 1:
        raise ValueError(f"a session span must be at least 1 hour, not {span_hours}")
    return span_hours


@dataclass(frozen=True)
class TierRule:
    """Thresholds for sessionizing events and assigning tiers.

    Attributes:
        span_hours: An event at least this many hours after a session's start begins a new session.
        engaged_hours: Minimum lifetime session hours for the engaged tier.
        power_sessions: Minimum session count for the power tier, regardless of hours.
        ultra_sessions: Minimum session count for the ultra power tier.
        lookback_days: Trailing window for counting sessions towards the two power tiers; None means lifetime.
    """

    span_hours: int = 5
    engaged_hours: int = 5
    power_sessions: int = 40
    ultra_sessions: int = 100
    lookback_days: int | None = None

    def __post_init__(self) -> None:
        checked_span(self.span_hours)
        if self.lookback_days is not None and self.lookback_days < 1:
            raise ValueError(
                f"lookback_days must be at least 1 or None, not {self.lookback_days}"
            )

    def require_lifetime(self) -> None:
        """Raise ValueError if a lookback is set, so jobs that track only lifetime totals do not silently ignore it."""
        if self.lookback_days is not None:
            raise ValueError(
                "this job keeps lifetime totals only; use a rule without lookback_days"
            )


DEFAULT_TIER_RULE = TierRule()
TRAILING_30_DAY_RULE = TierRule(lookback_days=30)
