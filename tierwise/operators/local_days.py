"""Sessionization with day boundaries in each user's local time zone."""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from tierwise.columns import EVENT_TIME, USER
from tierwise.functions.clock import local_date, utc_date
from tierwise.operators.busy_users import find_skewed_users
from tierwise.operators.joins import lookup_join
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import with_tiers
from tierwise.rules import DEFAULT_TIER_RULE, TierRule

# IANA time zones that the JVM recognises only under another name.
_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


def label_local_sessions(
    events: DataFrame, accounts: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Label sessions like `label_sessions`, using dates in the account's `time_zone` (UTC if missing or invalid).

    Only the dates are local: spans and hours still measure elapsed time across DST transitions.
    """
    events_with_zone = lookup_join(
        events.select(USER, EVENT_TIME), valid_time_zones(accounts), [USER]
    )
    event_date = coalesce(
        local_date(EVENT_TIME, col("time_zone")), utc_date(EVENT_TIME)
    )
    return with_tiers(
        sessionize(
            events_with_zone, rule.span_hours, event_date, find_skewed_users(events)
        ),
        rule,
    )


def valid_time_zones(accounts: DataFrame) -> DataFrame:
    """Return the user and `time_zone` of accounts with an exact IANA name that Spark supports.

    Both checks are needed: Spark also accepts offsets and abbreviations such as '+05:30' or 'IST',
    and fails on IANA names that its JVM lacks.
    """
    is_supported = (
        concat(lit("2000-01-01 00:00:00 "), "time_zone")
        .try_cast("timestamp_ltz")
        .isNotNull()
    )
    return (
        accounts.select(USER, "time_zone")
        .where(_is_iana_name())
        .replace(_ZONE_ALIASES, subset="time_zone")
        .where(is_supported)
    )


@cache
def _is_iana_name() -> str:
    names = ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))
    return f"time_zone IN ({names})"
