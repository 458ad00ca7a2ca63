"""Identity resolution: treat ids that belong to the same person as one user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tierwise.columns import EVENT_TIME, TIER, USER
from tierwise.operators.busy_users import (
    skewed_users_from_estimates,
    estimate_event_counts,
)
from tierwise.operators.components import connected_components
from tierwise.operators.joins import null_safe_join, lookup_join
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import user_totals
from tierwise.rules import DEFAULT_TIER_RULE, TierRule

PERSON = "person_id"


def resolve_persons(links: DataFrame) -> DataFrame:
    """Map every id in `links` to a person id: the smallest id in its connected component.

    `group_size` is the person's number of ids. A link to null connects nothing, but its non-null id is kept.
    """
    id_columns = (USER, "linked_user_id")
    edges = links.select(
        coalesce(*id_columns).alias("a"), coalesce(*reversed(id_columns)).alias("b")
    ).dropna()
    members = connected_components(edges)
    persons = members.groupBy("component").agg(
        F.min("node").alias(PERSON), count("*").alias("group_size")
    )
    return lookup_join(members, persons, ["component"], "inner").select(
        col("node").alias(USER), PERSON, "group_size"
    )


def compute_person_tiers(
    events: DataFrame, persons: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Compute totals and tier per person by sessionizing the merged events of all their ids.

    `persons` is the result of `resolve_persons`; an unmapped id is treated as a separate person. `ids`
    counts the person's ids that have events.
    """
    valid_events = events.where(col(EVENT_TIME).isNotNull()).select(USER, EVENT_TIME)
    mapping = persons.select(USER, PERSON)
    person_id = coalesce(PERSON, USER).alias(USER)
    person_events = lookup_join(valid_events, mapping, [USER]).select(
        person_id, EVENT_TIME
    )
    skew_predicate = skewed_users_from_estimates(
        estimate_event_counts(valid_events)
        .join(mapping, USER, "left")
        .select(person_id, "events")
    )
    totals = user_totals(
        sessionize(person_events, rule.span_hours, busy=skew_predicate), rule
    )
    id_counts = (
        valid_events.select(USER)
        .distinct()
        .join(mapping, USER, "left")
        .groupBy(person_id)
        .agg(count("*").alias("ids"))
    )
    return null_safe_join(totals, id_counts, [USER]).select(
        col(USER).alias(PERSON), "ids", "sessions", "hours", TIER
    )
