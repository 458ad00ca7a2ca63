"""Identity resolution queries for people with multiple user IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics.identity import compute_person_tiers, resolve_persons
from tierwise.plans.common_sql import EVENTS_SQL, sessions_sql
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import load_table, save_table


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each linked user ID to a person ID, write the mapping and read it back."""
    return save_table(
        resolve_persons(load_table(spark, data_dir, "user_links")),
        new_scratch_path(spark, "persons"),
    )


LINKED_USER_GROUPS_SQL = """
    WITH RECURSIVE
    edges AS (
        SELECT user_id AS a, linked_user_id AS b FROM user_links
        UNION SELECT linked_user_id, user_id FROM user_links),
    reach AS (
        SELECT a AS user_id, a AS other FROM edges WHERE a IS NOT NULL
        UNION
        SELECT user_id, b FROM reach JOIN edges ON other = a WHERE b IS NOT NULL)
    SELECT user_id, min(other) AS person_id, count(*) AS group_size FROM reach GROUP BY ALL"""


def linked_person_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's totals and tier after merging the events of all their linked IDs."""
    return compute_person_tiers(
        load_table(spark, data_dir, "user_events"), linked_user_groups(spark, data_dir)
    )


_PERSON_EVENTS = f"""
    SELECT coalesce(person_id, v.user_id) AS user_id, v.user_id AS original, t, d
    FROM ({EVENTS_SQL}) v LEFT JOIN ({LINKED_USER_GROUPS_SQL}) p ON v.user_id = p.user_id"""
LINKED_PERSON_TIERS_SQL = f"""
    SELECT a.user_id AS person_id, ids, max(n) AS sessions, max(h) AS hours, arg_max(tier, s) AS cohort_status
    FROM ({sessions_sql(_PERSON_EVENTS)}) a
    JOIN (SELECT user_id, count(DISTINCT [original]) AS ids FROM ({_PERSON_EVENTS}) GROUP BY ALL) b
      ON a.user_id IS NOT DISTINCT FROM b.user_id
    GROUP BY ALL"""
