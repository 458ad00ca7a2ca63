"""Approximate queries based on sketches or a sample of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import summaries
from tierwise.columns import TIER, USER
from tierwise.jobs.panel import write_panel
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import user_totals
from tierwise.plans.common_sql import EVENTS_SQL
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import load_table, save_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week, month and year from stored daily sketches."""
    sketches = summaries.build_daily_user_sketches(
        load_table(spark, data_dir, "user_events")
    )
    return summaries.estimate_active_users(
        save_table(sketches, new_scratch_path(spark, "daily-sketches"))
    )


def approx_monthly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of months from stored monthly sketches."""
    sketches = summaries.build_monthly_user_sketches(
        load_table(spark, data_dir, "user_events")
    )
    return summaries.estimate_overlaps(
        save_table(sketches, new_scratch_path(spark, "monthly-sketches"))
    )


def approx_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gap between a user's sessions, by tier."""
    return summaries.estimate_return_gap_quantiles(
        load_table(spark, data_dir, "user_events")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs with at least 1% of a month's events, to detect shared logins and data skew."""
    return summaries.find_heavy_hitters(load_table(spark, data_dir, "user_events"))


APPROX_HEAVY_USERS_SQL = f"""
    SELECT date_trunc('month', d)::DATE AS month_start, user_id, count(*) AS events,
           (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_events
    FROM ({EVENTS_SQL}) GROUP BY month_start, user_id QUALIFY events * 100 >= month_events"""


def user_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and tiers for a deterministic 10% user sample, from a stored copy of their full histories."""
    panel = write_panel(
        load_table(spark, data_dir, "user_events"), new_scratch_path(spark, "panel")
    )
    return user_totals(sessionize(panel)).select(USER, "sessions", "hours", TIER)
