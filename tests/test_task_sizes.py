"""Tests that larger event logs are processed in more shuffle partitions rather than larger ones."""

from __future__ import annotations

import re

from tests.support import get_physical_plan, collect_sorted_rows
from tierwise.analytics import activity, rule_studies
from tierwise.runtime import session_settings


def assert_shuffles_scale_with_events(spark, operator):
    user_expr = "IF(id % 10 = 0, 'shared', string(nullif(id % 97, 1))) AS user_id"
    events = spark.range(4000).selectExpr(
        user_expr, "timestamp_millis(id * 60000) AS event_timestamp"
    )
    expected = collect_sorted_rows(operator(events))
    with session_settings(spark, {"spark.tierwise.eventsPerTask": "100"}):
        result = operator(events)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(user_id#\d+, (\d+)\)", get_physical_plan(result)
    )
    assert partition_counts and min(map(int, partition_counts)) >= 40
    assert collect_sorted_rows(result) == expected


def test_rule_comparison_partitions_scale_with_event_count(spark):
    assert_shuffles_scale_with_events(spark, rule_studies.compare_session_rules)


def test_user_day_summary_partitions_scale_with_event_count(spark):
    assert_shuffles_scale_with_events(spark, activity.summarise_user_days)
