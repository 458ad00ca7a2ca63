"""Tests comparing named queries with the reference SQL defined in their modules."""

from __future__ import annotations

import math
import sys

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tierwise.plans import named_queries

QUERIES = named_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, side_by_side, folders, name, tables):
    def check_query(spark, name, tables):
        result_df = QUERIES[name](spark, folders[tables])
        plan = get_physical_plan(result_df)
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert_matches_sql(result_df, SQL_BY_QUERY[name], folders[tables])

    side_by_side(request.node, check_query)


@pytest.mark.parametrize(
    "name",
    [
        "local_day_cohort_distribution",
        "csv_file_validation",
        "tier_at_erasure_request",
        "linked_person_tiers",
    ],
)
def test_query_matches_reference_sql_when_lookup_is_too_large_to_broadcast(
    spark, folders, no_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, folders["odd"]), SQL_BY_QUERY[name], folders["odd"]
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_estimates_and_models_handle_small_or_empty_input(
    request, side_by_side, folders, name, tables
):
    def check_query(spark, name, tables):
        rows = QUERIES[name](spark, folders[tables]).toArrow().to_pylist()
        assert not any(
            isinstance(value, float) and math.isnan(value)
            for row in rows
            for value in row.values()
        )
        assert rows or tables == "empty"

    side_by_side(request.node, check_query)
