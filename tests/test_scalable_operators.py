"""Tests that joins, running aggregates and connected components match reference results and spread work across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import collect_list, repeat, sort_array, spark_partition_id

from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    work_done,
)
from tierwise.operators.components import connected_components
from tierwise.operators.joins import (
    fits_broadcast,
    null_safe_join,
    lookup_join,
    selective_semi_join,
    salted_join,
)
from tierwise.operators.running import as_of, running_maxima, running_sums
from tierwise.runtime import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = (
        ["hot"] * 300
        + [None] * 200
        + ["hot and unmatched"] * 200
        + [f"k{n}" for n in range(100)]
        + [""]
    )
    facts_df = create_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, fact int"
    )
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k5", 4), ("unused", 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        salted_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(null_safe_join(facts_df, lookup_df, ["key"], how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    facts_df = spark.range(0, 96_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(96_000).selectExpr("id AS key", "id AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = collect_sorted_rows(
            salted_join(facts_df, lookup_df, ["key"], "inner")
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert (
        sum(size for size, in partition_sizes) == 96_000
        and max(partition_sizes)[0] < 96_000 / 4
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    narrow_df = spark.range(10).selectExpr("id AS key", "'x' AS value")
    wide_df = narrow_df.withColumn("value", repeat("value", 1000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
        facts_df = spark.range(1000).selectExpr("id % 3 AS key")
        assert "_shard" not in get_physical_plan(
            lookup_join(facts_df, narrow_df, ["key"])
        )
        assert "_shard" in get_physical_plan(lookup_join(facts_df, wide_df, ["key"]))


def test_semi_join_filters_most_unmatched_rows_before_shuffle(
    spark, no_broadcast, tmp_path
):
    facts_df, keys_df = (
        spark.range(0, 50_000, step).selectExpr("nullif(id, 0) AS key")
        for step in (1, 100)
    )
    with work_done(spark, tmp_path) as metrics:
        assert collect_sorted_rows(
            selective_semi_join(facts_df, keys_df, ["key"])
        ) == collect_sorted_rows(keys_df)
    assert 0 < metrics["rows_shuffled"] < 10 * 500


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    left_df = create_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_df(spark, [(None, 3), ("", 4)], "key string, y int")
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "full")) == [
        (None, 1, 3),
        ("", None, 4),
        ("a", 2, None),
    ]


@pytest.mark.parametrize(
    ("operator", "plain"),
    [(running_sums, sum), (running_maxima, lambda values: max(values, default=None))],
)
def test_running_aggregates_carry_across_blocks(spark, operator, plain):
    rng = random.Random(2)
    amounts = [None, *range(-9, 9)]
    rows = [
        (key, position, rng.choice(amounts))
        for key in (None, "a")
        for position in rng.sample(range(-200, 200), 90)
    ]

    def get_values_before(key, cutoff):
        return [
            value
            for row_key, position, value in rows
            if row_key == key and position < cutoff and value is not None
        ]

    result_df = operator(
        create_df(spark, rows, "key string, at int, v int"),
        ["key"],
        "at",
        ["v"],
        block_width=7,
    )
    expected = sort_rows(
        (
            key,
            position,
            plain(get_values_before(key, position)),
            plain(get_values_before(key, 999)),
        )
        for key, position, _ in rows
    )
    assert (
        collect_sorted_rows(result_df, "key", "at", "v_before", "v_overall") == expected
    )


def test_as_of_returns_latest_record_at_or_before_each_lookup_time(spark):
    history_df = create_df(
        spark,
        [("a", 10, 1), ("a", 10, 1), ("a", 5_000_000, 2), (None, 0, 7)],
        "key string, ms long, v int",
    )
    probe_rows = [
        ("a", 9),
        ("a", 10),
        ("a", 10),
        ("a", 4_999_999),
        ("a", 10**10),
        (None, 3),
        ("b", 50),
    ]
    result_df = as_of(
        create_df(spark, probe_rows, "key string, ms long"), history_df, ["key"], "ms"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, 7),
        ("a", 9, None),
        ("a", 10, 1),
        ("a", 4_999_999, 1),
        ("a", 10**10, 2),
        ("b", 50, None),
    ]


@pytest.mark.parametrize("chunk_edges", [5, 200_000])
def test_connected_components_of_chains_stars_and_cycles(spark, chunk_edges):
    subgraphs = [
        [(f"chain {n}", f"chain {n + 1}") for n in range(300)],
        [("hub", f"spoke {n}") for n in range(200)],
        [("a", "b"), ("b", "c"), ("c", "a"), ("b", "a")],
        [("a\0", "b\0")],
        [("", "")],
    ]
    edges = [edge for subgraph in subgraphs for edge in subgraph]
    random.Random(3).shuffle(edges)
    components_df = connected_components(
        create_df(spark, edges, "a string, b string"), chunk_edges
    )
    actual = collect_sorted_rows(
        components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == sort_rows(
        [sorted({node for edge in subgraph for node in edge})] for subgraph in subgraphs
    )


def test_semi_join_broadcasts_minimal_filter_only_when_selective(spark, no_broadcast):
    facts_df, dense_keys_df, sparse_keys_df = (
        spark.range(0, 16_000, step).selectExpr("nullif(id, 0) AS key")
        for step in (1, 2, 20)
    )
    plain_join_df, prefiltered_join_df = (
        selective_semi_join(facts_df, keys_df, ["key"])
        for keys_df in (dense_keys_df, sparse_keys_df)
    )
    assert "Broadcast" not in get_physical_plan(
        plain_join_df
    ) and ", 101)" in get_physical_plan(prefiltered_join_df)
    assert collect_sorted_rows(plain_join_df) == collect_sorted_rows(
        dense_keys_df
    ) and collect_sorted_rows(prefiltered_join_df) == collect_sorted_rows(
        sparse_keys_df
    )
