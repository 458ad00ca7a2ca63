"""Tests that intermediate results are stored only in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tierwise.plans import named_queries
from tierwise.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    new_scratch_path,
    session_settings,
    get_shared_dir,
)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )
    scratch_paths = {Path(new_scratch_path(spark, "trial")) for _ in range(2)}
    assert len(scratch_paths) == 2 and {path.parent for path in scratch_paths} == {
        checkpoint_dir
    }


def test_cluster_without_shared_directory_raises_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_spark)


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "2",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


@pytest.mark.parametrize("name", ["event_session_tagging", "linked_person_tiers"])
def test_result_is_recoverable_after_losing_shuffle_output_and_cached_blocks(
    spark, folders, no_broadcast, name
):
    result_df = named_queries()[name](spark, folders["odd"])
    expected = collect_sorted_rows(result_df)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)
    assert collect_sorted_rows(result_df) == expected


def test_size_estimates_stay_bounded_across_chained_joins_and_checkpoints(spark):
    df = spark.range(5).selectExpr("id", "1L AS total")
    for _ in range(8):
        joined_df = df.join(df.toDF("id", "other"), "id")
        df = checkpoint(joined_df.selectExpr("id", "total + other AS total"))
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert collect_sorted_rows(df) == [(row_id, 2**8) for row_id in range(5)]


def test_checkpoint_coalesces_small_files_to_one_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = checkpoint(spark.range(1000, numPartitions=10 * num_cores))
    assert df.rdd.getNumPartitions() == num_cores and collect_sorted_rows(df) == [
        (row_id,) for row_id in range(1000)
    ]
