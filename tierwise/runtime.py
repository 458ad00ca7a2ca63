"""Spark session setup, checkpointing, caching and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.folders import ManagedDirectory, directory_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNKNOWN_SIZE = 2**63 - 1

# Coalesce a checkpoint to this many on-disk bytes per task if it has several times more files than its size needs.
_BYTES_PER_TASK = 4 << 20
_EXCESS_FILES_FACTOR = 4

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for this library's jobs. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tierwise").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    The path comes from `spark.checkpoint.dir`. Only a local session may leave that unset and
    fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tierwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return ManagedDirectory(spark, get_shared_dir(spark), purpose).path


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    temp_dir = ManagedDirectory(spark, get_shared_dir(spark), purpose)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared directory, truncate its lineage and clean up its shuffle files."""
    get_shared_dir(frame.sparkSession)
    with session_settings(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The projection gives the checkpoint its own shuffles, so `frame` stays usable after the cleanup.
        checkpointed_df = frame.select("*").checkpoint()
    num_partitions = _target_partition_count(checkpointed_df)
    bounded_df = _with_bounded_size_estimate(checkpointed_df)
    return bounded_df.coalesce(num_partitions) if num_partitions else bounded_df


def _target_partition_count(checkpointed_df: DataFrame) -> int | None:
    """Return the coalesce target (at least one partition per core) for a checkpoint of many small files, else None.

    A union has the partitions of all its inputs, and every task that feeds a shuffle or Python has a fixed overhead.
    """
    spark = checkpointed_df.sparkSession
    rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
    num_cores = spark.sparkContext.defaultParallelism
    upper_bound = rdd.getNumPartitions() // _EXCESS_FILES_FACTOR
    if upper_bound <= num_cores:
        return None
    num_partitions = max(
        num_cores,
        directory_size_bytes(spark, rdd.getCheckpointFile().get()) // _BYTES_PER_TASK,
    )
    return num_partitions if num_partitions < upper_bound else None


def _with_bounded_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Return the checkpoint, dropping its size estimate if it exceeds Spark's value for "unknown".

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its inputs' estimates. In a
    chain of joins and checkpoints, the number of digits therefore doubles at each step until planning takes minutes.
    """
    scan = checkpointed_df._jdf.queryExecution().analyzed()
    if scan.stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed_df
    spark = checkpointed_df.sparkSession
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(scan.rdd(), scan.schema(), False),
        spark,
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across actions and unpersist it on exit. Blocks lost with an executor are recomputed."""
    # Without this, AQE cannot coalesce the small shuffle partitions of a cached DataFrame.
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
