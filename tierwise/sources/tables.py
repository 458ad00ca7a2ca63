"""Read and write partitioned and unpartitioned Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, monotonically_increasing_id
from pyspark.sql.types import DateType, StructType

from tierwise.columns import USER
from tierwise.operators.running import running_sums
from tierwise.runtime import checkpoint, session_settings, working_folder
from tierwise.sources.folders import ensure_directory, glob_paths, path_exists

# File open overhead dominates when writing many small files, so keep AQE from coalescing small shuffle partitions.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# The data is mostly timestamps, which Spark writes by default as 12-byte INT96 values that Snappy compresses poorly.
# Parquet v2 data pages use delta encoding for INT64 timestamps.
COMPACT_PARQUET_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

# Each task writes up to this many partitions concurrently before falling back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Files are only splittable at row group boundaries, so smaller row groups allow more read parallelism.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}

# Schema of Spark's binaryFile source, which only opens files when `content` is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_WRITES = 8

# Commit marker for a `RollingTable` version. Spark ignores paths whose names start with an underscore.
_BATCH_MARKER_PREFIX = "_written-by-batch-"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `frame` and return a DataFrame backed by the written files."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def working_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` as temporary Parquet files that are deleted when the context exits.

    Unlike a checkpoint, the files support column pruning and reads on all cores, even if `frame` has few partitions.
    """
    spark = frame.sparkSession
    with working_folder(spark, "working-table") as temp_dir:
        with session_settings(spark, COMPACT_PARQUET_SETTINGS):
            frame.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(temp_dir)
        yield spark.read.schema(frame.schema).parquet(temp_dir)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_struct = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if path_exists(spark, path)
        else empty_table(spark, schema)
    )


def distinct_values(frame: DataFrame, *partition_columns: str) -> set:
    """Collect the distinct values (tuples for multiple columns) of low-cardinality columns, such as dates."""
    rows = frame.select(*partition_columns).distinct().collect()
    return {tuple(row) if len(row) > 1 else row[0] for row in rows}


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition `df` so each key is written in parallel to the fewest files of at most `rows_per_file` rows."""
    indexed_df = checkpoint(
        df.withColumns({"_place": monotonically_increasing_id(), "_rows": lit(1)})
    )
    offsets_df = running_sums(
        indexed_df, list(keys), "_place", ["_rows"], block_width=1 << 20
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return offsets_df.repartition(
        num_tasks, *keys, floor(col("_rows_before") / rows_per_file)
    ).select(*df.columns)


class PartitionedTable:
    """A Parquet table with Hive-style partitioning on date or integer columns.

    A partition is identified by its value, or by a tuple of values. An unpartitioned table has the
    single partition `()`. Data with no other copy should be overwritten through a `Journal`,
    since an interrupted overwrite can lose a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *partition_columns: str,
    ):
        self.spark = spark
        self.path = path
        self.partition_columns = partition_columns
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def partitions(self) -> set:
        """Return the partitions that have a directory in storage."""
        pattern = "/".join(f"{name}=*" for name in self.partition_columns)
        return set(map(self.partition_in, glob_paths(self.spark, self.path, pattern)))

    def existing(self, dirs: set[str]) -> list[str]:
        """Return the partition `dirs` that exist, listing only the table root and their top-level directories."""
        top_col, *nested_cols = self.partition_columns
        matches = {path.split("/")[0] for path in dirs} & set(
            glob_paths(self.spark, self.path, f"{top_col}=*")
        )
        if matches and nested_cols:
            matches = dirs.intersection(self._below(matches, ""))
        return sorted(matches)

    def with_many_files(self, partitions: Collection, min_files: int) -> list:
        """Return the `partitions` that have at least `min_files` data files."""
        files = self._below(
            {self.folder_of(partition).split("/")[0] for partition in partitions},
            "part-*",
        )
        file_counts = Counter(file.rpartition("/")[0] for file in files)
        return [
            partition
            for partition in partitions
            if file_counts[self.folder_of(partition)] >= min_files
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        return self._load("parquet", self.schema, partitions).select(*self.schema.names)

    def files(self, partitions: Collection | None = None) -> DataFrame:
        """Return the size in bytes (`length`) and partition values of each data file."""
        return self._load("binaryFile", self._listing_schema(), partitions).select(
            "length", *self.partition_columns
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df` to the table, optionally rebalancing it by the partition columns first."""
        self._write(self.gathered(df) if rebalance else self._ordered(df), "append")

    def update(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        If `rows_per_file` is set, write the fewest files within that limit, each sorted by user. Otherwise write
        `df` as is: rows returned by `gathered` or read from the table are already sorted and are not sorted again.
        """
        if rows_per_file:
            df = self._ordered(
                repartition_for_write(df, self.partition_columns, rows_per_file)
            )
        with session_settings(
            df.sparkSession, {} if rows_per_file else _CONCURRENT_WRITER_SETTINGS
        ):
            self._write(
                df,
                "overwrite",
                partitionOverwriteMode="dynamic",
                maxRecordsPerFile=str(rows_per_file),
            )

    def clear(self, partitions: Collection) -> None:
        """Truncate the given partitions."""
        empty_df = empty_table(self.spark, self.schema)
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            list(pool.map(lambda partition: self.put(partition, empty_df), partitions))

    def put(self, partition: object, df: DataFrame) -> DataFrame:
        """Overwrite one partition with `df` and return a DataFrame backed by the written files."""
        return save_table(
            df.drop(*self.partition_columns), f"{self.path}/{self.folder_of(partition)}"
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort `df` for writing, keeping each small partition in one task and splitting large ones."""
        return self._ordered(df.hint("rebalance", *self.partition_columns))

    def folder_of(self, partition: object) -> str:
        """Return a partition's directory, relative to the table root."""
        values = partition if isinstance(partition, tuple) else (partition,)
        partition_spec = zip(self.partition_columns, values)
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in partition_spec
        )

    def partition_in(self, partition_dir: str) -> object:
        """Parse partition values from a relative directory path. The inverse of `folder_of`."""
        values = []
        for name, raw_value in (
            segment.split("=") for segment in partition_dir.split("/")
        ):
            parse = (
                dt.date.fromisoformat
                if isinstance(self.schema[name].dataType, DateType)
                else int
            )
            values.append(None if raw_value == _NULL_PARTITION else parse(raw_value))
        return tuple(values) if len(values) > 1 else values[0]

    def _below(self, top_dirs: set[str], file_glob: str) -> list[str]:
        """List the partition directories under `top_dirs`, or their files matching `file_glob` if it is non-empty."""
        segments = [f"{name}=*" for name in self.partition_columns]
        if segments:
            segments[0] = f"{{{','.join(top_dirs)}}}"
        return (
            glob_paths(
                self.spark, self.path, "/".join([*segments, file_glob]).rstrip("/")
            )
            if top_dirs
            else []
        )

    def _listing_schema(self) -> StructType:
        file_schema = StructType.fromDDL(FILE_LISTING_SCHEMA)
        return StructType(
            [*file_schema, *(self.schema[name] for name in self.partition_columns)]
        )

    def _load(
        self, file_format: str, schema: StructType, partitions: Collection | None
    ) -> DataFrame:
        if partitions is None or not self.partition_columns:
            paths = [self.path] if path_exists(self.spark, self.path) else []
        else:
            paths = [
                f"{self.path}/{subdir}"
                for subdir in self.existing(set(map(self.folder_of, partitions)))
            ]
        if not paths:
            return empty_table(self.spark, schema)
        # Cap partition discovery parallelism, since by default Spark launches one listing task per directory.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores},
        ):
            return self.spark.read.load(paths, file_format, schema, basePath=self.path)

    def _ordered(self, df: DataFrame) -> DataFrame:
        """Sort by user within partitions so Parquet statistics enable data skipping for user lookups."""
        return (
            df.sortWithinPartitions(*self.partition_columns, USER)
            if USER in df.columns
            else df
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        with session_settings(
            df.sparkSession, SMALL_PARTITION_SETTINGS | COMPACT_PARQUET_SETTINGS
        ):
            df.write.partitionBy(*self.partition_columns).mode(mode).options(
                **options
            ).parquet(self.path)


@dataclass(frozen=True)
class RollingTable:
    """A double-buffered Parquet table that each batch rewrites from the previous version.

    Writes alternate between two directories, so the version being read is never overwritten. The
    latest batch can therefore be replayed, whether or not it committed.
    """

    spark: SparkSession
    path: str
    schema: str | StructType

    def before(self, batch_id: int) -> DataFrame:
        """Read the latest version committed before `batch_id`, or return an empty DataFrame if there is none."""
        path = self._folder_before(batch_id)
        return (
            self.spark.read.schema(self.schema).parquet(path)
            if path
            else empty_table(self.spark, self.schema)
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Commit `df` as the version for `batch_id` and return a DataFrame backed by the written files."""
        dir_a, dir_b = self._folders()
        target_dir = dir_b if self._folder_before(batch_id) == dir_a else dir_a
        saved_df = save_table(df, target_dir)
        ensure_directory(self.spark, f"{target_dir}/{_BATCH_MARKER_PREFIX}{batch_id}")
        return saved_df

    def _folders(self) -> tuple[str, str]:
        return f"{self.path}/a", f"{self.path}/b"

    def _folder_before(self, batch_id: int) -> str | None:
        version_dirs = {
            int(marker.removeprefix(_BATCH_MARKER_PREFIX)): version_dir
            for version_dir in self._folders()
            for marker in glob_paths(
                self.spark, version_dir, f"{_BATCH_MARKER_PREFIX}*"
            )
        }
        return version_dirs.get(
            max(
                (version for version in version_dirs if version < batch_id),
                default=None,
            )
        )
