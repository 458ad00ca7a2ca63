"""Hash-bucket a store by user, so that updating a few users rewrites only a small part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tierwise.columns import DATE, USER
from tierwise.sources.folders import read_text_file, write_text_file
from tierwise.sources.tables import PartitionedTable, distinct_values

BUCKET = "bucket"

# Bucket count for a new store. Defaults to one bucket per eight cluster cores.
BUCKETS_SETTING = "spark.tierwise.userBuckets"


class UserBuckets:
    """User hash buckets for the store at `root`. The bucket count is fixed on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._note = f"{root}/_buckets"

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column to `df` by hashing the user ID."""
        if not (count := read_text_file(self._spark, self._note)):
            count = self._spark.conf.get(
                BUCKETS_SETTING,
                str(max(self._spark.sparkContext.defaultParallelism // 8, 1)),
            )
            write_text_file(self._spark, self._note, count)
        return df.withColumn(
            BUCKET,
            pmod(xxhash64(col(USER).cast("string")), lit(int(count))).cast("int"),
        )


def partitions_for_users(table: PartitionedTable, users: DataFrame) -> set[tuple]:
    """Return the (date, bucket) partitions of `table` that may contain `users`, which must have a `bucket` column."""
    buckets = distinct_values(users, BUCKET)
    return {(date, bucket) for date, bucket in table.partitions() if bucket in buckets}


def partitions_since(
    table: PartitionedTable, bucket_dates: DataFrame, lookback_days: int = 0
) -> set[tuple]:
    """Return `table` partitions for each bucket in `bucket_dates`, from its earliest date minus `lookback_days` on."""
    min_dates = dict(bucket_dates.groupBy(BUCKET).agg(F.min(DATE)).collect())
    candidates = (
        (date, bucket) for date, bucket in table.partitions() if bucket in min_dates
    )
    return {
        (date, bucket)
        for date, bucket in candidates
        if (min_dates[bucket] - date).days <= lookback_days
    }
