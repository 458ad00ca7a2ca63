"""Parse CSV event files using each file's own header, and validate every line.

A file's first line is its header and must contain `user` and `event_timestamp` exactly once each, in
any order and with any other columns. Both readers return *parsed lines*: the file, `line_no`,
a `verdict`, the `user` and `event_timestamp` of valid (`good`) lines, and the raw text (`line`) of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from tierwise.columns import EVENT_TIME, PUBLISHED_USER, USER
from tierwise.functions.csv_text import parse_timestamp, split_line, unquote
from tierwise.operators.joins import fits_broadcast, lookup_join
from tierwise.runtime import checkpoint, new_scratch_path, session_settings
from tierwise.sources.events import RejectedInputError

# Validation verdicts for a file's header line.
HEADER = "header"
BAD_HEADER = "bad_header"

# Validation verdicts for data lines, in order of precedence.
UNREADABLE_FILE = "unreadable_file"
BLANK_LINE = "blank_line"
REPEATED_HEADER = "repeated_header"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
GOOD = "good"

# Verdicts that indicate possible data loss. Blank lines and repeated headers are safe to skip.
ERROR_VERDICTS = (BAD_HEADER, BAD_SHAPE, BAD_TIME)

# Read each file as a single split in its own task.
_WHOLE_FILE_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# The header and split tables are about as large as the file listing that Spark already holds, and the alternative
# to broadcasting them is shuffling all the text. By default this allows 320 MB, enough for over a million files.
_FILE_LIST_BROADCAST_FACTOR = 32
_MAX_BROADCAST_TASKS = 1_000_000


def parse_folder(
    spark: SparkSession, path: str | list[str], staging_path: str | None = None
) -> DataFrame:
    """Parse the lines of every file under one or more paths, recording the source path in `file`.

    After reading each file's header, the text is scanned once in parallel splits. Parsed lines are staged as
    Parquet at `staging_path` (by default in the shared directory), partitioned by the `good` flag.
    Line numbers are derived from per-split row counts, and only for queries that use them.
    """
    text = with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    with session_settings(spark, _WHOLE_FILE_READ_SETTINGS):
        first_lines = _first_row_per_partition(text).where("split = 0")
        headers = checkpoint(
            _with_header_layout(first_lines.select("file", col("line").alias("header")))
        )
    can_broadcast = (
        fits_broadcast(headers, _FILE_LIST_BROADCAST_FACTOR)
        and text.rdd.getNumPartitions() <= _MAX_BROADCAST_TASKS
    )
    maybe_broadcast = broadcast if can_broadcast else lambda df: df

    lines = text.withColumn("row_id", monotonically_increasing_id()).join(
        maybe_broadcast(headers), "file", "left"
    )
    parsed = _classify_lines(lines, ["file", "split", "row_id"])
    staging_path = staging_path or new_scratch_path(spark, "parsed-lines")
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        parsed.write.partitionBy("good").parquet(staging_path)
    staged = spark.read.schema(parsed.schema).parquet(staging_path)

    # Row IDs are consecutive within a split.
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("lines")
    split_offsets = (
        staged.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_row_id"))
        .select(
            "file", "split", (lines_before - col("first_row_id") + 1).alias("shift")
        )
    )
    with_offsets = staged.join(
        maybe_broadcast(split_offsets), ["file", "split"], "left"
    )
    return _mark_headers(
        with_offsets.withColumn("line_no", col("row_id") + col("shift")), "file", lit(1)
    )


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Select each `line` of a text source with its `file` path and `split` start offset."""
    return text.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def parse_line_table(lines: DataFrame) -> DataFrame:
    """Parse CSV files stored as rows of `file_id`, `line_no` and `line`.

    The row with the lowest `line_no` in each file is its header.
    """
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"), min_by("line", "line_no").alias("header")
    )
    lines = lookup_join(lines, checkpoint(_with_header_layout(headers)), ["file_id"])
    return _mark_headers(
        _classify_lines(lines, ["file_id", "line_no", "header_no"]),
        "file_id",
        col("header_no"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the file, `line_no`, `user` and `event_timestamp` of each valid line."""
    return parsed.where("good").drop("verdict", "line", "good")


def valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid lines in the event schema."""
    return valid_lines(parsed).select(col(PUBLISHED_USER).alias(USER), EVENT_TIME)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the file, `line_no`, `reason` and raw text of each data line that produced no event."""
    rejected = parsed.where(~col("good") & ~col("verdict").isin(HEADER, BAD_HEADER))
    return rejected.drop(PUBLISHED_USER, EVENT_TIME, "good").withColumnRenamed(
        "verdict", "reason"
    )


def require_no_parse_errors(parsed: DataFrame) -> None:
    """Raise RejectedInputError if any line would cause `validate_files` to reject its file."""
    error = parsed.where(~col("good") & col("verdict").isin(*ERROR_VERDICTS)).first()
    if error is not None:
        raise RejectedInputError(
            f"{error['verdict']} in line {error['line_no']} of {error[0]}: {error['line']!r}"
        )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its line counts by verdict and whether strict mode would accept it."""

    def count_lines(*verdicts: str) -> Column:
        return count_if(col("verdict").isin(*verdicts))

    return parsed.groupBy(parsed.columns[0]).agg(
        (count_lines(HEADER) == 1).alias("header_ok"),
        (count("*") - 1).alias("data_lines"),
        count_lines(BLANK_LINE).alias("blank_lines"),
        count_lines(REPEATED_HEADER).alias("repeated_headers"),
        count_lines(BAD_SHAPE).alias("bad_shape"),
        count_lines(BAD_TIME).alias("bad_time"),
        count_lines(GOOD).alias("good_lines"),
        (count_lines(GOOD) - count(col(PUBLISHED_USER))).alias("missing_users"),
        (count_lines(*ERROR_VERDICTS) == 0).alias("accepted"),
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Stop each task's scan after one row using a LocalLimit. The DataFrame API exposes only the global limit."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def _with_header_layout(headers: DataFrame) -> DataFrame:
    """Add each header's column count (`width`) and the two required columns' indexes, null if missing or duplicated."""
    names = col("names")

    def column_index(name: str) -> Column:
        appears_once = size(names) - size(array_remove(names, name)) == 1
        return when(appears_once, array_position(names, name).cast("int") - 1)

    return (
        headers.withColumn("names", transform(split_line(col("header")), unquote))
        .withColumns(
            {
                "width": size(names),
                "user_at": column_index(PUBLISHED_USER),
                "time_at": column_index(EVENT_TIME),
            }
        )
        .drop("names")
    )


def _classify_lines(lines: DataFrame, location_columns: list[str]) -> DataFrame:
    """Parse and validate every line as a data line, preserving `location_columns`."""
    line = col("line")
    fields = col("fields")
    event_time = col(EVENT_TIME)
    is_valid = col("good")
    verdict = (
        when(col("user_at").isNull() | col("time_at").isNull(), UNREADABLE_FILE)
        .when(line == "", BLANK_LINE)
        .when(line == col("header"), REPEATED_HEADER)
        .when(fields.isNull() | (size(fields) != col("width")), BAD_SHAPE)
        .when(event_time.isNull(), BAD_TIME)
        .otherwise(GOOD)
    )
    return (
        lines.withColumn("fields", split_line(line))
        .withColumns(
            {name: unquote(get(fields, f"{name}_at")) for name in ("user", "time")}
        )
        .withColumn(EVENT_TIME, parse_timestamp(col("time")))
        .withColumn("verdict", verdict)
        .withColumn("good", col("verdict") == GOOD)
        .select(
            *location_columns,
            "verdict",
            when(is_valid & (col("user") != ""), col("user")).alias(PUBLISHED_USER),
            when(is_valid, event_time).alias(EVENT_TIME),
            when(~is_valid, line).alias("line"),
            is_valid,
        )
    )


def _mark_headers(parsed: DataFrame, file_column: str, header_no: Column) -> DataFrame:
    header_verdict = when(col("verdict") == UNREADABLE_FILE, BAD_HEADER).otherwise(
        HEADER
    )
    verdict = when(col("line_no") == header_no, header_verdict).otherwise(
        col("verdict")
    )
    return parsed.select(
        file_column,
        "line_no",
        verdict.alias("verdict"),
        PUBLISHED_USER,
        EVENT_TIME,
        "line",
        "good",
    )
