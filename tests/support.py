"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as 'sf0.001'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str | None) -> dt.datetime | None:
    """Parse an ISO string as a UTC datetime. Time-only strings default to the date 2020-03-02."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if "-" in text else f"2020-03-02 {text}")


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema. Naive datetimes are treated as UTC."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. Naive datetimes are treated as UTC."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create an events DataFrame from (user_id, event_timestamp) tuples, with an optional third received_at value."""
    received_at_ddl = ", received_at timestamp" if rows and len(rows[0]) == 3 else ""
    return create_df(
        spark, rows, f"user_id string, event_timestamp timestamp{received_at_ddl}"
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps converted to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in _strip_timezones(result).columns))
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession, scratch: Path) -> Iterator[Counter]:
    """Collect event log metrics for jobs run in the block: `text_lines`, non-text `rows_read` and `rows_shuffled`."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = Counter()
    log_dir = Path(tempfile.mkdtemp(prefix="_events-", dir=scratch))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_text().splitlines():
        if '"SparkListenerStageCompleted"' in line:
            stage_metrics = {
                accumulator["Name"]: accumulator["Value"]
                for accumulator in json.loads(line)["Stage Info"]["Accumulables"]
            }
            input_metric = "text_lines" if "Scan text" in line else "rows_read"
            metrics[input_metric] += stage_metrics.get(
                "internal.metrics.input.recordsRead", 0
            )
            metrics["rows_shuffled"] += stage_metrics.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )


def read_data_files(data_dir: Path) -> dict[str, bytes]:
    """Return the contents of every data file under `data_dir`, keyed by relative path."""
    return {
        str(path.relative_to(data_dir)): path.read_bytes()
        for path in sorted(data_dir.rglob("part-*"))
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the SQL output, ignoring row order."""
    actual = _strip_timezones(result.toArrow())
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
