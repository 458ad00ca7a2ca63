"""Running sums, running maxima and as-of lookups over series too long for one task.

A plain window sends a whole series to one task. Here each series is split into blocks by position.
Blocks are scanned in parallel, and only one summary row per block goes through the window that
aggregates across blocks. Positions must be integers and unique within a series, so a block never
has more than `block_width` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from tierwise.functions.clock import MINUTE_MS, time_bucket

TIME_BLOCK_MS = 15 * MINUTE_MS


def running_sums(
    frame: DataFrame,
    keys: list[str],
    position: str,
    values: list[str],
    block_width: int,
) -> DataFrame:
    """Add `<value>_before`, the sum over preceding positions (0 if none), and `<value>_overall`."""

    def add(prior_blocks_sum: Column, within_block_sum: Column) -> Column:
        return coalesce(prior_blocks_sum, lit(0)) + coalesce(within_block_sum, lit(0))

    return _running_aggregate(frame, keys, position, values, block_width, F.sum, add)


def running_maxima(
    frame: DataFrame,
    keys: list[str],
    position: str,
    values: list[str],
    block_width: int,
) -> DataFrame:
    """Add `<value>_before`, the maximum over preceding positions (null if none), and `<value>_overall`."""
    return _running_aggregate(
        frame, keys, position, values, block_width, F.max, greatest
    )


def as_of(
    probes: DataFrame, history: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Look up the latest value of each `history` value column at or before each distinct probe.

    Both DataFrames must contain `keys` and `time_col` (epoch milliseconds). Values must be
    non-decreasing over time, like timestamps and running totals. They are null before the first
    history row.
    """
    values = [name for name in history.columns if name not in (*keys, time_col)]
    points = (
        history.unionByName(
            probes.select(*keys, time_col, lit(True).alias("_probed")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, time_col)
        .agg(*(F.max(name).alias(name) for name in (*values, "_probed")))
    )
    # Including `_probed` in the values makes block summaries and block scans read the same columns,
    # so Spark reuses one shuffle for both.
    return (
        running_maxima(points, keys, time_col, [*values, "_probed"], TIME_BLOCK_MS)
        .where("_probed AND _probed_overall")
        .select(
            *keys,
            time_col,
            *(greatest(name, f"{name}_before").alias(name) for name in values),
        )
    )


def histogram_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative frequency is at least `percent` %.

    The histogram must have the columns that `running_sums` adds for `count_col`.
    """
    reaches_percentile = (col(f"{count_col}_before") + col(count_col)) * 100 >= col(
        f"{count_col}_overall"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))


def _running_aggregate(
    frame: DataFrame,
    keys: list[str],
    position: str,
    values: list[str],
    block_width: int,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Wrapping the keys in a struct makes the join null-safe and lets it share a shuffle with the window.
    bucketed = frame.withColumns(
        {"_block": time_bucket(col(position), block_width), "_series": struct(*keys)}
    )
    block_keys = ["_block", "_series"]
    series_window = Window.partitionBy("_series")
    prior_blocks_window = series_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rows_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_summaries = (
        bucketed.groupBy(*block_keys)
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(
            *block_keys,
            *(
                aggregate(name).over(prior_blocks_window).alias(f"{name}_before")
                for name in values
            ),
            *(
                aggregate(name).over(series_window).alias(f"{name}_overall")
                for name in values
            ),
        )
    )
    before_columns = {
        f"{name}_before": combine(
            col(f"{name}_before"), aggregate(name).over(prior_rows_window)
        )
        for name in values
    }
    return (
        bucketed.join(block_summaries, block_keys, "left")
        .withColumns(before_columns)
        .drop(*block_keys)
    )
