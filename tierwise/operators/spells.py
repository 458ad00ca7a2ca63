"""Count users per date without generating a row for every user and inactive date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    stack,
    unix_date,
    when,
)

from tierwise.columns import DATE


def count_spells(
    spells: DataFrame, label_columns: list[str], last_date: Column, step_days: int = 1
) -> DataFrame:
    """Count the spells covering each date, per label, as `users`.

    A spell is the half-open date interval [`since`, `until`); a null `until` is open-ended. Each label
    gets a row every `step_days` from its first spell through `last_date`, including zero counts. A spell
    of any length produces two delta rows, which are summed per date before missing dates are forward-filled.
    """
    date_window = Window.partitionBy(*label_columns).orderBy(DATE)
    deltas = stack(lit(2), "since", lit(1), "until", lit(-1)).alias(DATE, "change")
    return (
        spells.select(*label_columns, deltas)
        .groupBy(*label_columns, DATE)
        .agg(F.sum("change").alias("change"))
        .where(col(DATE).isNotNull())
        .select(
            *label_columns,
            DATE,
            F.sum("change").over(date_window).alias("users"),
            date_sub(lead(DATE).over(date_window), 1).alias("through"),
        )
        .withColumn("through", least(col("through"), last_date))
        .where(col(DATE) <= col("through"))
        .withColumn(
            "day",
            explode(sequence(unix_date(DATE), unix_date("through"), lit(step_days))),
        )
        .select(*label_columns, date_from_unix_date("day").alias(DATE), "users")
    )


def pivot_users(
    counts: DataFrame, label_col: str, column_names: dict, data_type: str
) -> DataFrame:
    """Pivot the result of `count_spells` to one row per date, with column `column_names[value]` per label."""
    columns = [
        F.sum(when(col(label_col) == value, col("users")).otherwise(0))
        .cast(data_type)
        .alias(name)
        for value, name in column_names.items()
    ]
    return counts.groupBy(DATE).agg(*columns)
