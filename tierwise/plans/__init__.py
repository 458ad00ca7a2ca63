"""Named queries: functions of `(spark, data_dir)` that run a job on a directory of Parquet tables.

The README describes the tables. Queries that write output use a new path in the shared scratch
directory (see `tierwise.runtime`). Queries whose result can be expressed exactly have a DuckDB
reference query defined alongside them, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import (
    estimates,
    models,
    persons,
    quality,
    reports,
    rule_studies,
    sessions,
    stores,
    tiers,
    usage,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in (
            sessions,
            reports,
            tiers,
            rule_studies,
            usage,
            quality,
            persons,
            stores,
            estimates,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
