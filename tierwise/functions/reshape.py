"""Generator expressions that unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr


def explode_columns(columns: Collection[str]) -> Column:
    """Generate one (name, value) row per column. Unlike `unpivot`, this preserves the DataFrame's partitioning."""
    pairs = ", ".join(f"'{name}', {name}" for name in columns)
    return expr(f"stack({len(columns)}, {pairs})")
