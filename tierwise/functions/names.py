"""Helpers for referencing columns whose names may contain dots, spaces or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return col(quoted(name))
