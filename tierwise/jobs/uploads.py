"""Load uploaded CSV event files and quarantine rejected lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tierwise.runtime import working_folder
from tierwise.sources.csv_events import (
    valid_lines,
    parse_folder,
    rejected_lines,
    require_no_parse_errors,
)
from tierwise.sources.tables import save_table

logger = logging.getLogger(__name__)


def load_uploads(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write the valid lines of the files in `input_path` to a typed table and return it.

    All other data lines are written to `quarantine_path`.
    """
    with working_folder(spark, "parsed-lines") as staging_dir:
        parsed_lines = parse_folder(spark, input_path, staging_dir)
        quarantine(parsed_lines, quarantine_path, strict)
        return save_table(valid_lines(parsed_lines), table_path)


def quarantine(parsed_lines: DataFrame, path: str, strict: bool = False) -> None:
    """Write rejected lines with their file, line number and reason. In `strict` mode, fail on any parse error."""
    if strict:
        require_no_parse_errors(parsed_lines)
    if rejected_count := save_table(rejected_lines(parsed_lines), path).count():
        logger.warning("%d lines gave no event; they are in %s", rejected_count, path)
