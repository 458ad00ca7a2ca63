"""Expressions for parsing and formatting CSV fields.

Spark's CSV reader repairs malformed quoting and assumes one column order for a whole directory.
Neither behaviour suits uploads, so their lines are read as text and parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    unix_millis,
    when,
)

from tierwise.functions.clock import SECOND_MS, truncate_to_millis, to_utc_ntz

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The quantifiers
# are possessive so that very long fields neither backtrack nor overflow the regex engine's stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# The only accepted timestamp format. Year 0000 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?\z"


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_formed, quoted_fields
    )


def split_line(line: Column) -> Column:
    """Apply `split_fields` to a single-line record. Return null if it contains a line break or invalid UTF-8."""
    return when(
        ~line.contains("\n") & ~line.contains("\r") & is_valid_utf8(line),
        split_fields(line),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def count_quotes(text: Column) -> Column:
    """Count the double quotes in a string."""
    return octet_length(text) - octet_length(replace(text, lit('"')))


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss[.fraction] as UTC, truncated to microseconds. Return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC at millisecond precision, with one to three fractional digits: .0, .07, .125."""
    # Casting drops trailing zeros and, unlike `date_format`, ignores the session time zone.
    text = to_utc_ntz(truncate_to_millis(timestamp)).cast("string")
    return concat(
        text, when(unix_millis(timestamp) % SECOND_MS == 0, ".0").otherwise("")
    )
