"""Spark expressions that find and replace text spans in time linear in the number of spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return get(transform(array(value), body), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as (`start`, `end`, `value`), with zero-based code point offsets.

    `pattern` must not produce empty matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` with its `replacement`, skipping spans nested in an earlier one."""

    def apply_replacements(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = get(max_ends, index)
            gap = substring(text, prev_end + 1, span["start"] - prev_end)
            return when(span["end"] > prev_end, concat(gap, span["replacement"]))

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    return let(
        prefix_scan(array_prepend(spans["end"], 0), lambda a, b: greatest(a, b)),
        apply_replacements,
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the input is scanned in small blocks and each block is then
    combined with the accumulated result of the preceding blocks.
    """

    def scan_from_zero(values: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return aggregate(values, array(lit(0)), accumulate)

    def scan_blocks(values: Column) -> Column:
        block_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK_SIZE)
        )
        return transform(
            block_starts,
            lambda start: scan_from_zero(F.slice(values, start, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
            )

        carries = scan_from_zero(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry))

    return let(let(numbers, scan_blocks), merge_blocks)
