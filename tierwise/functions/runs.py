"""SQL expressions that split a time-ordered array into consecutive runs.

They are built as SQL strings because nested lambdas take hundreds of JVM calls to assemble from Column
objects. Runs are identified by their start indices. `time_template` is a format string such as
`items[{}].ms` that gives the epoch milliseconds at an index, so items may be plain times or structs.
"""

from __future__ import annotations


def find_session_starts(items: str, time_template: str, span_ms: int | str) -> str:
    """Find session start indices: the first item, then each item at least `span_ms` after the previous start."""
    return _find_run_starts(
        items,
        time_template,
        closes_at=f"{time_template.format('i')} + {span_ms}",
        uncut_below_ms=span_ms,
    )


def find_candidate_session_starts(
    items: str, time_template: str, span_ms: int, bucket_ms: int
) -> str:
    """Find every index at which a session could start, given only one lane (a subset of the time buckets).

    Depending on the items in other lanes, a session may start at the first item of any bucket. The
    next one starts at the first item at least `span_ms` later, and that boundary falls in the same lane.
    """
    current_time = time_template.format("i")
    bucket_end = f"{current_time} - pmod({current_time}, {bucket_ms}) + {bucket_ms}"
    expiries = f"transform(run.openings, opening -> {time_template.format('opening')} + {span_ms})"
    next_expiry = f"array_min(filter({expiries}, expiry -> expiry > {current_time}))"
    return _find_run_starts(
        items,
        time_template,
        closes_at=f"least({bucket_end}, {next_expiry})",
        uncut_below_ms=bucket_ms,
    )


def _find_run_starts(
    items: str, time_template: str, closes_at: str, uncut_below_ms: int | str
) -> str:
    """Find run start indices in a single pass, with one comparison per item.

    `closes_at` is the end time of a run starting at index `i`, and may reference the earlier start
    indices in `run.openings`. Most arrays span less than `uncut_below_ms` and skip the pass.
    """
    last_index = f"size({items}) - 1"
    return f"""
        IF({time_template.format(last_index)} - {time_template.format(0)} < {uncut_below_ms},
           array(0),
           aggregate(
               sequence(0, {last_index}),
               struct(CAST(array() AS ARRAY<INT>) AS openings, CAST(NULL AS BIGINT) AS closes_at),
               (run, i) -> IF({time_template.format("i")} < run.closes_at,
                              run,
                              struct(array_append(run.openings, i) AS openings, {closes_at} AS closes_at)),
               run -> run.openings))"""


def split_at_positions(items: str, start_indices: str) -> str:
    """Split the array column `items` into runs at the indices in the column `start_indices`."""
    length = f"coalesce(get({start_indices}, n + 1), size({items})) - opening"
    runs = f"transform({start_indices}, (opening, n) -> slice({items}, opening + 1, {length}))"
    return f"IF(size({start_indices}) = 1, array({items}), {runs})"


def adjacent_gaps(items: str, gap_expr: str = "later - earlier") -> str:
    """Evaluate `gap_expr` for each adjacent (`earlier`, `later`) pair in a non-empty array."""
    num_pairs = f"size({items}) - 1"
    return f"zip_with(slice({items}, 1, {num_pairs}), slice({items}, 2, {num_pairs}), (earlier, later) -> {gap_expr})"


def array_sum(numbers: str) -> str:
    """Sum an array of integers, returning 0 if it is empty."""
    return f"aggregate({numbers}, 0L, (total, number) -> total + number)"
