"""Anchored sessions over a user's whole timeline, with no reset at midnight.

Without the daily reset, a boundary can depend on all of the user's earlier events. However, an
inactivity gap of a full span always starts a new session, so timelines are split at those gaps and
each segment is folded independently, one span at a time.

A shared login may never have such a gap. Skewed users are therefore sessionized with a parallel prefix
scan (Blelloch, "Prefix sums and their applications", 1990) over a tree of time blocks, in which each
task processes only a few blocks. Both methods produce the same sessions.

The only state a block needs from earlier blocks is its *entry* state: the expiry time of the session
open at its start. Its *transitions* map each possible entry state to an exit state: the first row with
`upto` >= the entry holds the `exit`, the expiry passed to the next block. A single event is a transition
from its timestamp to one span later, and consecutive transitions compose into those of a larger block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    element_at,
    expr,
    lag,
    lit,
    size,
    sort_array,
)

from tierwise.columns import END, START, USER
from tierwise.functions.clock import HOUR_MS, time_bucket, utc_date
from tierwise.operators.busy_users import NOBODY, find_skewed_users
from tierwise.operators.sessions import (
    collect_sorted_per_user,
    to_event_times,
    session_bounds,
)
from tierwise.rules import DEFAULT_TIER_RULE, checked_span
from tierwise.runtime import checkpoint

# Each span of a skewed user is collected in this many parts, to bound the distinct timestamps per array.
_PARTS_PER_SPAN = 20
_EXPIRED_SENTINEL = -(2**62)
_TRANSITIONS_SCHEMA = "upto array<bigint>, exit array<bigint>"


def sessionize_timelines(
    events: DataFrame,
    span_hours: int = DEFAULT_TIER_RULE.span_hours,
    busy: str | None = None,
    events_per_task: int = 1_000_000,
    most_children: int = 64,
) -> DataFrame:
    """Return one row per session with its user, start, end, completed hours and `crosses_midnight`.

    `busy` is a SQL predicate matching skewed users, if already known. The fan-out of their scan tree
    is the number of blocks that fit in `events_per_task`, clamped between two and `most_children`.
    """
    span_ms = checked_span(span_hours) * HOUR_MS
    event_times = to_event_times(events).select(
        USER, "ms", time_bucket(col("ms"), span_ms).alias("block")
    )
    busy = busy or find_skewed_users(event_times)
    bounds = _sessionize_by_fold(event_times.where(f"NOT ({busy})"), span_ms)
    if busy != NOBODY:
        bounds = bounds.unionByName(
            _sessionize_by_tree_scan(
                event_times.where(busy), span_ms, events_per_task, most_children
            )
        )
    sessions = bounds.selectExpr(USER, *session_bounds("first", "last"))
    return sessions.withColumn("crosses_midnight", utc_date(START) != utc_date(END))


def _sessionize_by_fold(event_times: DataFrame, span_ms: int) -> DataFrame:
    """Return each session's `first` and `last` event time. At most one session starts in each span-long block."""
    block_window = Window.partitionBy(USER).orderBy("block")
    gap_ms = col("times")[0] - lag(element_at("times", -1)).over(block_window)
    blocks = collect_sorted_per_user(
        event_times.repartition(USER), ["block"], "collect_set(ms)", "times"
    ).withColumn("silence", gap_ms)
    blocks = blocks.withColumn(
        "piece", count_if(col("silence") >= span_ms).over(block_window)
    )
    segments = blocks.groupBy(USER, "piece").agg(
        sort_array(collect_list("times")).alias("blocks")
    )

    latest_start_sql = "element_at(starts, -1)"
    next_start_sql = (
        f"array_min(filter(times, ms -> ms >= {latest_start_sql} + {span_ms}))"
    )
    fold_step_sql = f"(starts, times) -> array_append(starts, coalesce({next_start_sql}, {latest_start_sql}))"
    # A block may end the previously open session, and holds the latest event so far of the next one.
    partial_sessions_sql = f"""(times, n) -> array(
        struct(starts[n] AS first, array_max(filter(times, ms -> ms < starts[n] + {span_ms})) AS last),
        struct(starts[n + 1] AS first, element_at(times, -1) AS last))"""
    folded = segments.selectExpr(
        USER,
        "blocks",
        f"aggregate(blocks, array(blocks[0][0]), {fold_step_sql}) AS starts",
    )
    return _merge_partial_sessions(
        folded.selectExpr(
            USER, f"inline(flatten(transform(blocks, {partial_sessions_sql})))"
        )
    )


def _sessionize_by_tree_scan(
    event_times: DataFrame, span_ms: int, events_per_task: int, most_children: int
) -> DataFrame:
    """Sessionize by merging transitions up to the root (up-sweep), then propagating entry states (down-sweep)."""
    bucketed = event_times.withColumn(
        "part", time_bucket(col("ms"), span_ms // _PARTS_PER_SPAN)
    )
    leaves = checkpoint(
        collect_sorted_per_user(
            bucketed, ["block", "part"], "collect_set(ms)", "upto"
        ).drop("part")
    )
    block_sizes = leaves.groupBy(USER, "block").agg(F.sum(size("upto")).alias("events"))
    first_block, last_block, max_block_size = (
        block_sizes.agg(F.min("block"), F.max("block"), F.max("events"))
        .fillna(1)
        .first()
    )
    fan_out = min(max(events_per_task // max_block_size, 2), most_children)

    def apply_per_parent(
        rows: DataFrame, func: Callable[[pa.Table], dict], schema: str
    ) -> DataFrame:
        def apply_with_user(group: pa.Table) -> pa.Table:
            result = pa.table(func(group))
            return result.append_column(
                USER, group[USER].take(np.zeros(len(result), np.int64))
            )

        user_type = rows.schema[USER].dataType.simpleString()
        return rows.groupBy(USER, "parent").applyInArrow(
            apply_with_user, f"{schema}, {USER} {user_type}"
        )

    def assign_parents(rows: DataFrame) -> DataFrame:
        return rows.withColumn("parent", expr(f"block div {fan_out}"))

    levels = [assign_parents(leaves.withColumn("block", col("block") - first_block))]
    while fan_out ** len(levels) <= last_block - first_block:
        merged = apply_per_parent(
            levels[-1],
            partial(_merge_transitions, span_ms=span_ms),
            f"block bigint, {_TRANSITIONS_SCHEMA}",
        )
        levels.append(assign_parents(checkpoint(merged)))

    level_with_entries = levels.pop().withColumn("entry", lit(None).cast("bigint"))
    for level in reversed(levels):
        entry_states = apply_per_parent(
            level_with_entries,
            partial(_propagate_entry_states, span_ms=span_ms),
            "parent bigint, entry bigint",
        )
        level_with_entries = level.unionByName(entry_states, allowMissingColumns=True)
    return _merge_partial_sessions(
        apply_per_parent(
            level_with_entries,
            partial(_sessionize_block, span_ms=span_ms),
            "first bigint, last bigint",
        )
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    return partial_sessions.groupBy(USER, "first").agg(F.max("last").alias("last"))


class _Block:
    """The time-ordered transitions of a block's children, and the block's entry state if known."""

    def __init__(self, rows: pa.Table, span_ms: int):
        upto_lists = rows["upto"].combine_chunks()
        upto = upto_lists.flatten().to_numpy()
        order = np.argsort(upto, kind="stable")
        exits = (
            rows["exit"].combine_chunks().flatten().to_numpy()
            if "exit" in rows.column_names
            else upto + span_ms
        )
        self.upto, self.exits = upto[order], exits[order]
        self.children = np.repeat(
            rows["block"].drop_null().to_numpy(), upto_lists.drop_null().value_lengths()
        )[order]
        entry_states = (
            rows["entry"].drop_null().to_pylist()
            if "entry" in rows.column_names
            else []
        )
        self.entry = entry_states[0] if entry_states else _EXPIRED_SENTINEL

    def expiries(self) -> np.ndarray:
        """Return the entry state followed by the exit state of each transition reached from it."""
        states = [self.entry]
        while (index := np.searchsorted(self.upto, states[-1])) < len(self.upto):
            states.append(self.exits[index])
        return np.array(states)


def _merge_transitions(rows: pa.Table, span_ms: int) -> dict:
    block = _Block(rows, span_ms)
    # A session that started before the block expires within one span of the block's first event.
    upto = block.upto[: np.searchsorted(block.upto, block.upto[0] + span_ms) + 1]
    exits = upto.copy()
    while (expires_in_block := exits <= block.upto[-1]).any():
        exits[expires_in_block] = block.exits[
            np.searchsorted(block.upto, exits[expires_in_block])
        ]
    is_run_end = np.append(exits[1:] != exits[:-1], True)
    return {
        "block": rows["parent"][:1],
        "upto": [upto[is_run_end]],
        "exit": [exits[is_run_end]],
    }


def _propagate_entry_states(rows: pa.Table, span_ms: int) -> dict:
    block = _Block(rows, span_ms)
    children, first_indices = np.unique(block.children, return_index=True)
    expiries = block.expiries()
    return {
        "parent": children,
        "entry": expiries[
            np.searchsorted(np.searchsorted(block.upto, expiries), first_indices)
        ],
    }


def _sessionize_block(rows: pa.Table, span_ms: int) -> dict:
    """Return the partial sessions in a block of events, including any continued from an earlier block."""
    block = _Block(rows, span_ms)
    expiries = block.expiries()
    expiries = expiries[expiries > block.upto[0]]
    return {
        "first": expiries - span_ms,
        "last": block.upto[np.searchsorted(block.upto, expiries) - 1],
    }
