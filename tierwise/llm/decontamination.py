"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Every window of words is hashed twice: verbatim, and as a template with typed placeholders (slots).
Document and item windows are joined on those hashes. Matches that put an item at the same offset in a
document form an alignment, which counts only if it fills the item's slots consistently.
A template that is mostly slots matches any list of numbers or names, so it is looked up only at offsets
where another window has anchored the item.

A size-bounded Bloom filter drops nearly all corpus windows before the join. It only affects
performance: a very large benchmark causes more false positives, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tierwise.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    Arrays,
    join_sparse_findings,
    flat_map_batches,
    select_key_and_text,
    take_keys,
)
from tierwise.llm.templates import LITERAL, NAME, tokenize, with_placeholders
from tierwise.llm.texts import RaggedArray, mix64, concat_ranges, rolling_hashes
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

# The Bloom filter holds up to 32 MB of 64-bit cells. A hash's low bits select a cell, and its top three
# 6-bit fields select bits within that cell.
_MOST_FILTER_CELLS = 1 << 22
_BIT_FIELDS = (46, 52, 58)
_WINDOWS = (
    f"{DOC_KEY_SCHEMA}, window bigint, position int, n_words int, words array<bigint>, kinds array<tinyint>, "
    "needs_anchor boolean"
)
_ITEM = ["item", "item_variant"]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_matched_words: int = 13,
    min_item_words: int = 5,
) -> DataFrame:
    """Add `contaminated`, `item_ids`, `matched_words` and `reparameterised` to each document.

    `benchmark` has columns `item_id` and `text`. A document contains an item if matching windows cover
    `min_matched_words` of the item's words, or all of a shorter item. Case, whitespace and punctuation
    around words are ignored. A window matches verbatim, or as a template if its alignment is consistent:
    values repeated in the item are repeated in the document, and distinct names stay distinct. A template
    that is more than half slots counts only if its alignment also has a window that is at most half slots.

    `matched_words` is the highest coverage among `item_ids`, and `reparameterised` is true if any match
    changed a slot value. Items with fewer than `min_item_words` words, including null ones, are ignored
    because they could match by chance. An item without an id is reported as null. Null and empty documents
    are never flagged, and duplicate rows in either input do not affect the matches.
    """
    items = select_key_and_text(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    item_windows = checkpoint(
        flat_map_batches(
            items,
            partial(_extract_item_windows, window=window, shortest=min_item_words),
            _WINDOWS,
        )
    )
    count, widths = item_windows.agg(F.count("*"), collect_set(size("words"))).first()
    extract_candidates = partial(
        _extract_candidate_windows,
        widths=widths or [window],
        cells=_build_bloom_filter(item_windows, count),
    )
    doc_windows = checkpoint(
        flat_map_batches(select_key_and_text(docs), extract_candidates, _WINDOWS).drop(
            "n_words", "kinds"
        )
    )

    findings = (
        _compute_item_coverage(doc_windows, item_windows)
        .where(col("matched_words") >= least(lit(min_matched_words), "n_words"))
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set("item")).alias("item_ids"),
            *(F.max(name).alias(name) for name in ("matched_words", "reparameterised")),
        )
    )
    joined, name = join_sparse_findings(docs, checkpoint(findings))
    finding = col(name)
    item_ids = transform(
        finding["item_ids"], lambda item_id: when(item_id != NULL_ID_SENTINEL, item_id)
    )
    return joined.withColumns(
        {
            "contaminated": finding.isNotNull(),
            "item_ids": coalesce(item_ids, array()),
            "matched_words": coalesce(finding["matched_words"], lit(0)),
            "reparameterised": coalesce(finding["reparameterised"], lit(False)),
        }
    ).drop(name)


def _compute_item_coverage(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Count the matched item words for each (document, item) pair that shares a window."""
    group_cols = [*DOC_KEY, *_ITEM, "n_words"]
    matched_words = _match_windows(doc_windows, item_windows).select(
        *group_cols,
        "item_position",
        "alignment",
        "needs_anchor",
        (col("words") == col("item_words")).alias("verbatim"),
        posexplode(arrays_zip("kinds", "item_words", "words")).alias("step", "word"),
    )
    word_position = col("item_position") + col("step")
    slot_binding = when(col("word.kinds") != LITERAL, col("word"))
    alignments = matched_words.groupBy(*group_cols, "alignment").agg(
        collect_set(word_position).alias("places"),
        collect_set(slot_binding).alias("slots"),
        collect_set(when(~col("needs_anchor"), word_position)).alias("core_places"),
        collect_set(when(~col("needs_anchor"), slot_binding)).alias("core_slots"),
        collect_set(when(col("verbatim"), word_position)).alias("verbatim_places"),
    )
    # If the anchor-dependent windows make an alignment inconsistent, keep the matches that hold without them.
    all_consistent = _is_consistent_mapping(col("slots"))
    core_consistent = _is_consistent_mapping(col("core_slots"))
    covered_positions = (
        when(all_consistent, col("places"))
        .when(core_consistent, col("core_places"))
        .otherwise(col("verbatim_places"))
    )
    slots = when(all_consistent, col("slots")).otherwise(col("core_slots"))
    has_changed_slot = core_consistent & exists(
        slots, lambda slot: slot["item_words"] != slot["words"]
    )
    return (
        alignments.select(
            *group_cols,
            has_changed_slot.alias("changed"),
            explode(covered_positions).alias("place"),
        )
        .groupBy(*group_cols)
        .agg(
            size(collect_set("place")).alias("matched_words"),
            F.max("changed").alias("reparameterised"),
        )
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash and add `alignment`, the item's implied start in the document."""
    renames = {
        "ident": "item",
        "variant": "item_variant",
        "position": "item_position",
        "words": "item_words",
    }
    item_windows = item_windows.withColumnsRenamed(renames)
    needs_anchor = col("needs_anchor")
    standalone_windows, dependent_windows = (
        doc_windows.where(condition).drop("needs_anchor")
        for condition in (~needs_anchor, needs_anchor)
    )
    core_matches = salted_join(
        standalone_windows,
        item_windows.where(~needs_anchor).hint("shuffle_hash"),
        ["window"],
        "inner",
    )
    core_matches = core_matches.withColumn(
        "alignment", col("position") - col("item_position")
    )
    if item_windows.where(needs_anchor).isEmpty():
        return core_matches
    core_matches = checkpoint(core_matches)
    anchors = core_matches.where(
        2 * size(F.filter("kinds", lambda kind: kind != LITERAL)) <= size("kinds")
    )
    anchored_alignments = anchors.select(*DOC_KEY, *_ITEM, "alignment").distinct()
    expected_windows = salted_join(
        anchored_alignments, item_windows.where(needs_anchor), _ITEM, "inner"
    )
    expected_windows = expected_windows.withColumn(
        "position", col("alignment") + col("item_position")
    )
    return core_matches.unionByName(
        expected_windows.join(dependent_windows, [*DOC_KEY, "position", "window"])
    )


def _is_consistent_mapping(slots: Column) -> Column:
    """Check that the distinct (item word, document word) pairs give each slot one value and map names one-to-one."""

    def all_distinct(words: Column) -> Column:
        return size(array_distinct(words)) == size(words)

    name_slots = F.filter(slots, lambda slot: slot["kinds"] == NAME)
    slot_keys = transform(
        slots, lambda slot: xxhash64(slot["kinds"], slot["item_words"])
    )
    return all_distinct(slot_keys) & all_distinct(name_slots["words"])


def _build_bloom_filter(item_windows: DataFrame, count: int) -> Broadcast:
    num_cells = min(4 << count.bit_length(), _MOST_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(`window`, {shift}) & 63))"
        for shift in _BIT_FIELDS
    )
    nonzero_cells = (
        item_windows.groupBy(col("window").bitwiseAND(num_cells - 1))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _extract_item_windows(items: pa.RecordBatch, window: int, shortest: int) -> Arrays:
    def select_starts(hashes: np.ndarray, width: int, words: RaggedArray) -> np.ndarray:
        return np.flatnonzero(
            np.minimum(words.sizes(), window)[words.rows()][: len(hashes)] == width
        )

    return _extract_windows(
        items, range(min(shortest, window), window + 1), select_starts
    )


def _extract_candidate_windows(
    docs: pa.RecordBatch, widths: list[int], cells: Broadcast
) -> Arrays:
    def select_starts(hashes: np.ndarray, *_) -> np.ndarray:
        cell_values = cells.value[
            (hashes & np.uint64(len(cells.value) - 1)).view(np.int64)
        ]
        candidates = np.flatnonzero(cell_values)
        for shift in _BIT_FIELDS:
            candidates = candidates[
                (cell_values[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1
                == 1
            ]
        return candidates

    return _extract_windows(docs, widths, select_starts)


def _extract_windows(
    batch: pa.RecordBatch,
    widths: Iterable[int],
    select_starts: Callable[..., np.ndarray],
) -> Arrays:
    """Extract the verbatim and template windows of the given widths that `select_starts` selects from their hashes.

    Texts whose selected windows all need an anchor cannot match, so they produce no rows.
    """
    words, kinds = tokenize(batch["text"])
    template = with_placeholders(words, kinds)
    chunks = []
    for width in widths:
        for tokens in (words, template):
            hashes = mix64(rolling_hashes(tokens.values, width))
            starts = select_starts(hashes, width, words)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            is_valid = starts + width <= words.bounds[rows + 1]
            slot_counts = np.zeros(len(starts), int)
            if tokens is template:
                slot_counts = (
                    kinds[starts[:, None] + np.arange(width)] != LITERAL
                ).sum(axis=1)
                is_valid &= slot_counts > 0
            columns = (
                hashes[starts],
                starts,
                rows,
                np.full(len(starts), width),
                2 * slot_counts > width,
            )
            chunks.append([column[is_valid] for column in columns])
    hashes, starts, rows, sizes, needs_anchor = map(np.concatenate, zip(*chunks))
    can_match = np.isin(rows, rows[~needs_anchor])
    hashes, starts, rows, sizes, needs_anchor = (
        column[can_match] for column in (hashes, starts, rows, sizes, needs_anchor)
    )
    word_indices = RaggedArray.of_sizes(concat_ranges(starts, sizes), sizes)
    return {
        **take_keys(batch, rows),
        "window": hashes.view(np.int64),
        "position": starts - words.bounds[rows],
        "n_words": words.sizes()[rows],
        "words": word_indices.holding(words.values[word_indices.values]).to_arrow(),
        "kinds": word_indices.holding(kinds[word_indices.values]).to_arrow(),
        "needs_anchor": needs_anchor,
    }
