"""Deduplicate long repeated passages with a seed-and-extend algorithm.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram of `anchor_words` words
with the minimum hash as each window's anchor. Identical windows select identical anchors, and about
a dozen adjacent windows share one, so joining documents on anchors finds every duplicate from a small
fraction of the positions.

*Extend.* Each seed is extended in both directions across all windows that selected it. If every
occurrence of a seed has the same context, as in the middle of a long duplicate, a single hash
confirms the whole extension. Otherwise the occurrences are compared by sliding the window one word
at a time. Occurrences are counted rather than joined pairwise, so a passage can appear in any number
of documents.

*Merge.* Overlapping or adjacent confirmed windows are merged into one maximal duplicate span.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from tierwise.llm.frames import (
    DOC_KEY,
    Arrays,
    join_findings,
    select_key_and_text,
    apply_arrow_udf,
    text_or_empty,
    expand_struct,
)
from tierwise.llm.texts import (
    RaggedArray,
    TextBatch,
    coverage_mask,
    mix64,
    concat_ranges,
    rolling_hashes,
    sliding_reduce,
)
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

_POSITION_MASK = np.uint64(2**32 - 1)
_ANCHORS_SCHEMA = "anchor array<bigint>, surroundings array<bigint>, first array<int>, windows array<int>"
_EXTENSIONS_SCHEMA = "anchor array<bigint>, extension array<bigint>, first array<int>"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove from `text` every word covered by a window of `min_words` words that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Matching runs
    on the original input and ignores whitespace; whitespace after a retained word is preserved.
    Adds `n_words` (input word count), `n_removed`, and `repeats` (maximal duplicate spans as zero-based,
    end-exclusive word positions). Texts shorter than `min_words` are unchanged and null becomes empty.
    Identical rows count as duplicates of each other. `anchor_words` affects performance only.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs at least one word and must fit in a window")
    window_params = {"min_words": min_words, "anchor_words": anchor_words}
    texts = select_key_and_text(docs)

    anchors = _materialize_and_explode(
        texts,
        apply_arrow_udf(
            partial(_compute_anchor_runs, **window_params), _ANCHORS_SCHEMA, "text"
        ),
    )
    seeds = (
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("places"),
            (F.min("surroundings") == F.max("surroundings")).alias("alike"),
        )
        .where("places > 1")
    )
    seed_runs = checkpoint(
        salted_join(anchors.drop("surroundings"), seeds, ["anchor"], "inner").drop(
            "anchor", "places"
        )
    )

    candidates = texts.join(
        _collect_runs_per_document(seed_runs.where("NOT alike")).hint("shuffle_hash"),
        DOC_KEY,
    )
    extensions = _materialize_and_explode(
        candidates,
        apply_arrow_udf(
            partial(_compute_extensions, **window_params),
            _EXTENSIONS_SCHEMA,
            "text",
            "runs",
        ),
    )
    duplicate_keys = (
        extensions.groupBy("anchor", "extension").count().where("count > 1")
    )
    duplicate_windows = salted_join(
        extensions, duplicate_keys, ["anchor", "extension"], "left_semi"
    ).withColumn("windows", lit(1))

    confirmed_runs = seed_runs.where("alike").unionByName(
        duplicate_windows, allowMissingColumns=True
    )
    joined, findings_col = join_findings(
        docs, checkpoint(_collect_runs_per_document(confirmed_runs))
    )
    dedup_result = apply_arrow_udf(
        partial(_remove_duplicate_spans, min_words=min_words),
        _RESULT_SCHEMA,
        text_or_empty(),
        col(findings_col)["runs"],
    )
    return expand_struct(joined, dedup_result).drop(findings_col)


def _materialize_and_explode(texts: DataFrame, arrays: Column) -> DataFrame:
    """Checkpoint each document's parallel arrays in compact form to avoid recomputation, then explode them."""
    materialized = checkpoint(
        texts.select(*DOC_KEY, arrays.alias("arrays")).select(*DOC_KEY, "arrays.*")
    )
    return materialized.select(
        *DOC_KEY, inline(arrays_zip(*materialized.columns[len(DOC_KEY) :]))
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect runs of consecutive `windows` starting at word `first`. A document's word count bounds its set size."""
    return runs.groupBy(*DOC_KEY).agg(
        collect_set(struct("first", "windows")).alias("runs")
    )


def _select_anchors(
    words: RaggedArray, min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor hash at each word and the selected anchor position for each window."""
    hashes = mix64(rolling_hashes(words.values, anchor_words))
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return hashes, (
        sliding_reduce(sort_keys, min_words - anchor_words + 1, np.minimum)
        & _POSITION_MASK
    ).view(np.int64)


def _compute_anchor_runs(texts: pa.Array, min_words: int, anchor_words: int) -> Arrays:
    words = TextBatch(texts).words().hashes()
    windows = words.windows(min_words)
    hashes, anchor_positions = _select_anchors(words, min_words, anchor_words)
    anchor_positions = anchor_positions[
        concat_ranges(words.bounds[:-1], windows.sizes())
    ]
    runs = windows.holding(np.arange(len(anchor_positions))).where(
        np.diff(anchor_positions, prepend=-1) != 0
    )
    columns = {
        "anchor": hashes[anchor_positions[runs.values]],
        "surroundings": np.add.reduceat(mix64(windows.values), runs.values),
        "first": (runs.values - windows.bounds[runs.rows()]).astype(np.int32),
        "windows": np.diff(runs.values, append=len(anchor_positions)).astype(np.int32),
    }
    return {name: runs.holding(values).to_arrow() for name, values in columns.items()}


def _compute_extensions(
    texts: pa.Array, runs: pa.Array, min_words: int, anchor_words: int
) -> Arrays:
    words = TextBatch(texts).words().hashes()
    hashes, anchor_positions = _select_anchors(words, min_words, anchor_words)
    run_starts, window_counts = _locate_runs(runs, words.bounds)
    window_starts = RaggedArray.of_sizes(
        concat_ranges(run_starts, window_counts.values), window_counts.sums()
    )
    columns = {
        "anchor": hashes[anchor_positions[window_starts.values]],
        "extension": rolling_hashes(words.values, min_words)[window_starts.values],
        "first": (window_starts.values - words.bounds[window_starts.rows()]).astype(
            np.int32
        ),
    }
    return {
        name: window_starts.holding(values).to_arrow()
        for name, values in columns.items()
    }


def _remove_duplicate_spans(column: pa.Array, runs: pa.Array, min_words: int) -> Arrays:
    texts = TextBatch(column)
    words, data = texts.words(), texts.bytes
    run_starts, window_counts = _locate_runs(runs, words.bounds)
    removal_mask = RaggedArray(
        coverage_mask(
            run_starts,
            run_starts + window_counts.values + min_words - 1,
            len(words.starts),
        ),
        words.bounds,
    )

    is_removed = removal_mask.values
    positions = removal_mask.positions()
    continues_span = is_removed & np.roll(is_removed, 1) & (positions > 0)
    is_span_start = is_removed & ~continues_span
    is_span_end = is_removed & ~np.roll(continues_span, -1)
    span_starts = removal_mask.holding(positions).where(is_span_start)
    spans = pa.StructArray.from_arrays(
        [span_starts.values, positions[is_span_end] + 1], ["start", "end"]
    )

    next_word_starts = np.append(words.starts, len(data.values))[1:][is_span_end]
    byte_mask = coverage_mask(
        words.starts[is_span_start],
        np.minimum(next_word_starts, data.bounds[1:][span_starts.rows()]),
        len(data.values),
    )
    return {
        "text": texts.without(byte_mask),
        "n_words": removal_mask.sizes(),
        "n_removed": removal_mask.sums(),
        "repeats": pa.ListArray.from_arrays(span_starts.bounds.astype(np.int32), spans),
    }


def _locate_runs(
    runs: pa.Array, word_bounds: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return each run's starting word index within the batch and its window count."""
    flat_runs = runs.flatten()
    sizes = pc.list_value_length(runs).fill_null(0).to_numpy()
    window_counts = RaggedArray.of_sizes(
        flat_runs.field("windows").to_numpy().astype(np.int64), sizes
    )
    return (
        word_bounds[window_counts.rows()] + flat_runs.field("first").to_numpy(),
        window_counts,
    )
