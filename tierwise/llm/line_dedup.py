"""Remove blocks of lines that a document shares with an earlier one, using pairwise alignment.

Candidate pairs come from joining on line hashes. Each document containing a shared line is paired only
with the earliest one containing it (its source), so the number of pairs per line is linear rather than
quadratic. Rarer lines are stronger evidence of overlap, so a document is aligned first with the source of
its rarest shared line. Sources of more common lines are used only if those lines have not been removed
yet. There is no frequency cutoff.

A single diff preserves line order and matches each line once, so it misses repeated and reordered blocks.
Those are matched by fingerprint (the `clue` column). A fingerprint is the hash of the shortest run of
lines, starting or ending at a given line, that is long enough to remove. Every line of a shared block is
covered by a fingerprint within that block, so the sources of a document's fingerprints cover everything
that any earlier document could match.

Sources are shuffled as line hashes with line numbers. A source longer than the later document is reduced
to all occurrences of their shared lines, so pairing many documents with one huge source costs only the
overlap per pair. Only the document being rewritten carries its text.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from tierwise.llm.frames import (
    DOC_KEY,
    Arrays,
    join_sparse_findings,
    select_key_and_text,
    apply_arrow_udf,
    expand_struct,
)
from tierwise.llm.patience import align, index_positions
from tierwise.llm.texts import RaggedArray, TextBatch, mix64
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

_FINGERPRINT_SCHEMA = (
    "lines array<bigint>, clue array<bigint>, start array<int>, end array<int>"
)
_RESULT_SCHEMA = "text string, removed_lines array<int>, source_ids array<bigint>"
_SOURCE_KEY = ["source", "source_variant"]

# Base of the polynomial hash used for fingerprints. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_shared_blocks(docs: DataFrame, min_block_bytes: int = 20) -> DataFrame:
    """Remove from `text` every block of lines that also appears in a document with a lower id.

    Lines are split on line feeds and must match exactly. A block is contiguous in both documents and has
    at least `min_block_bytes`, so short lines are removed only as part of a longer block. All occurrences
    of a block are removed from the later document. Comparisons use the original texts, and the earliest
    document containing a line always keeps it.

    Adds `removed_lines` (zero-based) and the `source_ids` of the documents they were aligned with.
    Texts without shared blocks, including nulls, are unchanged, and a fully duplicated text becomes empty.
    Rows with the same id, or with null ids, are not deduplicated against each other.
    """
    fingerprint = apply_arrow_udf(
        partial(_compute_fingerprints, min_block_bytes=min_block_bytes),
        _FINGERPRINT_SCHEMA,
        "text",
    )
    doc_fingerprints = checkpoint(
        expand_struct(select_key_and_text(docs), fingerprint)
        .drop("text")
        .dropDuplicates(DOC_KEY)
    )
    joined, sources_col = join_sparse_findings(
        docs, checkpoint(_find_candidate_sources(doc_fingerprints))
    )
    deduplicate = partial(_remove_duplicate_lines, min_block_bytes=min_block_bytes)
    deduplicated = apply_arrow_udf(
        deduplicate,
        _RESULT_SCHEMA,
        col("text").cast("string"),
        col(sources_col)["partners"],
    )
    return expand_struct(joined, deduplicated).drop(sources_col)


def _find_candidate_sources(doc_fingerprints: DataFrame) -> DataFrame:
    """For each document, list the earlier documents where its fingerprints first appear, rarest fingerprint first."""
    fingerprints = doc_fingerprints.select(
        *DOC_KEY,
        size("lines").alias("n_lines"),
        inline(arrays_zip("clue", "start", "end")),
    )
    shared_fingerprints = (
        fingerprints.groupBy("clue")
        .agg(
            count("*").alias("holders"),
            F.min(struct(*DOC_KEY, "n_lines")).alias("first"),
        )
        .where("holders > 1")
        .select("clue", "holders", "first.*")
        .toDF("clue", "holders", *_SOURCE_KEY, "source_n_lines")
    )
    pairs = checkpoint(
        salted_join(fingerprints, shared_fingerprints, ["clue"], "inner")
        .where("source < ident")
        .groupBy(
            *DOC_KEY,
            *_SOURCE_KEY,
            (col("source_n_lines") > col("n_lines")).alias("source_is_longer"),
        )
        .agg(
            F.min("holders").alias("holders"),
            collect_list(array("start", "end")).alias("clues"),
        )
    )
    pairs_with_lines = _join_source_lines(
        pairs, doc_fingerprints.select(*DOC_KEY, "lines")
    )
    candidate = struct("holders", *_SOURCE_KEY, "clues", "line_nos", "lines")
    return pairs_with_lines.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(candidate)).alias("partners")
    )


def _join_source_lines(pairs: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Add the source's `lines` (at least all those shared with the later document) and their ascending `line_nos`.

    Only the shorter side is shuffled per pair: either the full source, or the later document's lines as lookup keys.
    """
    sources = doc_lines.toDF(*_SOURCE_KEY, "lines")
    long_source_pairs = pairs.where("source_is_longer")
    lookup_lines = long_source_pairs.join(doc_lines, DOC_KEY).select(
        *DOC_KEY, *_SOURCE_KEY, explode(array_distinct("lines")).alias("line")
    )
    source_lines = sources.join(
        long_source_pairs.select(*_SOURCE_KEY).distinct(), _SOURCE_KEY, "left_semi"
    )
    source_lines = source_lines.select(
        *_SOURCE_KEY, posexplode("lines").alias("line_no", "line")
    )
    overlaps = (
        salted_join(lookup_lines, source_lines, [*_SOURCE_KEY, "line"], "inner")
        .groupBy(*DOC_KEY, *_SOURCE_KEY)
        .agg(sort_array(collect_list(struct("line_no", "line"))).alias("common"))
        .select(
            *DOC_KEY,
            *_SOURCE_KEY,
            col("common.line_no").alias("line_nos"),
            col("common.line").alias("lines"),
        )
    )
    short_source_pairs = salted_join(
        pairs.where("NOT source_is_longer"), sources, _SOURCE_KEY, "inner"
    )
    short_source_pairs = short_source_pairs.withColumn(
        "line_nos", sequence(lit(0), size("lines") - 1)
    )
    return short_source_pairs.unionByName(
        long_source_pairs.join(overlaps, [*DOC_KEY, *_SOURCE_KEY])
    )


def _compute_fingerprints(texts: pa.Array, min_block_bytes: int) -> Arrays:
    """Compute each text's line hashes, its fingerprints and the line range of each fingerprint."""
    spans = TextBatch(texts).lines()
    lines = spans.hashes()
    min_bytes = max(min_block_bytes, 1)
    line_indices = np.arange(len(lines.values))
    rows = lines.rows()
    byte_offsets = np.concatenate([[0], np.cumsum(spans.ends - spans.starts)])
    forward_ends = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
    backward_starts = (
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, "right") - 1
    )
    forward_mask = forward_ends <= lines.bounds[rows + 1]
    backward_only_mask = (backward_starts >= lines.bounds[rows]) & (
        forward_ends[backward_starts] != line_indices + 1
    )
    valid_mask = np.column_stack([forward_mask, backward_only_mask]).ravel()
    starts = RaggedArray(
        np.column_stack([line_indices, backward_starts]).ravel(), 2 * lines.bounds
    ).where(valid_mask)
    ends = np.column_stack([forward_ends, line_indices + 1]).ravel()[valid_mask]
    doc_offsets = lines.bounds[starts.rows()]
    return {
        "lines": lines.to_arrow(),
        "clue": starts.holding(
            _hash_line_ranges(lines.values, starts.values, ends)
        ).to_arrow(),
        "start": starts.holding(
            (starts.values - doc_offsets).astype(np.int32)
        ).to_arrow(),
        "end": starts.holding((ends - doc_offsets).astype(np.int32)).to_arrow(),
    }


def _hash_line_ranges(
    lines: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each line range. The result is sensitive to line order and to empty lines, whose own hash is 0."""
    powers, inverses = (
        np.cumprod(np.full(len(lines), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.insert(np.cumsum(mix64(lines + np.uint64(1)) * powers), 0, 0)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def _remove_duplicate_lines(
    column: pa.Array, partners: pa.Array, min_block_bytes: int
) -> Arrays:
    spans = TextBatch(column).lines()
    hashes = spans.hashes()
    lines = hashes.holding(hashes.values.view(np.int64))
    lengths = hashes.holding(spans.ends - spans.starts)
    result = {"text": [], "removed_lines": [], "source_ids": []}
    for row, text in enumerate(column.to_pylist()):
        source_by_line = {}
        if partners[row].is_valid:
            source_by_line = _find_duplicate_lines(
                lines[row].tolist(),
                lengths[row].tolist(),
                partners[row].as_py(),
                min_block_bytes,
            )
            text = "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if line_no not in source_by_line
            )
        result["text"].append(text)
        result["removed_lines"].append(sorted(source_by_line))
        result["source_ids"].append(sorted(set(source_by_line.values())))
    return result


def _find_duplicate_lines(
    lines: list[int], lengths: list[int], partners: list[dict], min_block_bytes: int
) -> dict[int, int]:
    """Map each line number to remove to the id of the source document that contains the line."""
    positions, source_by_line = index_positions(lines, 0, len(lines)), {}
    for candidate in partners:
        unmatched = [
            line_no
            for line_no in _line_numbers_in_ranges(candidate["clues"])
            if line_no not in source_by_line
        ]
        if not unmatched:
            continue
        # Only lines present on both sides can be aligned, so the cost scales with the overlap.
        source_lines = dict(zip(candidate["line_nos"], candidate["lines"]))
        source_line_nos = [
            line_no for line_no, line in source_lines.items() if line in positions
        ]
        doc_line_nos = sorted(
            line_no
            for line in {source_lines[i] for i in source_line_nos}
            for line_no in positions[line]
        )
        aligned = align(
            [lines[i] for i in doc_line_nos], [source_lines[i] for i in source_line_nos]
        )
        matches = [
            (doc_line_nos[i] - rank, source_line_nos[j] - rank, doc_line_nos[i])
            for rank, (i, j) in enumerate(aligned)
        ]
        for _, consecutive in groupby(matches, key=lambda match: match[:2]):
            block = [match[2] for match in consecutive]
            if sum(lengths[line_no] for line_no in block) >= min_block_bytes:
                source_by_line |= {
                    line_no: candidate["source"]
                    for line_no in block
                    if line_no not in source_by_line
                }
        # Every matched fingerprint is a block in the source, even if the diff did not align it.
        source_by_line |= dict.fromkeys(unmatched, candidate["source"])
    return source_by_line


def _line_numbers_in_ranges(ranges: list[list[int]]) -> list[int]:
    """Return the distinct line numbers covered by the given ranges, which may overlap."""
    line_nos = []
    for start, end in sorted(ranges):
        line_nos += range(max(start, line_nos[-1] + 1) if line_nos else start, end)
    return line_nos
