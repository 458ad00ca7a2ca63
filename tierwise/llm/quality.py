"""Quality filtering by fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, xxhash64

from tierwise.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tierwise.llm.frames import (
    DOC_KEY,
    Arrays,
    select_key_and_text,
    apply_arrow_udf,
    temp_column_name,
    expand_struct,
)
from tierwise.llm.texts import (
    RaggedArray,
    TextBatch,
    coverage_mask,
    factorize,
    mix64,
    concat_ranges,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)

# Leading bytes of non-whitespace characters; 0x80 to 0xBF are UTF-8 continuation bytes.
_WORD_CHARACTERS = [
    byte
    for byte in range(256)
    if chr(byte) not in string.whitespace and not 0x80 <= byte < 0xC0
]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> list[Rule]:
    """Learn rejection rules from `labels` (`doc_id`, and `quality` 0 for bad or 1 for good).

    The rules are fitted on at most `max_labelled` documents, sampled by id hash. Labels containing
    nulls are ignored, and conflicting labels resolve to good. Documents that fail the fixed rules are
    excluded from training. No rules are returned unless both classes are present.
    """
    valid_labels_df = labels.select(
        col("doc_id").cast("bigint").alias("ident"), col("quality").cast("int")
    ).dropna()
    deduped_labels_df = valid_labels_df.groupBy("ident").agg(
        (F.max("quality") == 0).alias("bad")
    )
    texts_df = select_key_and_text(docs)
    sample_key = xxhash64("ident")
    sample_df = (
        deduped_labels_df.join(texts_df.select("ident").distinct(), "ident")
        .orderBy(sample_key, "ident")
        .limit(max_labelled)
    )

    examples_df = expand_struct(
        texts_df.join(broadcast(sample_df), "ident"),
        struct(_text_statistics_column().alias("statistics")),
    )
    statistics = col("statistics")
    features = _build_features(statistics)
    training_table = (
        examples_df.where(~_fails_fixed_rules(statistics))
        .select(
            *DOC_KEY,
            "bad",
            *(value.cast("double").alias(name) for name, value in features.items()),
        )
        .distinct()
        .orderBy(sample_key, *DOC_KEY)
        .limit(max_labelled)
        .toArrow()
    )
    return learn_rules(
        {name: training_table[name].to_numpy() for name in features},
        training_table["bad"].to_numpy(),
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `STATISTICS` columns, `base_failed`, `rejected_by` and `kept`, without a shuffle.

    A text fails the fixed rules (`base_failed`) if it has fewer than 20 words (including null and empty
    texts) or if over 30% of its words are covered by 8-grams repeated within it. `rejected_by` is the
    first matching rule, if any. Rows are evaluated independently, so duplicates get the same result.
    """
    stats_col = temp_column_name()
    statistics = col(stats_col)
    base_failed = _fails_fixed_rules(statistics)
    matched_rule = first_matching_rule(rules, _build_features(statistics))
    result_cols = {
        "base_failed": base_failed,
        "rejected_by": matched_rule,
        "kept": ~base_failed & matched_rule.isNull(),
    }
    stats_df = expand_struct(docs, struct(_text_statistics_column().alias(stats_col)))
    return stats_df.withColumns(
        {**{name: statistics[name] for name in STATISTICS}, **result_cols}
    ).drop(stats_col)


def _text_statistics_column() -> Column:
    return apply_arrow_udf(
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        col("text").cast("string"),
    )


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _build_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "n_words": statistics["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "short_word_share": ratio("n_short_words", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "words_per_line": ratio("n_words", "n_lines"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _compute_text_statistics(column: pa.Array) -> Arrays:
    texts = TextBatch(column)
    words, lines = texts.words(), texts.lines()
    word_hashes = words.hashes()
    byte_counts = np.bincount(
        texts.bytes.rows() * 256 + texts.bytes.values, minlength=256 * len(column)
    )
    byte_counts = byte_counts.reshape(-1, 256)

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_hashes = lines.hashes().where(has_word)
    n_distinct_lines = np.bincount(
        line_hashes.rows()[factorize(_salt_hashes_by_text(line_hashes))[1]],
        minlength=len(column),
    )

    ngrams = word_hashes.windows(REPEAT_WINDOW)
    repeat_starts = concat_ranges(word_hashes.bounds[:-1], ngrams.sizes())[
        _find_duplicate_positions(_salt_hashes_by_text(ngrams))
    ]
    return {
        "n_words": word_hashes.sizes(),
        "word_chars": byte_counts[:, _WORD_CHARACTERS].sum(axis=1),
        "n_short_words": word_hashes.holding(words.ends - words.starts <= 3).sums(),
        "n_lines": line_hashes.sizes(),
        "n_dup_lines": line_hashes.sizes() - n_distinct_lines,
        "n_repeat_words": word_hashes.holding(
            coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
            )
        ).sums(),
        **{
            name: byte_counts[:, list(chars.encode())].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _salt_hashes_by_text(hashes: RaggedArray) -> np.ndarray:
    """Add a per-text salt so that equal hashes from different texts do not match."""
    return hashes.values + np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.sizes()
    )


def _find_duplicate_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of all duplicated values. Only values that share a hash bucket are compared."""
    n_buckets = 4 << len(hashes).bit_length()
    positions = np.arange(len(hashes), dtype=np.int32)
    buckets = (hashes & np.uint64(n_buckets - 1)).view(np.int64)
    hash_table = np.empty(n_buckets, np.int32)
    hash_table[buckets] = positions
    stored_positions = hash_table[buckets]
    has_collision = stored_positions != positions
    has_collision[stored_positions[has_collision]] = True
    candidates = np.flatnonzero(has_collision)
    codes, _ = factorize(hashes[candidates])
    return candidates[np.bincount(codes)[codes] > 1]
