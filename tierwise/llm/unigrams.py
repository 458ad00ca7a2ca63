"""A word-level unigram model with add-one (Laplace) smoothing, exact for any vocabulary size.

A fixed-size broadcast lookup table stores the most frequent word in each hash slot and covers most
tokens. Counts for the remaining tokens are retrieved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    pmod,
)

from tierwise.llm.frames import Arrays, apply_arrow_udf
from tierwise.llm.texts import RaggedArray, TextBatch, iter_batch_slices
from tierwise.operators.joins import salted_join
from tierwise.runtime import checkpoint

_END_TOKEN = 1
_TOKEN_BUFFER_SIZE = 4 << 20
_TOKEN_STATS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, other_words array<bigint>"
)


class UnigramModel:
    """Token counts for `texts`. Tokens are ASCII-lowercased words plus one end token per text."""

    def __init__(self, texts: DataFrame, table_slots: int = 1 << 20):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word bigint, count bigint"
        )
        self.counts = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        self.tokens, self.distinct = self.counts.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()

        slots = self.counts.groupBy(pmod("word", lit(table_slots)))
        top_words = slots.agg(
            max_by("word", "count").alias("word"), F.max("count").alias("count")
        )
        words, counts = (
            column.to_numpy()
            for column in top_words.select("word", "count").toArrow().columns
        )
        table = np.zeros(table_slots, [("word", "i8"), ("log_count", "f8")])
        table["word"][words % table_slots], table["log_count"][words % table_slots] = (
            words,
            np.log10(counts + 1),
        )
        self._table = texts.sparkSession.sparkContext.broadcast(table)

    def tally(self, text: Column | str) -> Column:
        """Return a struct of partial token statistics from the broadcast table, to be completed by `scores`."""
        return apply_arrow_udf(
            partial(_compute_token_stats, table=self._table), _TOKEN_STATS_SCHEMA, text
        )

    def scores(self, token_stats: DataFrame) -> DataFrame:
        """Compute `n_tokens`, `n_known`, `train_tokens` and the log10 `base_score` from the `tally` of each unique `row`."""
        lookup_misses = token_stats.select(
            "row", explode("tally.other_words").alias("word")
        )
        joined = salted_join(lookup_misses, self.counts, ["word"], "inner")
        partial_stats = token_stats.select(
            "row", "tally.n_tokens", "tally.n_known", "tally.log_counts"
        ).union(joined.select("row", lit(0), lit(1), log10(col("count") + 1)))
        return partial_stats.groupBy("row").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(self.tokens).cast("bigint").alias("train_tokens"),
            (
                F.sum("log_counts")
                - F.sum("n_tokens") * math.log10(self.tokens + self.distinct + 1)
            ).alias("base_score"),
        )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = TextBatch(pc.ascii_lower(texts)).words().hashes()
    return RaggedArray.of_sizes(
        np.insert(words.values.view(np.int64), words.bounds[1:], _END_TOKEN),
        words.sizes() + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tokens: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(tokens), return_counts=True)),
            ["word", "count"],
        )

    token_buffer = []
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            token_buffer.append(_tokenize(batch["text"][row_slice]).values)
            if sum(map(len, token_buffer)) >= _TOKEN_BUFFER_SIZE:
                yield aggregate_counts(token_buffer)
                token_buffer = []
    if token_buffer:
        yield aggregate_counts(token_buffer)


def _compute_token_stats(texts: pa.Array, table: Broadcast) -> Arrays:
    tokens = _tokenize(texts)
    entries = table.value.take(tokens.values % len(table.value))
    is_hit = entries["word"] == tokens.values
    return {
        "n_tokens": tokens.sizes(),
        "n_known": tokens.holding(is_hit).sums(),
        "log_counts": tokens.holding(entries["log_count"] * is_hit).sums(np.float64),
        # A word that maps to an empty slot is out of vocabulary, so it can skip the join.
        "other_words": tokens.where(~is_hit & (entries["log_count"] > 0)).to_arrow(),
    }
