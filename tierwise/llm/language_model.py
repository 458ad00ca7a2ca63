"""Train a self-attention language model on a whole corpus, and score documents with it.

Training is one pass over every token by local SGD. The corpus is dealt into shards of bounded size.
In each wave, every shard trains its own copy of the model and the copies are averaged. The first
wave is one shard, so that all later copies start from the same trained point, and each wave is
eight times the one before: the number of Spark jobs grows only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tierwise.llm.attention import AttentionModel, ModelShape
from tierwise.llm.frames import (
    Arrays,
    flat_map_batches,
    apply_arrow_udf,
    materialise,
    text_or_empty,
    expand_struct,
)
from tierwise.llm.subwords import SubwordEncoder
from tierwise.llm.texts import pack_lists, unpack_lists
from tierwise.llm.unigrams import UnigramModel
from tierwise.runtime import session_settings

_ROUND_GROWTH_FACTOR = 8

# By default a task decodes 4,096 texts per batch, regardless of length, and buffers 128 MB of token ids on write.
# Small row groups also bound memory use in every later read of those ids.
_SMALL_BUFFER_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "parquet.block.size": str(4 << 20),
}

# Packed token ids and word hashes compress poorly, and every training round rereads the ids.
_UNCOMPRESSED_PARQUET_CONFIG = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
}


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    learning_rate: float = 0.04,
    shard_tokens: int = 2_000_000,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on the documents that are not `held_out`, and compute the log10 probability of every document.

    Returns one row per input row: `doc_id`, `held_out` (null counts as false), the model's `score` over the
    `n_subwords` token ids (including the end-of-text token), and the baseline columns of `UnigramModel.scores`.
    A null or empty text is encoded as just the end-of-text token. Rows are not deduplicated for training or
    scoring. With no training data, all subwords are equally likely. Other columns of `docs` are dropped.
    """
    encoder = SubwordEncoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with session_settings(
        docs.sparkSession, _SMALL_BUFFER_CONFIG | _UNCOMPRESSED_PARQUET_CONFIG
    ):
        unigrams = UnigramModel(texts.where("NOT held_out"))
        encoded = texts.select(
            "doc_id",
            "held_out",
            apply_arrow_udf(
                partial(_encode, encoder=encoder),
                "ids binary, n_subwords bigint",
                "text",
            ).alias("subwords"),
            unigrams.tally("text").alias("tally"),
        )
        row_id = monotonically_increasing_id().alias("row")
        encoded = materialise(
            encoded.select(row_id, "doc_id", "held_out", "subwords.*", "tally"),
            "language-model-ids",
        )

    model = _train(
        encoded.where("NOT held_out"), encoder, shape, learning_rate, shard_tokens
    )
    score = apply_arrow_udf(
        partial(_score, model=model, id_type=encoder.id_type), "score double", "ids"
    )
    scored = expand_struct(encoded.drop("tally"), score).join(
        unigrams.scores(encoded), "row"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _train(
    docs: DataFrame,
    encoder: SubwordEncoder,
    shape: ModelShape,
    learning_rate: float,
    shard_tokens: int,
) -> AttentionModel:
    id_counts = flat_map_batches(
        docs.select("ids"),
        partial(_count_ids, id_type=encoder.id_type),
        "id bigint, count bigint",
    )
    ids, totals = (
        column.to_numpy()
        for column in id_counts.groupBy("id").sum("count").toArrow().columns
    )
    counts = np.bincount(ids, totals, encoder.vocabulary_size + 1)
    model = AttentionModel.from_counts(counts, shape)

    n_shards = math.ceil(counts.sum() / shard_tokens)
    sharded_docs = docs.select(
        pmod(xxhash64("row"), lit(max(n_shards, 1))).alias("shard"), "row", "ids"
    )
    next_shard = 0
    while next_shard < n_shards:
        round_docs = sharded_docs.where(
            col("shard").between(next_shard, _ROUND_GROWTH_FACTOR * next_shard)
        )
        model = _run_training_round(model, round_docs, encoder.id_type, learning_rate)
        next_shard = _ROUND_GROWTH_FACTOR * next_shard + 1
    return model


def _run_training_round(
    model: AttentionModel, round_docs: DataFrame, id_type: str, learning_rate: float
) -> AttentionModel:
    """Train one replica of `model` per shard and return their average, weighted by token count.

    Each shard emits sparse weight deltas, plus its token count at the index just past the last weight.
    """
    n_weights = len(model.weights)

    def train_replica(shard: pa.Table) -> pa.Table:
        ids = unpack_lists(shard.sort_by("row")["ids"].combine_chunks(), id_type)
        weights = model.weights_after(
            ids, learning_rate, seed=shard["shard"][0].as_py()
        )
        indices = np.flatnonzero(weights != model.weights)
        deltas = weights[indices].astype(np.float64) - model.weights[indices]
        return pa.table(
            {
                "place": np.append(indices, n_weights),
                "change": np.append(deltas, 1) * len(ids.values),
            }
        )

    updates = round_docs.groupBy("shard").applyInArrow(
        train_replica, "place bigint, change double"
    )
    indices, deltas = (
        column.to_numpy()
        for column in updates.groupBy("place").sum("change").toArrow().columns
    )
    totals = np.bincount(indices, deltas, n_weights + 1)
    return replace(
        model,
        weights=(model.weights + totals[:n_weights] / max(totals[n_weights], 1)).astype(
            np.float32
        ),
    )


def _encode(texts: pa.Array, encoder: SubwordEncoder) -> Arrays:
    ids = encoder.encode(texts, end_id=encoder.vocabulary_size)
    return {"ids": pack_lists(ids), "n_subwords": ids.sizes()}


def _count_ids(docs: pa.RecordBatch, id_type: str) -> Arrays:
    counts = np.bincount(unpack_lists(docs["ids"], id_type).values)
    return {"id": np.flatnonzero(counts), "count": counts[counts > 0]}


def _score(ids: pa.Array, model: AttentionModel, id_type: str) -> Arrays:
    return {"score": model.log10_probabilities(unpack_lists(ids, id_type))}
