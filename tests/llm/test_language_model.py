"""Tests that the attention model is causal and normalised, has correct gradients, and learns."""

from __future__ import annotations

import math
import random
from concurrent.futures import ProcessPoolExecutor
from dataclasses import replace
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.corpus import create_docs_df
from tests.support import collect_sorted_rows
from tierwise.llm.attention import AttentionModel, ModelShape, ForwardPass, fast_exp
from tierwise.llm.language_model import score_documents
from tierwise.llm.queries import language_model_scores
from tierwise.llm.texts import RaggedArray
from tierwise.runtime import CHECKPOINT_SETTING, build_session

SHAPE = ModelShape(window=5, stride=3, embedding=4, head=2, branches=3)
VOCAB_SIZE = 14

# Maps each rank without a dedicated symbol to its shared symbol and the branch taken at each internal tree node.
EXPECTED_TREE_PATHS = {
    6: (6, {9: 0}),
    9: (6, {9: 1, 12: 0}),
    12: (6, {9: 1, 12: 1}),
    7: (7, {10: 0}),
    10: (7, {10: 1, 13: 0}),
    13: (7, {10: 1, 13: 1}),
    8: (8, {11: 0}),
    11: (8, {11: 1}),
}


@pytest.fixture
def model():
    untrained = AttentionModel.from_counts(np.arange(VOCAB_SIZE) % 5, SHAPE)
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, len(untrained.weights)),
    )


def to_ragged(*sequences):
    return RaggedArray.of_sizes(
        np.concatenate(sequences), [len(sequence) for sequence in sequences]
    )


def score_token_by_token(model, token_ids):
    params = SHAPE.parts(model.weights)
    overlap = SHAPE.window - SHAPE.stride
    ranks = [VOCAB_SIZE] * (overlap + 1) + model.rank_of[token_ids].tolist()
    log_prob = 0

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    for position, token in enumerate(token_ids):
        context = params["embedding"][
            ranks[position - position % SHAPE.stride : position + overlap + 1]
        ].T
        keys, values = np.split(params["key_value"] @ context, 2)
        attention = softmax(
            params["query"] @ context[:, -1] @ keys
            + params["distance_bias"][: context.shape[1]][::-1]
        )
        hidden = context[:, -1] + params["output"] @ values @ attention
        symbol, tree_path = EXPECTED_TREE_PATHS.get(
            model.rank_of[token], (model.rank_of[token], {})
        )
        group, member = divmod(symbol, SHAPE.branches)
        log_prob += math.log10(
            softmax(params["group"] @ hidden + params["group_bias"][:, 0])[group]
        )
        log_prob += math.log10(
            softmax(
                params["member"][group] @ hidden + params["member_bias"][group, :, 0]
            )[member]
        )
        for node, branch in tree_path.items():
            log_prob += math.log10(
                softmax([0, params["fork"][node] @ hidden + params["fork_bias"][node]])[
                    branch
                ]
            )
    return log_prob


def test_batched_scores_match_causal_token_by_token_reference(model):
    sequences = [
        np.random.default_rng(size).integers(0, VOCAB_SIZE, size)
        for size in (1, 2, 3, 4, 7, 4000)
    ]
    expected = [score_token_by_token(model, sequence) for sequence in sequences]
    assert model.log10_probabilities(to_ragged(*sequences)) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 9, 0, 13]
    prefix_score, *extended_scores = model.log10_probabilities(
        to_ragged(prefix, *([*prefix, token] for token in range(VOCAB_SIZE)))
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1)


def test_float32_approximates_float64_and_stays_normalised(model):
    exponents = np.linspace(-40, 40, 9999)
    assert fast_exp(exponents.astype(np.float32)) == pytest.approx(
        np.exp(exponents), rel=0.011, abs=0
    )
    fp32_model = replace(model, weights=model.weights.astype(np.float32))
    sequences = to_ragged(*([token] for token in range(VOCAB_SIZE)))
    assert (10 ** fp32_model.log10_probabilities(sequences)).sum() == pytest.approx(1)
    assert fp32_model.log10_probabilities(sequences) == pytest.approx(
        model.log10_probabilities(sequences), abs=0.03
    )


def test_gradient_matches_finite_differences(model):
    stream, starts = model.lay_out(to_ragged(np.arange(VOCAB_SIZE), [5, 5, 1, 0]))

    def loss(weights):
        return (
            -ForwardPass(SHAPE, SHAPE.parts(weights), stream, starts.values)
            .log_likelihoods()
            .sum()
        )

    steps = 1e-5 * np.eye(len(model.weights))
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-5
        for step in steps
    ]
    gradient = ForwardPass(
        SHAPE, SHAPE.parts(model.weights), stream, starts.values
    ).gradient()
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_sharded_training_learns_dependency_requiring_attention(spark):
    rng = random.Random(0)
    animals = "cat dog fish bird".split()

    def make_document(repeat):
        first_words = rng.choices(animals, k=150)
        return " ".join(
            f"{first} and {first if repeat else rng.choice(animals)} ."
            for first in first_words
        )

    docs = create_docs_df(
        spark, [make_document(repeat=doc_id >= 10) for doc_id in range(3000)]
    )
    scored_df = score_documents(
        docs, held_out=col("doc_id") < 20, shard_tokens=600_000
    ).where("held_out")
    phrase_scores = [
        score / 150 for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ]
    # A phrase costs one four-way choice if the model predicts the repeated word, and two otherwise.
    assert min(phrase_scores[10:]) > -1.3 * math.log10(4) and max(
        phrase_scores[:10]
    ) < -2 * math.log10(4)


def test_subword_distribution_is_uniform_without_training_data(spark):
    scored_df = score_documents(
        create_docs_df(spark, [None, "two words"]), held_out=lit(True)
    )
    expected = [
        (size, 0, 0.0, pytest.approx(-size * math.log10(49_409), rel=1e-5))
        for size in (1, 3)
    ]
    assert (
        collect_sorted_rows(scored_df, "n_subwords", "n_known", "base_score", "score")
        == expected
    )


def test_rare_subwords_are_distinguished_as_inputs_and_targets():
    # Token ids equal their ranks here, and these four rare tokens share a symbol in the output tree.
    prompt, target, other_prompt, other_target = (40_000 + 64 * i for i in range(4))
    model = AttentionModel.from_counts(np.zeros(49_409), ModelShape())
    pairs = np.array([[prompt, target], [other_prompt, other_target]])
    train_ids = pairs[np.random.default_rng(0).integers(0, 2, 500_000)].ravel()
    model = replace(
        model,
        weights=model.weights_after(to_ragged(train_ids), learning_rate=0.04, seed=0),
    )
    correct_scores, swapped_scores = model.log10_probabilities(
        to_ragged(*pairs, [prompt, other_target], [other_prompt, target])
    ).reshape(2, 2)
    assert (correct_scores > swapped_scores + 1).all()


@pytest.mark.parametrize("width", [3, 4])
def test_sparse_gradient_covers_only_subwords_in_batch(width):
    shape = replace(SHAPE, embedding=width)
    token_ids = [3, 900, 3, 900, 900, 20]
    model = AttentionModel.from_counts(np.zeros(1000), shape)
    weights, direction = np.random.default_rng(0).normal(
        0, 0.5, (2, len(model.weights))
    )
    stream, starts = model.lay_out(to_ragged(token_ids))

    def forward_at(step_size):
        return ForwardPass(
            shape, shape.parts(weights + step_size * direction), stream, starts.values
        )

    _, row_grads = forward_at(0).sparse_gradient()
    assert (
        row_grads["embedding"][0].tolist() == [3, 900, 1000]
        and len(row_grads["fork"][0]) < 30
    )
    slope = (
        forward_at(-1e-6).log_likelihoods().sum()
        - forward_at(1e-6).log_likelihoods().sum()
    ) / 2e-6
    assert forward_at(0).gradient() @ direction == pytest.approx(slope, abs=1e-5)


def scores_with_a_small_heap(folder):
    settings = {
        "spark.driver.memory": "512m",
        "spark.sql.shuffle.partitions": "2",
        CHECKPOINT_SETTING: folder,
    }
    with build_session("local[1]", settings) as spark:
        return collect_sorted_rows(
            language_model_scores(spark, folder), "doc_id", "n_tokens", "n_subwords"
        )


def test_scores_long_texts_in_full_without_exhausting_heap(tmp_path):
    # 400 MB of synthetic text, almost all whitespace so that there is little to train on.
    texts = pa.chunked_array([pa.array(["first" + " " * 200_000 + "last"])] * 2000)
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(
        docs, tmp_path / "documents.parquet", use_dictionary=False, compression="zstd"
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        scored_rows = pool.submit(scores_with_a_small_heap, str(tmp_path)).result()
    assert scored_rows == [(doc_id, 3, 3) for doc_id in range(2000)]


def test_writes_token_ids_in_small_row_groups_and_preserves_session_config(spark):
    docs = spark.range(3000, numPartitions=1).select(col("id").alias("doc_id"))
    docs = docs.withColumn("text", concat("doc_id", lit(" a" * 2000)))
    original_conf = spark.conf.getAll
    (metadata,) = map(
        pq.read_metadata, score_documents(docs, held_out=lit(True)).inputFiles()
    )
    sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert sum(sizes) > 12e6 and max(sizes) < 5e6
    assert spark.conf.getAll == original_conf
