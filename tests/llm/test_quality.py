"""Rule learning must recover the ground-truth rules and generalise to held-out labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import avg, col

from tests.llm.corpus import create_docs_df, generate_text, words
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tierwise.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tierwise.llm.quality import apply_quality_rules, learn_quality_rules
from tierwise.sources.tables import load_table


def test_sequential_covering_recovers_true_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_set, test_set = (
        {name: rng.random(6000) for name in ("x", "y", "z", "noise")} for _ in range(2)
    )

    def compute_true_labels(examples):
        return ((examples["x"] > 0.7) & (examples["y"] <= 0.4)) | (examples["z"] > 0.9)

    rules = learn_rules(
        train_set, compute_true_labels(train_set) ^ (rng.random(6000) < 0.02)
    )
    assert (
        np.any([rule.test(test_set) for rule in rules], axis=0)
        == compute_true_labels(test_set)
    ).mean() > 0.99
    assert sorted(
        sorted({condition.feature for condition in rule.conditions})
        for rule in rules[:2]
    ) == [["x", "y"], ["z"]]


def test_learns_no_rules_from_uninformative_data():
    examples = {"x": np.arange(9.0), "constant": np.ones(9)}
    assert (
        learn_rules(examples, np.ones(9, bool))
        == learn_rules(examples, np.zeros(9, bool))
        == []
    )
    assert learn_rules({"constant": np.ones(9)}, np.arange(9) < 4) == learn_rules(
        {"x": np.ones(0)}, np.ones(0, bool)
    )


def test_expression_returns_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 1), Condition("x", False, 2))),
        Rule((Condition("x", True, 0),)),
    ]
    result = spark.range(4).select("id", first_matching_rule(rules, {"x": col("id")}))
    assert collect_sorted_rows(result) == [
        (0, None),
        (1, "x > 0"),
        (2, "x > 1 AND x <= 2"),
        (3, "x > 0"),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_words = words("repeat", 9)
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        *(
            " ".join(repeated_words + words(1, gap) + repeated_words)
            for gap in (42, 41)
        ),
    ]
    result = apply_quality_rules(create_docs_df(spark, texts), [])
    expected = [(0, 0, False), (1, 0, True), (2, 18, True), (3, 18, False)]
    assert collect_sorted_rows(result, "doc_id", "n_repeat_words", "kept") == expected


def test_learned_rules_predict_held_out_labels(spark):
    docs, labels = (
        load_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    predictions = apply_quality_rules(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    ).where("NOT base_failed")
    keep_rate_by_label = dict(
        collect_sorted_rows(
            predictions.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_training_sample_is_capped_and_positive_labels_take_precedence(spark):
    # Upper-case text represents low-quality documents.
    docs = create_docs_df(
        spark,
        [
            (
                generate_text(doc_id, 30).upper()
                if doc_id % 2
                else generate_text(doc_id, 30)
            )
            for doc_id in range(40)
        ],
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (doc_id, 0) for doc_id in range(40)
    ]
    labels = create_df(spark, labels, "doc_id bigint, quality int")
    filtered_docs = apply_quality_rules(docs, learn_quality_rules(docs, labels)).where(
        "kept"
    )
    assert collect_sorted_rows(filtered_docs, "doc_id") == [
        (doc_id,) for doc_id in range(0, 40, 2)
    ]
    assert learn_quality_rules(docs, labels, max_labelled=2) == []
