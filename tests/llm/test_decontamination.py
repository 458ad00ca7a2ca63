"""Tests that benchmark items are detected despite substituted numbers, names and units, without false positives.

All benchmark items are synthetic.
"""

from __future__ import annotations

from tests.llm.corpus import create_docs_df, generated, generate_text
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tierwise.llm import decontamination
from tierwise.llm.decontamination import flag_contamination
from tierwise.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to meet {b} at the lake, and then {c} walks {m} {unit} back with {d}. "
    "If {c} rests after {k} {unit}, how far does {d} walk?"
)
ORIGINAL_PARAMS = {
    "a": "Ada",
    "b": "Ben",
    "c": "Ada",
    "d": "Ben",
    "n": "3",
    "m": "7",
    "k": "3",
    "unit": "miles",
}
SUBSTITUTED_PARAMS = {
    "a": "Émile",
    "b": "Noor",
    "c": "Émile",
    "d": "Noor",
    "n": "1,200",
    "m": "four",
    "k": "1,200",
    "unit": "km",
}
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS),
    generate_text("item", 40),
    "name the largest moon of Jupiter",
    "so what",
]

CASES = {
    QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS): ([1], False),
    QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)
    .upper()
    .replace(",", " ,\n"): ([1], False),
    QUESTION_TEMPLATE.format(**SUBSTITUTED_PARAMS): ([1], True),
    QUESTION_TEMPLATE.format(**SUBSTITUTED_PARAMS | {"c": "Noor", "d": "Émile"}): (
        [],
        False,
    ),
    QUESTION_TEMPLATE.format(**SUBSTITUTED_PARAMS | {"b": "Émile", "d": "Émile"}): (
        [],
        False,
    ),
    QUESTION_TEMPLATE.format(**SUBSTITUTED_PARAMS | {"k": "9"}): ([], False),
    generate_text("item", 13): ([2], False),
    generate_text("item", 12): ([], False),
    "name the largest moon of Saturn and " + generate_text("item", 40): ([2, 3], True),
    "so what": ([], False),
}


def test_matches_items_only_with_consistent_slot_substitutions(spark, monkeypatch):
    docs = create_docs_df(
        spark,
        [
            f"{generate_text(text, 9)} {text} {generate_text(len(text), 9)}"
            for text in CASES
        ],
    )
    benchmark_df = create_df(
        spark,
        list(enumerate(BENCHMARK_ITEMS, start=1)) * 2,
        "item_id bigint, text string",
    )
    expected = [
        (doc_id, bool(ids), ids, substituted)
        for doc_id, (ids, substituted) in enumerate(CASES.values())
    ]
    columns = ("doc_id", "contaminated", "item_ids", "reparameterised")
    assert (
        collect_sorted_rows(flag_contamination(docs, benchmark_df), *columns)
        == expected
    )

    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", 1)
    assert (
        collect_sorted_rows(flag_contamination(docs, benchmark_df), *columns)
        == expected
    )


def test_slot_heavy_windows_extend_but_do_not_anchor_matches(spark):
    items = [
        "What is the mean of 12, 15, 18, 21, 30 and 44?",
        "Ada, Ben, Cleo, Dev, Eli and Fay sit around a table",
        "sort 1 2 3 4 5 6 7 8 20 31 42 53 64",
        generate_text("item", 12) + " 5 6 7 8 9 9",
    ]
    cases = {
        "What is the mean of 12, 15, 18, 21, 30 and 44?": ([1], 12, False),
        "What is the mean of 3, 9, 27, 81, 90 and 99?": ([1], 12, True),
        "What is the mean of 12, 15, 18, 21, 30 and 45?": ([1], 12, True),
        "What is the mean of 3, 9, 27, 81, 90 or 99?": ([], 0, False),
        "What is the mean of 3, 9, 27, 81 or else the mean of 3, 9, 27, 81, 90 and 99?": (
            [],
            0,
            False,
        ),
        "Gus, Hal, Ivy, Jo, Kim and Lee sit around a table": ([2], 11, True),
        "Gus, Hal, Ivy, Jo, Kim and Gus sit around a table": ([], 0, False),
        "days 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": ([], 0, False),
        generate_text("item", 12) + " 1 2 3 4 5 5": ([4], 18, True),
        generate_text("item", 12) + " 1 2 3 4 5 6": ([4], 16, True),
    }
    docs = create_docs_df(
        spark,
        [
            f"{generate_text(text, 9)} {text} {generate_text(len(text), 9)}"
            for text in cases
        ],
    )
    flagged_df = flag_contamination(
        docs,
        create_df(
            spark, list(enumerate(items, start=1)), "item_id bigint, text string"
        ),
    )
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())]
    assert (
        collect_sorted_rows(
            flagged_df, "doc_id", "item_ids", "matched_words", "reparameterised"
        )
        == expected
    )


def test_matches_do_not_span_document_boundaries(spark):
    item = generate_text("item", 14).split()
    docs = create_docs_df(
        spark, [" ".join(item[:7]), " ".join(item[7:]), " ".join(item)]
    ).coalesce(1)
    flagged_df = flag_contamination(
        docs, create_df(spark, [(None, " ".join(item))], "item_id bigint, text string")
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids", "matched_words") == [
        (0, [], 0),
        (1, [], 0),
        (2, [None], 14),
    ]


def test_flags_generated_leaks_with_few_false_positives(spark):
    items = [text for text, in generated("benchmark", "text", scale="sf0.01")]
    docs = generated("documents", "doc_id", "text", scale="sf0.01")
    flagged_ids = {
        doc_id
        for doc_id, contaminated, *_ in collect_sorted_rows(
            benchmark_contamination(spark, get_data_dir("sf0.01"))
        )
        if contaminated
    }
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 0.1 * len(verbatim_ids) + 2
    )
