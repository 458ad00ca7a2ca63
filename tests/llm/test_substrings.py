"""Test seed-and-extend substring deduplication against a brute-force count of all word windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import create_docs_df, generate_text, split
from tests.support import collect_sorted_rows
from tierwise.llm.substrings import remove_repeated_passages


def brute_force_dedup_words(texts, width):
    word_lists = [split(text) for text in texts]
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    duplicate_starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    removed_positions = [
        {start + offset for start in doc_starts for offset in range(width)}
        for doc_starts in duplicate_starts
    ]
    return [
        [word for position, word in enumerate(words) if position not in removed]
        for words, removed in zip(word_lists, removed_positions)
    ]


@pytest.mark.parametrize(("width", "anchor"), [(12, 1), (12, 5), (12, 12), (1, 1)])
def test_repeated_passage_removal_matches_brute_force(
    request, side_by_side, width, anchor
):
    def check(spark, width, anchor):
        # A two-word vocabulary produces many overlapping, nested and tied repeats.
        rng = random.Random(0)
        texts = [
            " ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(40)
        ] + ["c " * 12, "d " * 13, "e"]
        result = collect_sorted_rows(
            remove_repeated_passages(create_docs_df(spark, texts), width, anchor),
            "doc_id",
            "text",
        )
        assert [split(text) for _, text in result] == brute_force_dedup_words(
            texts, width
        )

    side_by_side(request.node, check)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = generate_text("passage", 80)
    short_passage = generate_text("almost", 34)
    texts = [
        f" first\n\n{passage}\tlast\n",
        passage.replace(" ", "\n"),
        f"{short_passage} one",
        f"{short_passage} other",
    ]
    texts += [f"{generate_text('self', 35)} between {generate_text('self', 35)}"]
    result = (
        remove_repeated_passages(create_docs_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["text"] for row in result] == [
        " first\n\nlast\n",
        "",
        *texts[2:4],
        "between ",
    ]
    assert [list(map(tuple, row["repeats"])) for row in result] == [
        [(1, 81)],
        [(0, 80)],
        [],
        [],
        [(0, 35), (36, 71)],
    ]
