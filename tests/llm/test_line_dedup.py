"""Tests that line deduplication removes aligned blocks from the later document and preserves everything else."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_docs_df, generated, generate_text
from tests.support import sort_rows, collect_sorted_rows
from tierwise.llm.line_dedup import remove_shared_blocks
from tierwise.llm.patience import align
from tierwise.llm.queries import aligned_line_dedup


@settings(deadline=None)
@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_alignment_is_maximal_common_subsequence(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (i, j), (i_next, j_next) in pairwise(
        [(-1, -1), *matches, (len(left), len(right))]
    ):
        assert (
            i < i_next
            and j < j_next
            and not set(left[i + 1 : i_next]) & set(right[j + 1 : j_next])
        )


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert align("x}}}Ay", "zA}}}w") == [(4, 1)]


def text(outline):
    """Expand each character of `outline` into a line: long for uppercase, empty for a dot, otherwise short."""
    return "\n".join(
        generate_text(char, 8) if char.isupper() else char.strip(".") * 7
        for char in outline
    )


def test_removes_shared_blocks_from_later_document(spark):
    cases = [
        (1, "Aa.BCD", "Aa.BCD", []),
        (2, "EAa.BF", "EF", [1]),
        (3, "GaH", "GaH", []),
        (4, "AIaJB", "IaJ", [1]),
        (5, "Aa.BCD", "", [1]),
        (6, "FKCD", "K", [1, 2]),
        (7, "CDA", "", [1]),
        (8, "pqr", "pqr", []),
        (9, "LpqrM", "LM", [8]),
        (10, "NpqO", "NpqO", []),
        (11, "PP", "PP", []),
        *[(12, "QR", "QR", [])] * 2,
        (12, "QS", "QS", []),
        (None, "TR", "T", [12]),
    ]
    docs = create_docs_df(
        spark,
        [(0, None), *((doc_id, text(before)) for doc_id, before, _, _ in cases[::-1])],
    )
    expected = [
        (0, None, []),
        *((doc_id, text(after), source_ids) for doc_id, _, after, source_ids in cases),
    ]
    assert collect_sorted_rows(
        remove_shared_blocks(docs), "doc_id", "text", "source_ids"
    ) == sort_rows(expected)


def test_long_source_alignment_matches_full_document_diff(spark):
    texts, expected = [], []
    for case in [
        ("HABCDEFGH", "HXH"),
        ("ABCDEFGHAB", "ABXAB"),
        ("ACDEFGBHIJA", "BA"),
        ("HAH", "HXYZH"),
    ]:
        texts += [
            "\n".join(generate_text(f"{case}{char}", 8) for char in outline)
            for outline in case
        ]
        expected += [[], [line_idx for line_idx, _ in align(case[1], case[0])]]
    assert collect_sorted_rows(
        remove_shared_blocks(create_docs_df(spark, texts)), "doc_id", "removed_lines"
    ) == list(enumerate(expected))


def test_only_adjacent_lines_of_long_source_form_a_block(spark):
    docs = create_docs_df(spark, [text("BCDEFGAaHb"), text("Aab")])
    assert collect_sorted_rows(
        remove_shared_blocks(docs), "doc_id", "removed_lines"
    ) == [(0, []), (1, [0, 1])]


def test_removes_repeated_and_reordered_blocks_from_all_later_documents(spark):
    outlines = ["AB", *["A-A", "B-A", "BAB-AA"] * 40]
    texts = [
        text(outline).replace(text("-"), generate_text(doc_id, 8))
        for doc_id, outline in enumerate(outlines)
    ]
    expected = [
        [line_idx for line_idx, char in enumerate(outline) if char != "-"]
        for outline in outlines[1:]
    ]
    result = collect_sorted_rows(
        remove_shared_blocks(create_docs_df(spark, texts)), "doc_id", "removed_lines"
    )
    assert result == list(enumerate([[], *expected]))


def test_removes_exactly_the_blocks_seen_in_earlier_documents(spark):
    rng = random.Random(1)
    outlines = ["X", "Xa.", "Xa.Y", "Z.X", ".X", "rqp", "pqr", "pqr"]
    outlines += [
        "".join(rng.choices("ABCDEabcdefg..", k=rng.randint(1, 14))) for _ in range(300)
    ]
    expected, seen = [], set()
    for outline in outlines:
        lines = text(outline).split("\n")
        blocks = {
            (start, end): tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        expected.append(
            sorted(
                {
                    i
                    for span, block in blocks.items()
                    if block in seen
                    for i in range(*span)
                }
            )
        )
        seen.update(
            block for block in blocks.values() if len("".join(block).encode()) >= 20
        )
    result = collect_sorted_rows(
        remove_shared_blocks(create_docs_df(spark, list(map(text, outlines)))),
        "doc_id",
        "removed_lines",
    )
    assert result == list(enumerate(expected))


def test_line_shared_by_all_documents_is_kept_only_in_first(spark):
    docs = create_docs_df(
        spark, [f"{generate_text(doc_id, 5)}\n{text('A')}" for doc_id in range(400)]
    )
    result = collect_sorted_rows(remove_shared_blocks(docs), "doc_id", "removed_lines")
    assert result == [(doc_id, [1] if doc_id else []) for doc_id in range(400)]


def test_preserves_every_distinct_line_and_empties_duplicate_documents(spark, corpora):
    original_texts = dict(generated("documents", "doc_id", "text"))
    seen_lines = set()
    seen_texts = set()
    for doc_id, deduped_text, removed_lines in collect_sorted_rows(
        aligned_line_dedup(spark, corpora["generated"]).drop("source_ids")
    ):
        lines = original_texts[doc_id].split("\n")
        assert deduped_text == "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed_lines
        )
        assert all(lines[line_idx] in seen_lines for line_idx in removed_lines)
        assert original_texts[doc_id] not in seen_texts or len(deduped_text) < 20
        seen_lines.update(lines)
        seen_texts.add(original_texts[doc_id])
