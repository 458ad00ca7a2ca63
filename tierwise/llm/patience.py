"""Patience diff of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching items, strictly increasing in both sequences.

    The common prefix and suffix are matched first. In between, the longest increasing subsequence of
    items unique on both sides provides anchors, and the gaps around them are aligned the same way.
    If no common item is unique, an item's nth occurrences on each side are paired instead.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_candidate_pairs(
                index_positions(left, i, i_end), index_positions(right, j, j_end)
            )
        )
        matches += anchors
        for i_next, j_next in anchors and [*anchors, (i_end, j_end)]:
            gaps.append((i, i_next, j, j_next))
            i, j = i_next + 1, j_next + 1
    return sorted(matches)


def index_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    """Map each item to its positions in the range [`start`, `end`)."""
    positions = defaultdict(list)
    for position in range(start, end):
        positions[items[position]].append(position)
    return positions


def _find_candidate_pairs(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Pair]:
    common = [
        (positions, right[item]) for item, positions in left.items() if item in right
    ]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos) == 1
    ]
    return sorted(
        pair
        for left_pos, right_pos in unique or common
        for pair in zip(left_pos, right_pos)
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence with increasing right indices, using patience sorting with back-pointers."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
