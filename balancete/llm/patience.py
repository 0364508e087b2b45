"""Patience diff alignment of two sequences of lines or words."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

IndexPair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[IndexPair]:
    """Return index pairs of matching items, in ascending order on both sides.

    Items that occur exactly once in each sequence are anchors. The longest common subsequence of
    anchors is kept, and the gaps between them are aligned the same way, since more items become
    unique within a gap. The common prefix and suffix of a gap without anchors are matched directly.
    """
    pairs: list[IndexPair] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        anchors = longest_increasing_subsequence(
            _match_unique_items(left, range(i, i_end), right, range(j, j_end))
        )
        if anchors:
            pairs += anchors
            for next_i, next_j in [*anchors, (i_end, j_end)]:
                if i < next_i and j < next_j:
                    gaps.append((i, next_i, j, next_j))
                i, j = next_i + 1, next_j + 1
            continue
        n_paired = len(pairs)
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        while i < i_end and j < j_end and left[i] == right[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        if len(pairs) > n_paired:
            gaps.append((i, i_end, j, j_end))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Given pairs sorted by first index, return the longest subsequence increasing in the second."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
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


def _match_unique_items(
    left: Sequence, left_range: range, right: Sequence, right_range: range
) -> list[IndexPair]:
    left_indices = _index_unique_items(left, left_range)
    right_indices = _index_unique_items(right, right_range)
    return [
        (index, right_indices[item])
        for item, index in left_indices.items()
        if item in right_indices
    ]


def _index_unique_items(items: Sequence, indices: range) -> dict[Hashable, int]:
    seen: dict[Hashable, int | None] = {}
    for index in indices:
        seen[items[index]] = None if items[index] in seen else index
    return {item: index for item, index in seen.items() if index is not None}
