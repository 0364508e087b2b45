from __future__ import annotations

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.llm.patience import align, longest_increasing_subsequence


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    max_length = max(
        n
        for n in range(9)
        if any(list(c) == sorted(c) for c in combinations(values, n))
    )
    assert len(subsequence) == max_length and subsequence == sorted(
        subsequence, key=lambda pair: pair[1]
    ) == sorted(subsequence)


@settings(deadline=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_aligns_equal_items_in_ascending_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_aligns_repeated_items_between_anchors():
    assert align("xAyaxBay", "AaBa") == [(1, 0), (3, 1), (5, 2), (6, 3)]
