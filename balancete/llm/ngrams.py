"""Word n-grams for a batch of texts, represented as arrays of 64-bit hashes.

Each text is tokenized into ASCII-lowercased words followed by one end token. The end token also
serves as each text's start token, and no n-gram extends back past it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = b""


class Tokens(NamedTuple):
    """Concatenated token hashes for a batch of texts, with the token count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> Tokens:
        hashes_per_text = [
            np.fromiter(
                map(xxh3_64_intdigest, [*text.lower().split(), _END_TOKEN]), np.uint64
            )
            for text in texts
        ]
        return cls(
            np.concatenate(hashes_per_text),
            np.array([len(hashes) for hashes in hashes_per_text]),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def gram_keys(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys and a validity mask for the n-grams ending at each token, for n in 1..order."""
        positions = np.arange(len(self.hashes)) - np.repeat(self.starts, self.lengths)
        keys = self.hashes
        for n in range(1, order + 1):
            if n > 1:
                keys = splitmix64(np.roll(keys, 1)) + self.hashes
            yield keys, positions >= n - 2


class NGrams(NamedTuple):
    """Distinct n-grams of a token batch, indexed by length and then key; 0 is the empty n-gram.

    ``context`` is the index of each n-gram without its last token, and ``suffix`` without its first.
    ``of_length[n]`` is the index range for length n, and ``unigrams`` is each token's unigram index.
    """

    keys: np.ndarray
    counts: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    of_length: list[slice]
    unigrams: np.ndarray

    @classmethod
    def of(
        cls, tokens: Tokens, order: int, count_mask: np.ndarray | bool = True
    ) -> NGrams:
        is_counted = np.repeat(
            np.broadcast_to(count_mask, len(tokens.lengths)), tokens.lengths
        )
        lower_order_indices = np.zeros(len(tokens.hashes), np.int32)
        parts = [
            (
                np.zeros(1, np.uint64),
                [is_counted.sum()],
                lower_order_indices[:1],
                lower_order_indices[:1],
            )
        ]
        order_slices, unigrams = [slice(0, 1)], None
        for keys, is_valid in tokens.gram_keys(order):
            unique_keys, inverse = np.unique(keys[is_valid], return_inverse=True)
            positions = np.empty(len(unique_keys), np.int32)
            positions[inverse] = np.flatnonzero(is_valid)
            counts = np.bincount(
                inverse[is_counted[is_valid]], minlength=len(unique_keys)
            )
            parts.append(
                (
                    unique_keys,
                    counts,
                    lower_order_indices[positions - 1],
                    lower_order_indices[positions],
                )
            )
            order_slices.append(
                slice(order_slices[-1].stop, order_slices[-1].stop + len(unique_keys))
            )
            lower_order_indices = np.zeros_like(lower_order_indices)
            lower_order_indices[is_valid] = order_slices[-1].start + inverse
            unigrams = lower_order_indices if unigrams is None else unigrams
        return cls(*map(np.concatenate, zip(*parts)), order_slices, unigrams)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31
