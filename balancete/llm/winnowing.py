"""Winnowing fingerprints: select anchors (word n-grams) from a text based only on their hashes.

An anchor is just over half a passage long. Within every passage, the n-gram with the minimum hash
is selected (Schleimer, Wilkerson and Aiken, 2003). A passage therefore yields the same anchor
regardless of its position or line wrapping, and consecutive anchors in a text overlap.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from balancete.llm.documents import batched_udf, chunk_by_bytes
from balancete.llm.ngrams import splitmix64

_BYTES_PER_BATCH = 2**17
_WINDOWS_PER_BATCH = 2**11
_ANCHORS_TYPE = pa.list_(pa.struct({"hash": pa.int64(), "place": pa.int32()}))
_WINDOWS_SCHEMA = "array<struct<hash: bigint, start: int, end: int>>"
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def anchor_word_count(passage_words: int) -> int:
    return passage_words // 2 + 1


def select_anchors(text: Column, passage_words: int) -> Column:
    """Return the ``hash`` and word offset (``place``) of each anchor in a non-null text.

    Texts with fewer than ``passage_words`` words have no anchors.
    """

    def winnow_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_bytes(texts, _BYTES_PER_BATCH)
        anchors = (_winnow(texts[chunk].to_pylist(), passage_words) for chunk in chunks)
        return pa.concat_arrays([pa.array([], _ANCHORS_TYPE), *anchors])

    return arrow_udf(winnow_batch, "array<struct<hash: bigint, place: int>>")(
        text.cast("binary")
    )


def boundary_windows(
    text: Column, starts: Column, ends: Column, passage_words: int
) -> Column:
    """Return the ``hash``, ``start`` and ``end`` of windows that cross a text's block boundaries.

    A window spans ``passage_words`` words and is included if its anchor is on the inner side of the
    boundary it crosses. If that anchor repeats in the text, another text could match any of its
    occurrences, so all its windows are included. Identical windows that overlap or adjoin are merged.
    """
    windows_udf = batched_udf(
        partial(_compute_boundary_windows, passage_words=passage_words), _WINDOWS_SCHEMA
    )
    return windows_udf(text.cast("binary"), starts, ends)


def _winnow(texts: list[bytes], passage_words: int) -> pa.Array:
    word_hashes, starts = _hash_words(b" ".join([b"", *texts, b" " * 16]))
    if len(word_hashes) < passage_words:
        return pa.array([[]] * len(texts), _ANCHORS_TYPE)
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    length = anchor_word_count(passage_words)
    hashes = np.correlate(word_hashes, _hash_multipliers(length)).view(np.int64)

    window_size = passage_words - length + 1
    windows = sliding_window_view(hashes, window_size)
    batch_starts = range(0, len(windows), _WINDOWS_PER_BATCH)
    min_offsets = np.concatenate(
        [windows[n : n + _WINDOWS_PER_BATCH].argmin(axis=1) for n in batch_starts]
    )
    window_starts = np.arange(len(windows))
    text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))[: len(windows)]
    selected = (window_starts + min_offsets)[window_starts + passage_words <= text_ends]
    selected = selected[np.diff(selected, prepend=-1) > 0]
    positions = (
        selected - text_offsets[np.searchsorted(text_offsets, selected, "right") - 1]
    )

    # Repetitive text would yield an anchor at every word. Keeping two per window preserves overlap.
    is_new_run = (np.diff(hashes[selected]) != 0) | (
        np.diff(selected - positions % window_size) != 0
    )
    keep_mask = np.ones(len(selected), bool)
    keep_mask[1:-1] = is_new_run[1:] | is_new_run[:-1]
    selected = selected[keep_mask]
    positions = positions[keep_mask].astype(np.int32)
    anchors = pa.StructArray.from_arrays(
        [hashes[selected], positions], ["hash", "place"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(selected, text_offsets).astype(np.int32), anchors
    )


def _compute_boundary_windows(
    text: bytes, starts: list[int], ends: list[int], passage_words: int
) -> list[tuple[int, int, int]]:
    word_hashes, _ = _hash_words(b" " + text + b" " * 16)
    length = anchor_word_count(passage_words)
    ngram_hashes = np.correlate(word_hashes, _hash_multipliers(length)).view(np.int64)
    max_offset = passage_words - length
    min_hashes = sliding_window_view(ngram_hashes, len(ngram_hashes) - max_offset).min(
        axis=0
    )

    is_inside = np.zeros(len(ngram_hashes), bool)
    is_crossing = np.zeros(len(min_hashes), bool)
    for start in starts:
        is_inside[start : start + max_offset] = is_crossing[
            max(start - max_offset, 0) : start
        ] = True
    for end in ends:
        last_ngrams = slice(max(end - passage_words + 1, 0), end - length + 1)
        is_inside[last_ngrams] = is_crossing[last_ngrams] = True
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    positions = np.flatnonzero(is_crossing | _isin_sorted(min_hashes, duplicate_hashes))
    positions = positions[
        _isin_sorted(min_hashes[positions], np.sort(ngram_hashes[is_inside]))
    ]

    # The first and last n-grams cover the whole window, so their hashes are enough to identify it.
    hashes = (
        splitmix64(ngram_hashes[positions].view(np.uint64)).view(np.int64)
        + ngram_hashes[positions + max_offset]
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    positions = positions[order]
    is_group_boundary = np.ones(len(positions) + 1, bool)
    is_group_boundary[1:-1] = (hashes[1:] != hashes[:-1]) | (
        positions[1:] - positions[:-1] > passage_words
    )
    is_first = is_group_boundary[:-1]
    is_last = is_group_boundary[1:]
    columns = hashes[is_first], positions[is_first], positions[is_last] + passage_words
    return list(zip(*(column.tolist() for column in columns)))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )


@cache
def _hash_multipliers(length: int) -> np.ndarray:
    return splitmix64(np.arange(1, length + 1, dtype=np.uint64)) | 1


def _hash_words(padded_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and byte offset. Requires one leading and 16 trailing spaces."""
    byte_values = np.frombuffer(padded_text, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts

    # Nearly all words fit in two 64-bit integers, which are read directly from the buffer.
    uint64_view = np.ndarray(len(padded_text) - 7, "<u8", padded_text, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    long_words = np.flatnonzero(lengths > 8)
    next_bytes = uint64_view[starts[long_words] + 8] & _LOW_BYTE_MASKS.take(
        lengths[long_words] - 8, mode="clip"
    )
    hashes[long_words] = splitmix64(hashes[long_words] + next_bytes)
    for i in np.flatnonzero(lengths > 16):
        hashes[i] = xxh3_64_intdigest(padded_text[starts[i] : ends[i]])
    return hashes + lengths.view(np.uint64), starts
