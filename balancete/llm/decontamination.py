"""Detect benchmark contamination in documents using approximate string matching.

Two strings within k edits share at least ``length + 1 - q * (k + 1)`` character q-grams, all on
k + 1 adjacent diagonals of their alignment matrix. Shared q-grams are counted in overlapping bands
of diagonals, and only bands that reach this threshold are aligned (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all ε-matches over a given length", 2006). The filter has no
false negatives.

A passage may start at any character of a benchmark item. Consecutive passages are indexed together
as one section, and q-gram hits are counted per section. If the section's core (the substring shared
by all its passages) is also within the edit budget, each passage is aligned individually.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, pmod, xxhash64

from balancete.llm.documents import (
    batched_udf,
    row_key,
    chunk_by_bytes,
    row_struct,
    text_or_empty,
)
from balancete.llm.ngrams import splitmix64
from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

_SPACE = ord(" ")
_CHARS_PER_BATCH = 2**17
_HITS_PER_BATCH = 2**20
_BANDS_PER_BATCH = 2**12
_MATCHES_SCHEMA = "doc_id bigint, key bigint, section_id bigint, passage_id bigint, edits int, end bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages against documents.

    Text is lowercased and each run of non-alphanumeric characters is collapsed to one space. A
    passage is any window of ``passage_chars`` characters in an item. Shorter items form a single
    passage, and items under ``min_chars`` are skipped as too likely to match by chance. A passage
    has leaked if a document contains it with at most ``edit_percent`` edits per 100 characters.
    A section covers one passage plus those that start in its first half. Each broadcast holds at
    most ``passages_per_index`` sections; larger benchmarks require additional document scans.
    """

    passage_chars: int = 100
    min_chars: int = 30
    edit_percent: int = 10
    q: int = 8
    passages_per_index: int = 40_000

    def __post_init__(self):
        if not self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("min_chars must lie between q and passage_chars")

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance, capped so that at least one q-gram stays intact."""
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)

    @property
    def half_band(self) -> int:
        """Stride between bands in diagonals, equal to half the band width."""
        return int(self.edit_budget(self.passage_chars)) + 1

    @property
    def passages_per_section(self) -> int:
        return (self.passage_chars + 1) // 2

    @property
    def section_chars(self) -> int:
        return self.passage_chars + self.passages_per_section - 1

    @property
    def core_chars(self) -> int:
        """Length of the core: the suffix of a section's first passage shared by all its passages."""
        return self.passage_chars - self.passages_per_section + 1


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``.

    ``n_passages`` counts the distinct matched passages and ``min_edits`` is their lowest edit
    distance. ``end`` is the end offset of the last match in the text, in code points. Null and
    empty texts never match. Rows with the same id, including null, are aggregated together.
    """
    sections = _build_sections(benchmark, matching)
    item_lookup = LookupTable(sections.select("section_id", "item_id"), "section_id")
    leaks = item_lookup.attach(_find_matches(docs, sections, matching), "inner")
    return leaks.groupBy("doc_id", "item_id").agg(
        count_distinct("passage_id").alias("n_passages"),
        F.min("edits").alias("min_edits"),
        F.max("end").alias("end"),
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text contains a leaked passage and return the rest unchanged."""
    leaked_keys = (
        _find_matches(docs, _build_sections(benchmark, matching), matching)
        .select("key")
        .distinct()
    )
    keyed_rows = docs.select(row_struct(), row_key("doc_id", "text").alias("key"))
    return (
        LookupTable(leaked_keys, "key").attach(keyed_rows, "left_anti").select("row.*")
    )


def _build_sections(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    split_udf = batched_udf(
        partial(
            _split_into_sections, folding=_build_case_fold_table(), matching=matching
        ),
        "array<string>",
    )
    sections = benchmark.select(
        "item_id", explode(split_udf(text_or_empty())).alias("section")
    )
    return stage(sections.distinct().withColumn("section_id", xxhash64("section")))


def _split_into_sections(
    text: str, folding: np.ndarray, matching: MatchConfig
) -> list[str]:
    normalised = (
        _normalise(_to_code_points(text), folding)[0]
        .tobytes()
        .decode("utf-32-le")
        .strip()
    )
    if len(normalised) < matching.min_chars:
        return []
    last_start = max(len(normalised) - matching.passage_chars, 0)
    starts = range(0, last_start + 1, matching.passages_per_section)
    return [normalised[start : start + matching.section_chars] for start in starts]


def _find_matches(
    docs: DataFrame, sections: DataFrame, matching: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession
    key = row_key("doc_id", "text").alias("key")
    texts = docs.select(col("doc_id").cast("long"), key, text_or_empty().alias("text"))
    match_dfs = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for block in _blocks(sections.select("section_id", "section").distinct(), matching):
        index = spark.sparkContext.broadcast(
            tuple(_QGramIndex.of(block, _build_case_fold_table(), matching))
        )
        scan = partial(_scan_batches, index=index, matching=matching)
        match_dfs.append(stage(texts.mapInArrow(scan, _MATCHES_SCHEMA)))
        index.unpersist()
    return reduce(DataFrame.union, match_dfs)


def _blocks(sections: DataFrame, matching: MatchConfig) -> Iterator[pa.Table]:
    """Yield sections in hash-partitioned blocks, checking sizes before collecting to the driver."""
    n_blocks = math.ceil(sections.count() / matching.passages_per_index)
    while n_blocks > 1:
        block_sizes = sections.groupBy(pmod("section_id", lit(n_blocks))).count()
        if block_sizes.where(col("count") > matching.passages_per_index).isEmpty():
            break
        n_blocks += 1
    for block_id in range(n_blocks):
        if block := sections.where(
            pmod("section_id", lit(n_blocks)) == block_id
        ).toArrow():
            yield block


class _QGramIndex(NamedTuple):
    """Inverted index from q-gram hash slots to positions in sections, stored as code point rows.

    For each section, ``n_passages`` is its passage count and ``lengths`` its passage length.
    """

    folding: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    n_passages: np.ndarray
    characters: np.ndarray
    slot_starts: np.ndarray
    is_used: np.ndarray
    gram_sections: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(
        cls, sections: pa.Table, folding: np.ndarray, matching: MatchConfig
    ) -> _QGramIndex:
        width = matching.section_chars
        texts = sections["section"].to_pylist()
        lengths = np.array([len(text) for text in texts])
        characters = _to_code_points("".join(text.ljust(width, "\0") for text in texts))
        section_indices, offsets = np.nonzero(
            np.arange(width) + matching.q <= lengths[:, None]
        )
        n_slots = min(2**22, 2 ** (16 * len(section_indices)).bit_length())
        slots = _hash_qgrams(characters, matching.q, n_slots)[
            section_indices * width + offsets
        ]
        slot_sizes = np.bincount(slots, minlength=n_slots)
        slot_order = np.argsort(slots)
        return cls(
            folding,
            sections["section_id"].to_numpy(),
            np.minimum(lengths, matching.passage_chars),
            np.maximum(lengths - matching.passage_chars, 0) + 1,
            characters.reshape(-1, width),
            np.r_[0, np.cumsum(slot_sizes)].astype(np.int32),
            slot_sizes > 0,
            section_indices[slot_order].astype(np.int32),
            offsets[slot_order].astype(np.int32),
        )

    def excerpts(
        self, sections: np.ndarray, offsets: np.ndarray, n_chars: int
    ) -> np.ndarray:
        return sliding_window_view(self.characters, n_chars, axis=1)[sections, offsets]


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Search chunks of concatenated documents, padded so that no match spans two documents."""
    qgram_index = _QGramIndex(*index.value)
    gap = 2 * matching.half_band
    column_names = ["doc_id", "key", "section_id", "passage_id", "edits", "end"]
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _CHARS_PER_BATCH):
            texts = batch["text"][chunk].to_pylist()
            starts = np.cumsum([0, *(len(text) + gap for text in texts)])
            ends = starts[1:]
            code_points = _to_code_points("".join(text + " " * gap for text in texts))
            stream, positions = _normalise(
                code_points, qgram_index.folding, ends[:, None] - 1 - np.arange(gap)
            )
            for sections, passage_ids, edits, match_ends in _search_passages(
                stream, qgram_index, matching
            ):
                midpoints = positions[match_ends - qgram_index.lengths[sections] // 2]
                rows = np.searchsorted(ends, midpoints, side="right")
                end_offsets = (
                    np.minimum(positions[match_ends - 1] + 1, ends[rows] - gap)
                    - starts[rows]
                )
                matched_docs = batch[chunk].select(["doc_id", "key"]).take(rows)
                columns = [
                    *matched_docs.columns,
                    qgram_index.ids[sections],
                    passage_ids,
                    edits,
                    end_offsets,
                ]
                yield pa.record_batch(columns, column_names)


def _search_passages(
    stream: np.ndarray, index: _QGramIndex, matching: MatchConfig
) -> Iterator[tuple]:
    """Yield match batches as (sections, passage ids, edit distances, ends); may have duplicates."""
    overlap = matching.passage_chars + matching.half_band
    pending_ranges = [(0, len(stream))]
    while pending_ranges:
        start, end = pending_ranges.pop()
        should_split = end - start > 2 * _CHARS_PER_BATCH
        if not should_split:
            slots = _hash_qgrams(stream[start:end], matching.q, len(index.is_used))
            positions = np.flatnonzero(index.is_used[slots])
            posting_starts = index.slot_starts[slots[positions]]
            n_hits = index.slot_starts[slots[positions] + 1] - posting_starts
            should_split = n_hits.sum() > _HITS_PER_BATCH and end - start > 2 * overlap
        if should_split:
            mid = (start + end - overlap) // 2
            pending_ranges += [(start, mid + overlap), (mid, end)]
            continue
        sections, diagonals = _find_candidate_bands(
            positions, posting_starts, n_hits, index, matching
        )
        for batch in _batch_slices(len(sections)):
            candidates = _filter_bands_by_core(
                stream, sections[batch], start + diagonals[batch], index, matching
            )
            yield from _align_passages(stream, *candidates, index, matching)


def _batch_slices(n_bands: int) -> Iterator[slice]:
    return (
        slice(start, start + _BANDS_PER_BATCH)
        for start in range(0, n_bands, _BANDS_PER_BATCH)
    )


def _find_candidate_bands(
    positions: np.ndarray,
    posting_starts: np.ndarray,
    n_hits: np.ndarray,
    index: _QGramIndex,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the section and first diagonal of each band that meets the q-gram hit threshold."""
    postings = np.repeat(
        posting_starts - np.cumsum(n_hits) + n_hits, n_hits
    ) + np.arange(n_hits.sum())
    diagonals = (
        np.repeat(positions + matching.section_chars, n_hits)
        - index.gram_offsets[postings]
    )
    bins_per_section = np.int64(diagonals.max(initial=0) // matching.half_band + 2)
    bins = (
        index.gram_sections[postings] * bins_per_section
        + diagonals // matching.half_band
    )
    bins, counts = np.unique(bins, return_counts=True)
    min_hits = matching.min_shared(index.lengths)[bins // bins_per_section]
    # A band spans two bins. A bin that meets the threshold alone also qualifies the band it ends.
    preceding_bins = bins[counts >= min_hits] - 1
    counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
    start_bins = np.union1d(preceding_bins, bins[counts >= min_hits])
    sections, end_bins = np.divmod(start_bins + 1, bins_per_section)
    return sections, (end_bins - 1) * matching.half_band - matching.section_chars


def _filter_bands_by_core(
    stream: np.ndarray,
    sections: np.ndarray,
    bands: np.ndarray,
    index: _QGramIndex,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep bands where the section's core aligns within the edit budget.

    This drops no matches, because the core never needs more edits than a passage containing it.
    """
    lengths = index.lengths[sections]
    offsets = np.maximum(lengths - matching.core_chars, 0)
    cores = index.excerpts(sections, offsets, matching.core_chars)
    edits, _ = _align_bands(stream, cores, lengths - offsets, bands + offsets, matching)
    within_budget = edits <= matching.edit_budget(lengths)
    return sections[within_budget], bands[within_budget]


def _align_passages(
    stream: np.ndarray,
    sections: np.ndarray,
    bands: np.ndarray,
    index: _QGramIndex,
    matching: MatchConfig,
) -> Iterator[tuple]:
    """Align every passage of each band's section and yield those within the edit budget."""
    is_passage = (
        np.arange(matching.passages_per_section) < index.n_passages[sections, None]
    )
    candidates = np.argwhere(is_passage)
    hash_weights = splitmix64(np.arange(1, matching.passage_chars + 1, dtype=np.uint64))
    for batch in _batch_slices(len(candidates)):
        band_indices, offsets = candidates[batch].T
        batch_sections = sections[band_indices]
        lengths = index.lengths[sections[band_indices]]
        passages = index.excerpts(batch_sections, offsets, matching.passage_chars)
        edits, ends = _align_bands(
            stream, passages, lengths, bands[band_indices] + offsets, matching
        )
        is_match = edits <= matching.edit_budget(lengths)
        passage_ids = (passages[is_match] @ hash_weights).view(np.int64)
        yield batch_sections[is_match], passage_ids, edits[is_match], ends[is_match]


def _align_bands(
    stream: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
    diagonals: np.ndarray,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum banded edit distance and the end offset of that alignment."""
    width = 2 * matching.half_band
    n_rows = patterns.shape[1]
    columns = diagonals + np.arange(n_rows + width)[:, None]
    text = np.where(columns >= 0, stream.take(columns, mode="clip"), 0)
    costs = np.zeros((width, len(patterns)), np.min_scalar_type(n_rows + width))
    final_costs = costs.copy()
    distinct_lengths = set(lengths.tolist())
    # Power-of-two steps combine to cover a run of insertions of any length within the band.
    steps = [2**power for power in range((width - 1).bit_length())]
    for row, characters in enumerate(np.ascontiguousarray(patterns.T)):
        deletion_costs = costs[1:] + 1
        costs += text[row : row + width] != characters
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for step in steps:
            np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
        if row + 1 in distinct_lengths:
            np.copyto(final_costs, costs, where=lengths == row + 1)
    return final_costs.min(axis=0).astype(
        np.int32
    ), diagonals + lengths + final_costs.argmin(axis=0)


def _hash_qgrams(characters: np.ndarray, q: int, n_slots: int) -> np.ndarray:
    """Hash q-grams into ``n_slots`` slots (a power of two). Collisions only add candidates."""
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (33 - n_slots.bit_length())


def _normalise(
    code_points: np.ndarray, folding: np.ndarray, gaps: np.ndarray | slice = slice(0)
) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold, zero out ``gaps`` and collapse spaces; return code points and original offsets."""
    folded = folding[code_points]
    folded[gaps] = 0
    keep_mask = folded != _SPACE
    keep_mask[:1] = True
    keep_mask[1:] |= folded[:-1] != _SPACE
    positions = np.flatnonzero(keep_mask)
    return folded[positions], positions


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters, marks and digits to lowercase, and every other code point to a space."""
    folded = (
        character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return _to_code_points("".join(folded))
