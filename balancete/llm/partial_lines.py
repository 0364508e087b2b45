"""Remove duplicate blocks that start or end mid-line, which line-level hashing cannot detect.

Like a rare line, a ``winnowing`` anchor matches a document to the anchor's first occurrence. Anchors
that are consecutive in both documents form a block. The earlier document may contain only part of a
passage, so every window (a word n-gram of the minimum passage length) that crosses a block boundary
is hashed in both documents and matched to its own first occurrence.

No duplicate window is missed: it contains a shared anchor, so it is either inside a block or crosses
a boundary. At its first occurrence, it cannot be inside a block shared with an earlier document.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from balancete.llm.documents import batched_udf, join_decisions, bloom_prefilter
from balancete.llm.holders import with_first_occurrence
from balancete.llm.winnowing import anchor_word_count, boundary_windows
from balancete.scratch import stage

# A match that extends past a line break by fewer words than this may be coincidental.
_MIN_REMOVED_WORDS = 5

_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
_REMOVAL_SCHEMA = """struct<
    text: string, emptied_lines: array<int>, passages: array<struct<start: int, end: int>>,
    used_spans: array<int>
>"""


def find_duplicate_spans(
    anchors_df: DataFrame, texts_df: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that shares passages with earlier ones.

    Both inputs have ``key`` and ``doc_id``; ``anchors_df`` adds ``anchors`` and ``texts_df`` adds
    ``text``. Each span covers at least ``min_words`` words, from ``start`` to ``end``, that also
    occur in document ``first_id``. Spans are sorted by source document so that each passage is
    attributed to the earliest one.
    """
    blocks = stage(_blocks(anchors_df, anchor_word_count(min_words)))
    long_blocks = blocks.where(col("end") - col("start") >= min_words)
    windows = with_first_occurrence(
        _build_boundary_windows(blocks, texts_df, min_words)
    )
    spans = long_blocks.select("key", "first_id", "start", "end").union(
        windows.select("key", "first.doc_id", "start", "end")
    )
    distinct_spans = collect_set(struct(isnull("first_id"), "first_id", "start", "end"))
    return stage(spans.groupBy("key").agg(sort_array(distinct_spans).alias("spans")))


def remove_passages(text: Column, spans: Column, min_words: int) -> Column:
    """Remove the words covered by ``spans``, which may overlap.

    Returns a struct, or null if nothing is removed. Its ``text`` preserves all line breaks,
    including those of ``emptied_lines``. ``passages`` are zero-based, end-exclusive word ranges
    merged from ``used_spans``.
    """
    remove_udf = batched_udf(
        partial(_remove_spans, min_words=min_words), _REMOVAL_SCHEMA
    )
    return remove_udf(
        when(spans.isNotNull(), text.cast("binary")), spans["start"], spans["end"]
    )


def _blocks(anchors_df: DataFrame, anchor_length: int) -> DataFrame:
    """Merge adjacent or overlapping anchors with the same source document and ``shift``."""
    matches = with_first_occurrence(
        anchors_df.select("key", "doc_id", inline("anchors"))
    )
    diagonals = matches.groupBy(
        "key",
        col("first.key").alias("first_key"),
        col("first.doc_id").alias("first_id"),
        (col("first.place") - col("place")).alias("shift"),
    ).agg(sort_array(collect_set("place")).alias("places"))

    def find_boundaries(direction: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            return coalesce(
                F.abs(position - get("places", index + direction)) > anchor_length,
                lit(True),
            )

        return F.filter("places", is_boundary)

    spans = inline(arrays_zip(find_boundaries(-1), find_boundaries(1)))
    merged = diagonals.select("*", spans.alias("start", "last"))
    return merged.withColumn("end", col("last") + anchor_length).drop("places", "last")


def _build_boundary_windows(
    blocks: DataFrame, texts_df: DataFrame, n_words: int
) -> DataFrame:
    """Return the windows that cross each block's boundaries, in both matched documents."""
    block_spans = blocks.selectExpr(
        "stack(2, key, start, end, first_key, start + shift, end + shift) AS (key, start, end)"
    )
    boundary_aggs = collect_set("start").alias("starts"), collect_set("end").alias(
        "ends"
    )
    boundaries = stage(block_spans.groupBy("key").agg(*boundary_aggs))
    matched_docs = join_decisions(
        bloom_prefilter(texts_df.select("key", "doc_id", "text"), boundaries),
        boundaries,
    )
    windows = boundary_windows(col("text"), col("starts"), col("ends"), n_words)
    return stage(matched_docs.select("key", "doc_id", inline(windows)))


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int], min_words: int
) -> tuple | None:
    if text is None:
        return None
    removal_mask = bytearray(len(text.split()))
    used_spans = []
    for index, (start, end) in enumerate(zip(starts, ends)):
        if 0 in removal_mask[start:end]:
            removal_mask[start:end] = b"\1" * (end - start)
            used_spans.append(index)

    lines = text.split(b"\n")
    emptied_lines = []
    word_offset = 0
    for index, line in enumerate(lines):
        line_mask = removal_mask[word_offset : word_offset + len(line.split())]
        word_offset += len(line_mask)
        if line_mask and 0 not in line_mask:
            lines[index] = b""
            emptied_lines.append(index)
        elif 1 in line_mask:
            lines[index] = _remove_words(
                line, _find_flagged_runs(line_mask, _MIN_REMOVED_WORDS)
            )
    return (
        b"\n".join(lines).decode(errors="replace"),
        emptied_lines,
        _find_flagged_runs(removal_mask, min_words),
        used_spans,
    )


def _find_flagged_runs(flags: bytearray, min_length: int) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\1{%d,}" % min_length, flags)]


def _remove_words(line: bytes, runs: list[tuple[int, int]]) -> bytes:
    """Remove word ranges, preserving the indent, line ending and spacing after remaining words."""
    words = _WORD_WITH_TRAILING_SPACE.findall(line)
    for start, end in reversed(runs):
        del words[start:end]
    return (
        line[: -len(line.lstrip())]
        + b"".join(words).rstrip()
        + line[len(line.rstrip()) :]
    )
