"""Deduplicate blocks of lines across documents, keeping the first occurrence.

Overlapping documents are found through hashes of rare lines. A line is rare if it is too long to
recur by chance; shorter lines are hashed together with enough neighbors to reach that length. Each
document containing such a hash is paired only with the first document containing it, so a passage
in a million documents yields a million pairs and no frequency cap is needed. Each pair is aligned
by patience diff on line hashes, and shared blocks are removed from the later document. Longer
blocks that begin or end mid-line are aligned by ``partial_lines`` and also removed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from balancete.functions.columns import with_computed_columns
from balancete.llm import partial_lines, winnowing
from balancete.llm.documents import (
    WORD_PATTERN,
    batched_udf,
    join_decisions,
    row_key,
    row_struct,
    text_or_empty,
)
from balancete.llm.holders import with_first_occurrence
from balancete.llm.patience import align
from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

MIN_BLOCK_WORDS = 20
MIN_PASSAGE_WORDS = 50
MIN_REMAINING_WORDS = 10

_LINE_SIGNATURE_SCHEMA = "struct<numbers: array<int>, hashes: array<bigint>, sizes: array<int>, rare: array<bigint>>"


def remove_duplicate_blocks(
    docs_df: DataFrame,
    min_block_words: int = MIN_BLOCK_WORDS,
    min_passage_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, its deduplicated ``text``, and what was removed.

    Removes duplicate whole-line blocks of at least ``min_block_words`` words, and duplicate
    passages of at least ``min_passage_words`` words regardless of line boundaries. Repeats within
    the first document are kept, as are up to four words by which a passage extends into another
    line. ``removed_lines`` and the word offsets in ``common_passages`` are zero-based, and
    ``copied_from`` lists the IDs of the earlier documents.

    Lines are compared by their words; blank lines do not split blocks and are not removed.
    Documents are ordered by ``doc_id`` (nulls last), with ties broken by a hash of the text. Rows
    with the same ID and text count as one document and are not deduplicated against each other.
    Null text stays null.
    """
    return _remove_duplicate_text(docs_df, min_block_words, min_passage_words).drop(
        "row"
    )


def deduplicate_lines(
    docs_df: DataFrame,
    min_block_words: int = MIN_BLOCK_WORDS,
    min_passage_words: int = MIN_PASSAGE_WORDS,
    min_remaining_words: int = MIN_REMAINING_WORDS,
) -> DataFrame:
    """Deduplicate ``text`` and drop rows that this shortens to under ``min_remaining_words``."""
    deduped_df = _remove_duplicate_text(docs_df, min_block_words, min_passage_words)
    is_unchanged = (size("removed_lines") == 0) & (size("common_passages") == 0)
    filtered_df = deduped_df.where(
        is_unchanged | (regexp_count("text", lit(WORD_PATTERN)) >= min_remaining_words)
    )
    return filtered_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_text(
    docs_df: DataFrame, min_block_words: int, min_passage_words: int
) -> DataFrame:
    keyed_df = docs_df.select(
        row_struct(), "doc_id", "text", row_key("doc_id", "text").alias("key")
    )
    signature_udf = batched_udf(
        partial(_compute_line_signature, min_words=min_block_words),
        _LINE_SIGNATURE_SCHEMA,
    )
    fingerprinted_df = keyed_df.withColumns(
        {
            "outline": signature_udf(text_or_empty().cast("binary")),
            "anchors": winnowing.select_anchors(text_or_empty(), min_passage_words),
        }
    )
    signatures_df = stage(
        fingerprinted_df.select("key", "doc_id", "outline.*", "anchors")
    )
    removals_df = join_decisions(
        keyed_df, _find_lines_to_remove(signatures_df, min_block_words), "left"
    )
    spans_df = partial_lines.find_duplicate_spans(
        signatures_df, keyed_df, min_passage_words
    )
    passage_removal = partial_lines.remove_passages(
        col("text"), col("spans"), min_passage_words
    )
    return _apply_line_removals(
        with_computed_columns(
            join_decisions(removals_df, spans_df, "left"), cut=passage_removal
        )
    )


def _apply_line_removals(removals_df: DataFrame) -> DataFrame:
    """Drop duplicate lines from each text, starting from the passage removal result in ``cut``."""

    def sorted_union(*arrays: Column | str) -> Column:
        return sort_array(
            array_union(*(coalesce(array, F.array()) for array in arrays))
        )

    source_ids = transform(
        "cut.used_spans", lambda index: col("spans")[index]["first_id"]
    )
    text = coalesce("cut.text", "text")
    lines = col("lines")
    removed_indices = col("removed")
    merged_df = with_computed_columns(
        removals_df, removed=sorted_union("removed_lines", "cut.emptied_lines")
    )
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    deduped_text = array_join(
        transform(remaining_indices, lambda index: lines[index]), "\n"
    )
    return with_computed_columns(
        merged_df, lines=when(size(removed_indices) > 0, split(text, "\n"))
    ).select(
        "row",
        "doc_id",
        when(lines.isNull(), text).otherwise(deduped_text).alias("text"),
        removed_indices.alias("removed_lines"),
        coalesce("cut.passages", F.array()).alias("common_passages"),
        sorted_union("copied_from", array_compact(source_ids)).alias("copied_from"),
    )


def _find_lines_to_remove(signatures_df: DataFrame, min_words: int) -> DataFrame:
    earlier_df = signatures_df.selectExpr("key AS first_key", "hashes AS first_hashes")
    later_df = signatures_df.select("key", "numbers", "hashes", "sizes")
    pairs_df = (
        LookupTable(earlier_df, "first_key")
        .attach(_find_candidate_pairs(signatures_df), "inner")
        .join(later_df, "key")
    )
    duplicates_udf = batched_udf(
        partial(_find_duplicate_lines, min_words=min_words), "array<int>"
    )
    aligned_df = pairs_df.withColumn(
        "common", duplicates_udf("numbers", "hashes", "sizes", "first_hashes")
    )
    all_duplicate_lines = array_distinct(flatten(collect_set("common")))
    return stage(
        aligned_df.groupBy("key").agg(
            sort_array(all_duplicate_lines).alias("removed_lines"),
            sort_array(collect_set("first_id")).alias("copied_from"),
        )
    )


def _find_candidate_pairs(signatures_df: DataFrame) -> DataFrame:
    """Pair each document with the first document containing each of its rare hashes."""
    occurrences_df = signatures_df.select(
        "key", "doc_id", explode("rare").alias("hash")
    )
    pairs_df = with_first_occurrence(occurrences_df).select(
        "key", "first.key", "first.doc_id"
    )
    return stage(pairs_df.toDF("key", "first_key", "first_id").distinct())


def _compute_line_signature(
    text: bytes, min_words: int
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return each non-blank line's number, hash and word count, plus the text's rare hashes."""
    numbers, hashes, sizes = [], [], []
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            numbers.append(line_number)
            hashes.append(_signed_hash(b" ".join(words)))
            sizes.append(len(words))
    hash_array = np.array(hashes, np.int64)
    rare_hashes = {
        _signed_hash(hash_array[window])
        for window in _find_minimal_line_windows(sizes, min_words)
    }
    return numbers, hashes, sizes, sorted(rare_hashes)


def _signed_hash(data: bytes | np.ndarray) -> int:
    return xxh3_64_intdigest(data) - 2**63


def _find_minimal_line_windows(sizes: Sequence[int], min_words: int) -> set[slice]:
    """Return the shortest windows of at least ``min_words`` words starting or ending at each line."""
    prefix_sums = [0, *accumulate(sizes)]
    windows = set()
    for line in range(len(sizes)):
        windows.add(
            slice(line, bisect_left(prefix_sums, prefix_sums[line] + min_words))
        )
        windows.add(
            slice(
                bisect_right(prefix_sums, prefix_sums[line + 1] - min_words) - 1,
                line + 1,
            )
        )
    return {
        window for window in windows if 0 <= window.start < window.stop <= len(sizes)
    }


def _find_duplicate_lines(
    numbers: list[int],
    hashes: list[int],
    sizes: list[int],
    earlier: list[int],
    min_words: int,
) -> list[int]:
    """Return the line numbers of all blocks that a document shares with an earlier document."""
    duplicate_indices: set[int] = set()
    matches = enumerate(align(hashes, earlier))
    for _, block in groupby(
        matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        indices = [index for _, (index, _) in block]
        if sum(sizes[index] for index in indices) >= min_words:
            duplicate_indices.update(indices)

    # Alignment preserves order and so misses moved or repeated blocks; check for those separately.
    windows_by_length: dict[int, set[tuple[int, ...]]] = {}
    for window in _find_minimal_line_windows(sizes, min_words):
        indices = range(window.start, window.stop)
        if not duplicate_indices.issuperset(indices):
            if len(indices) not in windows_by_length:
                windows_by_length[len(indices)] = set(
                    zip(*(earlier[i:] for i in range(len(indices))))
                )
            if tuple(hashes[window]) in windows_by_length[len(indices)]:
                duplicate_indices.update(indices)
    return [numbers[index] for index in sorted(duplicate_indices)]
