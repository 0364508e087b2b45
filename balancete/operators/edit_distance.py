"""Exact edit-distance join that uses blocking to limit the number of candidate pairs.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them
unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments
therefore serve as blocking keys, and only strings in the same block are compared.

Real names share long substrings, such as a legal suffix, which produces oversized blocks. These are
never compared directly. Instead, the shared segment is removed from every string in the block,
which preserves distances up to ``k``. Any common prefix and suffix are also stripped, and the
remainder is blocked again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

BLOCK_SIZE = 128


def fuzzy_self_join(
    texts: DataFrame, max_edits: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of different ``text`` values within ``max_edits`` of each other.

    ``text`` must be unique. The result has ``text_a``, ``text_b`` and ``distance``, where
    ``text_a < text_b``.
    """
    matches = _find_matches(texts, texts, max_edits, range(max_edits + 1), block_size)
    pairs = matches.where(col("distance") > 0).select(
        least("text", "match").alias("text_a"),
        greatest("text", "match").alias("text_b"),
        "distance",
    )
    return pairs.distinct()


def fuzzy_join(
    texts: DataFrame,
    dictionary: DataFrame,
    max_edits: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Join each ``text`` to every dictionary ``match`` within ``max_edits``.

    Both inputs must have a unique ``text`` column. The result also includes ``distance``. The
    dictionary is the lookup side of the join, so it should be the smaller input.
    """
    length_diffs = range(-max_edits, max_edits + 1)
    return _find_matches(
        texts, dictionary, max_edits, length_diffs, block_size
    ).distinct()


def _find_matches(
    texts: DataFrame,
    dictionary: DataFrame,
    max_edits: int,
    length_diffs: range,
    block_size: int,
) -> DataFrame:
    """Find matches with ``len(text) - len(match)`` in ``length_diffs``. May return duplicates."""
    initial_cols = {"rest": col("text"), "block": lit(0)}
    entries = (
        dictionary.select("text")
        .withColumns(initial_cols)
        .withColumnRenamed("text", "match")
    )
    probes = texts.select("text", explode(lit(list(length_diffs))).alias("surplus"))
    probes = probes.withColumns(initial_cols)

    candidate_dfs = []
    while True:
        entries = _block_entries(entries, max_edits)
        probes = _block_probes(probes, max_edits)
        # Entries in a block with at most max_edits characters left all match each other.
        block_sizes = entries.where(length("rest") > max_edits).groupBy("block").count()
        oversized_blocks = LookupTable(
            block_sizes.where(col("count") > block_size).select("block"), "block"
        )
        small_blocks = LookupTable(
            oversized_blocks.attach(entries, "left_anti").select("block", "match"),
            "block",
        )
        candidate_dfs.append(
            small_blocks.attach(probes.select("block", "text"), "inner").select(
                "text", "match"
            )
        )
        if oversized_blocks.table.isEmpty():
            break
        entries = stage(oversized_blocks.attach(entries, "left_semi"))
        probes = stage(oversized_blocks.attach(probes, "left_semi"))
        entries, probes = _without_common_edges(entries, probes)

    distance = levenshtein("text", "match", max_edits)
    candidates = reduce(DataFrame.union, candidate_dfs).withColumn("distance", distance)
    return candidates.where(col("distance") >= 0)


def _without_common_edges(entries: DataFrame, probes: DataFrame) -> list[DataFrame]:
    """Strip each block's common prefix and suffix from ``rest``.

    A prefix shared by a block's minimum and maximum strings is shared by all of its strings.
    """
    remainder = col("rest")

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (
            split(agg_func(text), "") for agg_func in (F.min, F.max)
        )
        return (
            array_position(
                array_append(zip_with(min_chars, max_chars, is_equal), False), False
            )
            - 1
        )

    def is_equal(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right)

    min_length = F.min(length(remainder))
    prefix_length = least(common_prefix_length(remainder), min_length)
    suffix_length = least(
        common_prefix_length(reverse(remainder)), min_length - prefix_length
    )
    combined = entries.select("block", "rest").union(probes.select("block", "rest"))
    affixes = LookupTable(
        combined.groupBy("block").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        ),
        "block",
    )
    stripped = expr("substr(rest, head + 1, length(rest) - head - tail)")
    joined_dfs = (affixes.attach(df) for df in (entries, probes))
    return [df.withColumn("rest", stripped).drop("head", "tail") for df in joined_dfs]


def _block_entries(entries: DataFrame, max_edits: int) -> DataFrame:
    segments = entries.withColumn("segment", explode(lit(list(range(max_edits + 1)))))
    return _extend_blocking_key(segments, length("rest"), lit(0), max_edits).drop(
        "segment"
    )


def _block_probes(probes: DataFrame, max_edits: int) -> DataFrame:
    # Every match has an unchanged segment i with at most i edits before it and max_edits - i after.
    alignments = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")
    entry_length = length("rest") - length_diff
    aligned = probes.select("*", inline(array(*alignments))).where(
        (F.abs(length_diff - shift) <= max_edits - segment) & (entry_length >= 0)
    )
    return _extend_blocking_key(aligned, entry_length, shift, max_edits).drop(
        "segment", "shift"
    )


def _extend_blocking_key(
    df: DataFrame, entry_length: Column, shift: Column, max_edits: int
) -> DataFrame:
    """Remove one segment from ``rest`` and hash it into the ``block`` key."""
    segment = col("segment")
    remainder = col("rest")
    start = (entry_length * segment / (max_edits + 1)).cast("int") + shift
    end = (entry_length * (segment + 1) / (max_edits + 1)).cast("int") + shift
    segment_text = substr(remainder, start + 1, end - start)
    return df.where((start >= 0) & (end <= length(remainder))).withColumns(
        {
            "block": xxhash64("block", entry_length, segment, segment_text),
            "rest": concat(F.left(remainder, start), substr(remainder, end + 1)),
        }
    )
