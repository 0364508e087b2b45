"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.4 times its word count contributes two guaranteed copies of every document.
For the remaining 0.4, its documents are ranked by random odds divided by their inclusion odds and
selected in that order. The sample size is fixed in words, so each source is within half a document
of its target regardless of how much document lengths vary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    xxhash64,
)

from balancete.llm.documents import (
    WORD_PATTERN,
    join_decisions,
    row_key,
    row_struct,
    text_or_empty,
)
from balancete.operators.lookup import LookupTable
from balancete.operators.ordered import OrderedRows, with_serial_ids
from balancete.scratch import stage


def round_robin_weights(*weights: float) -> Callable[[Column, Column], Column]:
    """Assign the given weights to sources in round-robin order."""
    values = [float(weight) for weight in weights]
    return lambda _, position: lit(values)[((position - 1) % len(values)).cast("int")]


def weights_by_name(weights: dict[str, float]) -> Callable[[Column, Column], Column]:
    """Assign weights by source name, excluding unlisted sources from the mix."""
    entries = [
        part for name, weight in weights.items() for part in (name, float(weight))
    ]
    return lambda source, _: try_element_at(create_map(*map(lit, entries)), source)


def log_size(size: Column) -> Column:
    """Return a log-scaled priority that mildly favors longer documents (3x for 1,000 words vs. 6)."""
    return log2(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``weight`` takes a source's name and its 1-based position in code point order (nulls last).
    ``share`` is the total output size as a fraction of the corpus word count. Each source is capped
    at ``max_copies`` times its own word count, and any shortfall is redistributed to the others by
    weight, up to their caps. Within a source, the probability of an extra copy is proportional to
    the ``priority`` of the document's size.
    """

    weight: Callable[[Column, Column], Column] = round_robin_weights(1, 2, 3)
    share: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = log_size
    seed: int = 0


def build_mixing_plan(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size`` and number of ``copies`` to emit.

    ``source_size`` and ``target`` describe the document's source. All sizes are word counts. Null
    is treated as its own source, and a source without words has target 0. Sampling depends only on
    the seed and each row's ID, source and text, so reruns are deterministic and rows that match on
    these columns are sampled together.
    """
    sizes_df = _compute_document_sizes(docs_df)
    plan_df = join_decisions(sizes_df, _sample_copy_counts(sizes_df, config))
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_corpus(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Emit each row unchanged, as many times as the mixing plan specifies."""
    copies_df = (
        _sample_copy_counts(_compute_document_sizes(docs_df), config)
        .where(col("copies") > 0)
        .select("key", "copies")
    )
    sampled_df = join_decisions(
        docs_df.select(row_struct(), _document_key()), copies_df
    )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _document_key() -> Column:
    return row_key("doc_id", "source", "text").alias("key")


def _compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return stage(
        docs_df.select(_document_key(), "doc_id", "source", size.alias("size"))
    )


def _sample_copy_counts(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of ``copies`` per distinct ``key``, with its source's size and target."""
    size = col("size")
    priority = config.priority(col("size"))
    sources_df = sizes_df.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        # Sum as decimals so the result does not depend on the order of addition.
        F.sum((size * priority).cast("decimal(28,6)"))
        .cast("double")
        .alias("priority_mass"),
    )
    stratum = row_key("source").alias("stratum")
    targets_df = _with_target_sizes(sources_df, config).select(
        stratum, "source_size", "priority_mass", "target"
    )
    sampling_units_df = sizes_df.groupBy("key", stratum, "size").agg(
        F.sum(size).alias("words")
    )

    base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - base_copies * col("source_size")
    inclusion_prob = least(
        lit(1.0), try_divide(remaining_words * priority, col("priority_mass"))
    )
    uniform = (shiftrightunsigned(xxhash64("key", lit(config.seed)), 12) + 0.5) / 2**52
    odds_ratio = try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    rank = coalesce(odds_ratio, lit(float("inf")))
    ranked_df = (
        LookupTable(targets_df, "stratum")
        .attach(sampling_units_df)
        .withColumn("rank", rank)
    )

    ordered_rows = OrderedRows.of(ranked_df, ["rank", "key"], ["stratum"])
    running_sums_df = ordered_rows.with_running_sums(so_far=col("words")).rows
    is_sampled = col("so_far") - col("words") / 2 < remaining_words
    copies = (base_copies + is_sampled.cast("int")).cast("int")
    return running_sums_df.select(
        "key", "source_size", "target", copies.alias("copies")
    )


def _with_target_sizes(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, capping each source at its limit (water-filling).

    Sources saturate in order of their limit-to-weight ratio. Assuming all sources before a given
    one are saturated, the remaining words divided by the remaining weight is a lower bound on the
    words per unit weight of the unsaturated sources. The largest such bound is exact.
    """
    null_flagged_df = sources_df.withColumn("is_last", isnull("source"))
    indexed_df = with_serial_ids(null_flagged_df, ["is_last", "source"], name="place")
    weight = col("weight")
    limit = col("source_size") * config.max_copies
    weighted_df = indexed_df.withColumn(
        "weight", greatest(config.weight(col("source"), col("place")), lit(0.0))
    ).withColumns({"room": try_divide(limit, weight), "corpus": lit(0)})

    ordered_sources = OrderedRows.of(
        weighted_df.where(weight > 0), ["room", "place"], ["corpus"]
    )
    running_sums_df = ordered_sources.with_running_sums(
        limits=limit, weights=weight
    ).rows
    total_words, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    remaining_words = (total_words or 0) * config.share - (col("limits") - limit)
    remaining_weight = greatest(lit(total_weight) - (col("weights") - weight), weight)
    (words_per_weight,) = running_sums_df.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    return weighted_df.withColumn(
        "target", least(limit.cast("double"), weight * (words_per_weight or 0.0))
    )
