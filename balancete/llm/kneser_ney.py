"""Perplexity-based quality filter using a modified Kneser-Ney model trained on trusted text.

Each language has its own models and threshold. Documents are split into two folds, and each is
scored by the model trained on the other fold to prevent training data leakage.

An interpolated model can be written as one additive weight per n-gram, such that a text's log
probability is the sum of its n-gram weights. Scoring is then a hash-partitioned join of the
documents' n-grams with the model, followed by a sum. Two fixed-size broadcast tables reduce the
size and skew of that join: a cache of the most frequent n-grams, and a Bloom filter that drops
unknown ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from balancete.llm.documents import row_key, chunk_by_bytes, text_or_empty
from balancete.llm.ngrams import NGrams, Tokens
from balancete.operators.lookup import LookupTable
from balancete.operators.percentiles import discrete_percentiles
from balancete.scratch import stage

_BYTES_PER_BATCH = 2**20
_MODEL_SCHEMA = "gram bigint, demand bigint, weight bigint"
_REQUESTS_SCHEMA = (
    "key bigint, gram bigint, text struct<n_tokens: bigint, answered: bigint>"
)

# Log10 weights are stored as fixed-point integers, so sums do not depend on the order of addition.
_FIXED_POINT_UNIT = 1e-9

# Discounts for counts of 0, 1, 2 and 3+, used when the sample is too small to estimate them.
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])

# Many duplicates can collapse the interquartile range, making it unrepresentative of other texts.
_MIN_IQR = 0.1

# A key's low bits select its slot. The 6-bit groups at these offsets select its bits in that slot.
_BLOOM_SHIFTS = (58, 52, 46)


@dataclass(frozen=True)
class PerplexityFilterConfig:
    """Training and threshold settings for the perplexity filter.

    Each model is trained on at most ``sample_docs`` distinct trusted texts, sampled by hash, up to
    a total of ``sample_bytes``. A document is rejected if its log perplexity is more than ``reach``
    interquartile ranges above the upper quartile of all documents in its language; 0 puts the
    threshold at the quartile itself. ``slot_bits`` sizes the broadcast tables (24 bytes per slot)
    and does not affect the result.
    """

    order: int = 3
    sample_docs: int = 500
    sample_bytes: int = 8 * 2**20
    reach: float = 3.0
    slot_bits: int = 20


def classify_by_perplexity(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    config: PerplexityFilterConfig = PerplexityFilterConfig(),
) -> DataFrame:
    """Score every document, training on those whose ``doc_id`` is in ``trusted_df``.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the ``quartile`` (1 to 4) within the
    language, the language's ``threshold`` and a ``kept`` flag. Null is treated as its own language.
    Documents without words are rejected. Documents whose language has no trusted text in the other
    fold get a null perplexity and are kept.
    """
    keyed_df = docs_df.select(
        row_key("doc_id", "lang", "text").alias("key"),
        "doc_id",
        "lang",
        text_or_empty().alias("text"),
    ).withColumn("text_id", row_key("lang", "text"))
    metadata_df = stage(
        keyed_df.withColumn("n_bytes", octet_length("text")).drop("text")
    )
    model_df = stage(
        _fit_models(
            keyed_df,
            _sample_training_keys(metadata_df, trusted_df, config),
            config.order,
        )
    )
    sums_df = _sum_weights(keyed_df, model_df, config)

    # Duplicate rows share a key, so the sums for that key include every copy.
    row_counts_df = metadata_df.groupBy("key").count()
    is_scored = col("weight") != 0
    scores_df = sums_df.join(row_counts_df, "key").select(
        "key",
        expr("n_tokens div count").alias("n_tokens"),
        when(is_scored, -col("weight") * _FIXED_POINT_UNIT / col("n_tokens")).alias(
            "log_perplexity"
        ),
    )
    scored_df = stage(
        metadata_df.select("key", "doc_id", "lang").join(scores_df, "key").drop("key")
    )
    return _with_verdicts(scored_df, config.reach)


def compute_ngram_weights(ngrams: NGrams) -> np.ndarray:
    """Compute each n-gram's additive log10 weight, with smoothing per Chen and Goodman (1998).

    The empty n-gram applies to every token and carries the weight of an unknown word. A longer
    n-gram's weight is its gain over backing off, plus its backoff cost at the next token.
    """
    n_ngrams = len(ngrams.keys)
    continuation_counts = np.bincount(ngrams.suffix[1:], minlength=n_ngrams)
    # Only highest-order n-grams and those that start a text lack a preceding word; use raw counts.
    counts = np.where(continuation_counts > 0, continuation_counts, ngrams.counts)
    probs = np.empty(n_ngrams)
    backoffs = np.ones(n_ngrams)
    probs[0] = 1 / ngrams.of_length[1].stop
    for order_slice in ngrams.of_length[1:]:
        context = ngrams.context[order_slice]
        suffix = ngrams.suffix[order_slice]
        order_counts = counts[order_slice]
        discounts = _estimate_discounts(order_counts)[np.minimum(order_counts, 3)]
        totals = np.bincount(context, order_counts)[context]
        backoffs[context] = np.bincount(context, discounts)[context] / totals
        probs[order_slice] = (order_counts - discounts) / totals + backoffs[
            context
        ] * probs[suffix]
    backoff_probs = backoffs[ngrams.context] * probs[ngrams.suffix]
    backoff_probs[0] = 1
    return np.log10(probs * backoffs / backoff_probs)


def _estimate_discounts(counts: np.ndarray) -> np.ndarray:
    n = np.bincount(np.minimum(counts, 5), minlength=5)
    if not n[1:5].all():
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, 4)
    discounts = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
    return np.r_[0, discounts] if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _model_id(fold_shift: int) -> Column:
    """Return the model ID, XORed into n-gram keys, for a row's own fold (0) or the other (1)."""
    return xxhash64(
        row_key("lang"), col("text_id").bitwiseAND(1).bitwiseXOR(fold_shift)
    )


def _sample_training_keys(
    metadata_df: DataFrame, trusted_df: DataFrame, config: PerplexityFilterConfig
) -> DataFrame:
    """Return one row ``key`` for each distinct text in the training sample."""
    candidates_df = (
        metadata_df.join(trusted_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .where(col("n_bytes").between(1, config.sample_bytes))
        .groupBy(_model_id(0).alias("model"), "text_id", "n_bytes")
        .agg(F.min("key").alias("key"))
    )
    model_window = Window.partitionBy("model").orderBy("text_id")
    return (
        candidates_df.withColumn("place", row_number().over(model_window))
        .where(col("place") <= config.sample_docs)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(model_window))
        .where(col("bytes_so_far") <= config.sample_bytes)
        .select("key")
    )


def _fit_models(docs_df: DataFrame, sample_keys_df: DataFrame, order: int) -> DataFrame:
    def fit_model(texts: pa.Table) -> pa.Table:
        ngrams = NGrams.of(Tokens.of(texts["text"].to_pylist()), order)
        keys = ngrams.keys.view(np.int64) ^ texts["model"][0].as_py()
        weights = np.rint(compute_ngram_weights(ngrams) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
        # A unigram seen once is far more likely to recur than a longer n-gram seen once.
        cache_priority = 2 * (ngrams.counts - 1)
        cache_priority[ngrams.of_length[1]] += 1
        return pa.table({"gram": keys, "demand": cache_priority, "weight": weights})

    sampled_df = LookupTable(sample_keys_df, "key").attach(docs_df, "left_semi")
    training_df = sampled_df.select(
        _model_id(0).alias("model"), col("text").cast("binary")
    ).distinct()
    return training_df.groupBy("model").applyInArrow(fit_model, _MODEL_SCHEMA)


def _sum_weights(
    docs_df: DataFrame, model_df: DataFrame, config: PerplexityFilterConfig
) -> DataFrame:
    tables = docs_df.sparkSession.sparkContext.broadcast(
        _build_slot_tables(model_df, 2**config.slot_bits)
    )
    texts_df = docs_df.select(
        "key", _model_id(1).alias("model"), col("text").cast("binary")
    )
    requests_df = texts_df.mapInArrow(
        partial(_build_lookup_requests, tables=tables, order=config.order),
        _REQUESTS_SCHEMA,
    )
    joined_df = requests_df.join(
        model_df.select("gram", "weight").hint("shuffle_hash"), "gram", "left"
    )
    return joined_df.groupBy("key").agg(
        F.sum("text.n_tokens").alias("n_tokens"),
        F.sum(coalesce("text.answered", "weight")).alias("weight"),
    )


def _build_slot_tables(model_df: DataFrame, n_slots: int) -> np.ndarray:
    """Build each slot's Bloom filter bits and cache its highest-priority n-gram and weight."""
    slot = col("gram").bitwiseAND(n_slots - 1).cast("int").alias("slot")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {n}) & 63))" for n in _BLOOM_SHIFTS
    )
    bloom_table = (
        model_df.groupBy(slot).agg(bit_or(expr(mask_sql)).alias("marks")).toArrow()
    )
    top_ngram = F.max(struct("demand", "gram", "weight")).alias("best")
    frequent_df = (
        model_df.where(col("demand") > 0)
        .groupBy(slot)
        .agg(top_ngram)
        .select("slot", "best.*")
    )
    cache_table = frequent_df.drop("demand").toArrow()

    tables = np.zeros((3, n_slots), np.int64)
    tables[0, bloom_table["slot"]] = bloom_table["marks"]
    tables[1:, cache_table["slot"]] = (
        cache_table["gram"].to_numpy(),
        cache_table["weight"].to_numpy(),
    )
    return tables


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], tables: Broadcast, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text with its cached weight sum, and one per n-gram left for the join."""
    bloom_bits, cached_keys, cached_weights = tables.value
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _BYTES_PER_BATCH):
            tokens = Tokens.of(batch["text"][chunk].to_pylist())
            doc_keys, model_ids = (
                batch[name][chunk].to_numpy() for name in ("key", "model")
            )
            token_doc_keys = np.repeat(doc_keys, tokens.lengths)
            model_ids = np.repeat(model_ids, tokens.lengths)
            # Per-text rows use the document key as their join key to spread them across partitions.
            cached_sums = np.zeros_like(token_doc_keys)
            request_keys = [doc_keys]
            request_ngrams = [doc_keys]
            for hashes, is_valid in [
                (np.zeros_like(tokens.hashes), True),
                *tokens.gram_keys(order),
            ]:
                ngram_keys = hashes.view(np.int64) ^ model_ids
                slots = ngram_keys & (len(bloom_bits) - 1)
                is_cached = is_valid & (cached_keys[slots] == ngram_keys)
                cached_sums += cached_weights[slots] * is_cached
                masks = np.bitwise_or.reduce(
                    [1 << (ngram_keys >> n & 63) for n in _BLOOM_SHIFTS]
                )
                needs_lookup = (
                    is_valid & ~is_cached & (bloom_bits[slots] & masks == masks)
                )
                request_keys.append(token_doc_keys[needs_lookup])
                request_ngrams.append(ngram_keys[needs_lookup])
            text_stats = pa.StructArray.from_arrays(
                [tokens.lengths, tokens.sum_per_text(cached_sums)],
                ["n_tokens", "answered"],
            )
            text_stats = pa.concat_arrays(
                [
                    text_stats,
                    pa.nulls(sum(map(len, request_ngrams[1:])), text_stats.type),
                ]
            )
            columns = [
                np.concatenate(request_keys),
                np.concatenate(request_ngrams),
                text_stats,
            ]
            yield pa.record_batch(columns, ["key", "gram", "text"])


def _with_verdicts(scored_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Apply per-language thresholds from exact quartiles of log perplexity rounded to 3 decimals."""
    has_words = col("n_tokens") > 1
    rounded_score = F.round("log_perplexity", 3)
    keyed_df = scored_df.withColumn("language", row_key("lang"))
    percentiles = {"q1": 25, "q2": 50, "q3": 75}
    quartiles_df = discrete_percentiles(
        keyed_df.where(has_words), ["language"], rounded_score, **percentiles
    )
    upper_fence = col("q3") + iqr_multiplier * greatest(
        col("q3") - col("q1"), lit(_MIN_IQR)
    )
    n_exceeded = sum((rounded_score > col(name)).cast("int") for name in percentiles)
    return (
        LookupTable(quartiles_df, "language")
        .attach(keyed_df)
        .select(
            "doc_id",
            "lang",
            "n_tokens",
            F.pow(10, "log_perplexity").alias("perplexity"),
            (1 + n_exceeded).alias("quartile"),
            F.pow(10, upper_fence).alias("threshold"),
            (has_words & coalesce(rounded_score <= upper_fence, lit(True))).alias(
                "kept"
            ),
        )
    )
