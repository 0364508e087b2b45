"""Score a corpus with an n-gram model trained on it and compiled to a weighted backoff automaton.

Histories are states, n-grams are arcs, and a failure arc leads from each history to the next
shorter one (Allauzen, Mohri and Roark, 2003). The model grows with the corpus, so no task loads it
in full. Documents are hash-partitioned into blocks, and n-grams into shards. Each block shuffles
its counts to the shards and receives the aggregated counts of all other blocks. It then builds the
part of the automaton reachable from its own texts and uses it to score them.

The model uses Dirichlet smoothing (MacKay and Peto, 1995), ``P(w | h) = (c(hw) + prior * P(w | h'))
/ (c(h) + prior)``, with add-one unigrams as the base distribution. This requires only raw counts,
which avoids the skew of grouping every n-gram that follows a frequent word into one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length, lit

from balancete.llm.documents import row_key, text_or_empty
from balancete.llm.ngrams import NGrams, Tokens

ORDER = 3
PRIOR = 1000.0
BLOCK_BYTES = 6 * 2**20

_LANE_TOKENS = 128
_BLOCK_SCHEMA = "block int, doc_id bigint, held_out boolean, text binary"
_COUNTS_SCHEMA = "block int, shard int, n_words bigint, keys binary, counts binary"
_SUMS_SCHEMA = "block int, shard int, counts binary"
_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, n_backoffs bigint
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    prior: float = PRIOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows except those where ``held_out`` is true, then score every row.

    ``score`` is the text's log10 probability, ``n_backoffs`` the number of failure arcs taken, and
    ``base_score`` the add-one unigram score. ``n_known`` of the text's ``n_tokens`` appear in the
    training data, which has ``train_tokens`` tokens. Null or empty text counts as one end token,
    training rows are not deduplicated, and all scores are 0 if there are no training rows.
    ``block_bytes`` only limits task memory, which peaks at roughly 40 times that value.
    """
    if order < 2:
        raise ValueError(
            "an automaton needs histories, so the order must be at least 2"
        )
    rows = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().cast("binary").alias("text"),
    )
    blocks, n_blocks = _partition_into_blocks(rows, block_bytes)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_block_ngrams(block, order, n_blocks)

    def score_block(block: pa.Table, shard_sums: pa.Table) -> pa.Table:
        return _score_block(block, shard_sums, order, prior, n_blocks)

    shards = (
        blocks.groupBy("block")
        .applyInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("shard")
    )
    totals = shards.applyInArrow(
        _count_vocabulary, "n_tokens bigint, n_words bigint"
    ).select(array(F.sum("n_tokens"), F.sum("n_words")))
    shard_sums = shards.applyInArrow(_sum_shard_counts, _SUMS_SCHEMA).withColumn(
        "totals", totals.scalar()
    )
    return (
        blocks.groupBy("block")
        .cogroup(shard_sums.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


class BackoffAutomaton(NamedTuple):
    """Backoff automaton with log10 weights. State ids are n-gram ids; 0 is the empty history."""

    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    order: int

    @classmethod
    def of(cls, ngrams: NGrams, vocab_size: int, prior: float) -> BackoffAutomaton:
        """Compile from corpus-wide n-gram counts; the empty n-gram holds the total token count."""
        counts, (_, unigrams, *higher_orders) = ngrams.counts, ngrams.of_length
        probs = np.ones(len(counts))
        labels = np.arange(len(counts), dtype=np.int32)
        probs[unigrams] = (counts[unigrams] + 1) / (counts[0] + vocab_size + 1)
        for level in higher_orders:
            context = ngrams.context[level]
            suffix = ngrams.suffix[level]
            probs[level] = (counts[level] + prior * probs[suffix]) / (
                counts[context] + prior
            )
            labels[level] = labels[suffix]

        # The empty history also has arcs for out-of-vocabulary words, so backoff always terminates.
        has_arc = counts > 0
        has_arc[0], has_arc[unigrams] = False, True
        arcs = np.flatnonzero(has_arc)
        n_states = ngrams.of_length[-1].start
        eos_id = ngrams.unigrams[-1]
        targets = np.where(labels[arcs] == eos_id, eos_id, arcs)
        return cls(
            pd.Index(_encode_arc_keys(ngrams.context[arcs], labels[arcs])),
            np.log10(probs[arcs]),
            np.where(targets < n_states, targets, ngrams.suffix[targets]).astype(
                np.int32
            ),
            np.log10(prior / (counts[:n_states] + prior)),
            ngrams.suffix[:n_states],
            len(higher_orders) + 1,
        )

    def traverse(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume tokens left to right and return each token's weight and backoff count.

        Tokens are split into vectorised lanes that advance in lockstep. Each lane starts
        ``order - 1`` tokens early so that it warms up to the final state of the previous lane.
        """
        warmup = self.order - 1
        positions = np.arange(-warmup, _LANE_TOKENS)[:, None] + np.arange(
            0, len(labels), _LANE_TOKENS
        )
        weights = np.zeros(positions.shape)
        backoffs = np.zeros(positions.shape, np.int8)
        states = np.zeros(positions.shape[1], np.int32)
        for step, tokens in enumerate(labels.take(positions, mode="wrap")):
            lanes = np.arange(len(states))
            while len(lanes):
                arcs = self.arcs.get_indexer(
                    _encode_arc_keys(states[lanes], tokens[lanes])
                )
                matched_lanes = lanes[arcs >= 0]
                matched_arcs = arcs[arcs >= 0]
                lanes = lanes[arcs < 0]
                weights[step, matched_lanes] += self.arc_weights[matched_arcs]
                states[matched_lanes] = self.arc_targets[matched_arcs]
                weights[step, lanes] += self.failure_weights[states[lanes]]
                states[lanes] = self.failure_targets[states[lanes]]
                backoffs[step, lanes] += 1
        return tuple(
            values[warmup:].T.ravel()[: len(labels)] for values in (weights, backoffs)
        )


def _encode_arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | labels


def _partition_into_blocks(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row to a ``block`` and compress its text for the shuffle."""
    (n_bytes,) = rows.agg(F.sum(length("text") + 1)).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    keyed_rows = rows.withColumn("key", row_key(*rows.columns))
    return (
        keyed_rows.mapInArrow(
            partial(_assign_blocks, n_blocks=n_blocks), _BLOCK_SCHEMA
        ),
        n_blocks,
    )


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Hash rows into blocks, salting duplicates with a counter to spread them out.

    A task retry produces the same blocks regardless of row order.
    """
    key_counts = Counter()
    partition_id = TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor()

    def assign_block(key: int) -> int:
        key_counts[key] += 1
        return hash((key, partition_id, key_counts[key])) % n_blocks

    for batch in batches:
        yield pa.record_batch(
            {
                "block": pa.array(
                    map(assign_block, batch["key"].to_pylist()), pa.int32()
                ),
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "text": [
                    compressor.compress(text.as_py().lower()) for text in batch["text"]
                ],
            }
        )


def _read_block(block: pa.Table, order: int) -> tuple[Tokens, NGrams]:
    tokens = Tokens.of(
        map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    )
    return tokens, NGrams.of(tokens, order, ~block["held_out"].to_numpy())


def _sort_by_shard(ngrams: NGrams, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram ids and their shards, sorted by shard, then unigrams first, then by key."""
    bigram_start = ngrams.of_length[2].start
    ids_by_key = np.r_[
        1:bigram_start,
        bigram_start + np.argsort(ngrams.keys[bigram_start:], kind="stable"),
    ]
    shards = ((ngrams.keys[ids_by_key] >> 32) * n_shards >> 32).astype(np.int32)
    shard_order = np.argsort(shards, kind="stable")
    return ids_by_key[shard_order], shards[shard_order]


def _count_block_ngrams(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Return one row per shard with the block's delta-encoded n-gram keys and training counts."""
    _, ngrams = _read_block(block, order)
    ngram_ids, shards = _sort_by_shard(ngrams, n_shards)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    ids_by_shard = np.split(ngram_ids, shard_starts[1:])
    key_deltas = [
        np.diff(ngrams.keys[ids], prepend=np.uint64(0)) for ids in ids_by_shard
    ]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(ids_by_shard)),
            "shard": shards[shard_starts],
            "n_words": np.add.reduceat(
                ngram_ids < ngrams.of_length[1].stop, shard_starts, dtype=np.int64
            ),
            "keys": _compress_arrays(key_deltas),
            "counts": _compress_arrays([ngrams.counts[ids] for ids in ids_by_shard]),
        }
    )


def _sum_shard_counts(parcels: pa.Table) -> pa.Table:
    """For each block, sum its n-grams' counts over all other blocks, preserving its key order."""
    keys = [np.cumsum(deltas) for deltas in _decompress_arrays(parcels["keys"])]
    _, ngram_ids = np.unique(np.concatenate(keys), return_inverse=True)
    local_counts = np.concatenate(_decompress_arrays(parcels["counts"]))
    other_counts = np.bincount(ngram_ids, local_counts)[ngram_ids] - local_counts
    sums_by_block = np.split(
        other_counts, np.cumsum([len(block_keys) for block_keys in keys])[:-1]
    )
    return parcels.select(["block", "shard"]).append_column(
        "counts", _compress_arrays(sums_by_block)
    )


def _count_vocabulary(parcels: pa.Table) -> pa.Table:
    """Count the total and distinct training tokens in a shard."""
    n_unigrams = parcels["n_words"].to_pylist()
    keys = np.concatenate(
        [
            np.cumsum(k[:n])
            for k, n in zip(_decompress_arrays(parcels["keys"]), n_unigrams)
        ]
    )
    counts = np.concatenate(
        [c[:n] for c, n in zip(_decompress_arrays(parcels["counts"]), n_unigrams)]
    )
    vocab_size = len(pd.unique(keys[counts > 0]))
    return pa.table({"n_tokens": [int(counts.sum())], "n_words": [vocab_size]})


def _score_block(
    block: pa.Table, shard_sums: pa.Table, order: int, prior: float, n_shards: int
) -> pa.Table:
    tokens, ngrams = _read_block(block, order)
    n_train_tokens, vocab_size = shard_sums["totals"][0].as_py()
    ngrams.counts[0] = n_train_tokens
    other_counts = np.concatenate(
        _decompress_arrays(shard_sums.sort_by("shard")["counts"])
    ).view(np.int64)
    ngrams.counts[_sort_by_shard(ngrams, n_shards)[0]] += other_counts
    weights, backoffs = BackoffAutomaton.of(ngrams, vocab_size, prior).traverse(
        ngrams.unigrams
    )
    counts = ngrams.counts[ngrams.unigrams]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.sum_per_text((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(block), n_train_tokens),
            "base_score": tokens.sum_per_text(
                np.log10((counts + 1) / (n_train_tokens + vocab_size + 1))
            ),
            "score": tokens.sum_per_text(weights),
            "n_backoffs": tokens.sum_per_text(backoffs.astype(np.int64)),
        }
    )


def _compress_arrays(parcels: list[np.ndarray]) -> pa.Array:
    """Compress integer arrays by byte plane so that zero high-order bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for values in parcels:
        planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
        frame = compressor.compressobj(planes.size)
        blocks = [
            frame.compress(plane.tobytes())
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        compressed.append(b"".join([*blocks, frame.flush()]))
    return pa.array(compressed, pa.binary())


def _decompress_arrays(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    frames = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    return [
        np.frombuffer(f, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
        for f in frames
    ]
