"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance k are split into k + 1 blocks, at least one block matches
exactly (Manku, Jain and Das Sarma, 2007), so only fingerprints that share a block are compared.
Oversized buckets are split the same way on their remaining bits, without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    shiftleft,
    size,
    struct,
    to_json,
    transform,
)
from xxhash import xxh64_intdigest

from balancete.llm.documents import (
    batched_udf,
    join_decisions,
    row_key,
    row_struct,
    text_or_empty,
)
from balancete.operators.graph import connected_components
from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, a 64-bit ``fingerprint`` and ``component_id``.

    Documents within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, or null if all its ids are null. Text shorter
    than a shingle counts as one shingle. Null or blank text has fingerprint zero and is grouped
    like any other.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` (nulls last) from each group, unchanged.

    Ties on id are broken by a hash of the text, and ties on both id and text by the smallest JSON
    representation of the row.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    canonical_counts = stage(
        grouped.where(col("key") == col("first.key")).groupBy("key").count()
    )
    keyed_rows = docs.select(row_struct(), row_key("doc_id", "text").alias("key"))
    unique_rows = join_decisions(
        keyed_rows, canonical_counts.where(col("count") == 1), "left_semi"
    )
    duplicate_keys = canonical_counts.where(col("count") > 1).select("key")
    if duplicate_keys.isEmpty():
        return unique_rows.select("row.*")
    duplicate_rows = LookupTable(duplicate_keys, "key").attach(keyed_rows, "left_semi")
    deduplicated = duplicate_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a bitwise majority vote of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate group of distinct fingerprints.

    The connected components are the same as with all pairs within ``max_distance``. Each bucket
    emits fewer edges than it has members. ``bucket_size`` does not affect the components.
    """
    n_blocks = max_distance + 1
    bucket_keys = ["mask", "bits"]
    pending = fingerprints.withColumn("masks", array(*_build_initial_masks(n_blocks)))
    edge_dfs = []
    while True:
        members = pending.select(
            "fingerprint", explode("masks").alias("mask")
        ).withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        if edge_dfs:
            members = stage(members.distinct())
        sizes = members.groupBy(*bucket_keys).count()
        # Buckets of up to ``2**max_distance`` members may have too few unmasked bits to split.
        oversized = sizes.where(col("count") > max(bucket_size, 2**max_distance))
        refined_masks = _refine_masks(col("mask"), n_blocks).alias("masks")
        oversized_lookup = LookupTable(
            oversized.select(*bucket_keys, refined_masks), *bucket_keys
        )

        small_buckets = oversized_lookup.attach(members, "left_anti").groupBy(
            *bucket_keys
        )
        member_lists = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).select("members")
        find_edges = partial(_link_within_buckets, max_distance=max_distance)
        edge_dfs.append(
            member_lists.where(size("members") > 1).mapInArrow(
                find_edges, "a bigint, b bigint"
            )
        )
        if oversized_lookup.table.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pending = oversized_lookup.attach(members, "inner")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``fingerprint``, with the group's canonical row as ``first``."""
    simhash_udf = batched_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = stage(
        docs.select(
            "doc_id",
            row_key("doc_id", "text").alias("key"),
            simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "key")
    fingerprints = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    members = stage(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_lookup = LookupTable(
        members.groupBy("component").agg(F.min("first").alias("best")), "component"
    )
    canonical_rows = canonical_lookup.attach(members.select("fingerprint", "component"))
    groups = fingerprints.join(canonical_rows, "fingerprint", "left").select(
        "fingerprint", coalesce("best", "first").alias("first")
    )
    return LookupTable(groups, "fingerprint").attach(fingerprinted)


def _build_initial_masks(n_blocks: int) -> list[Column]:
    masks = (
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    )
    return [lit(int(np.uint64(mask).view(np.int64))).cast("long") for mask in masks]


def _refine_masks(mask: Column, n_blocks: int) -> Column:
    """Split the unmasked bits into ``n_blocks`` blocks and return one extended mask per block."""
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), bit) for bit in range(_FINGERPRINT_BITS))
    )
    unmasked_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(unmasked_bits, lambda _, index: index % n_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_blocks - 1)), extend_mask)


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and emit edges from members to their union-find roots."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        unsigned = members.view(np.uint64)
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        roots = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            distances = np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
            match_indices = indices[distances <= max_distance]
            while (
                (left := roots[match_indices])
                != (right := roots[match_indices + offset])
            ).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
        is_non_root = members != members[roots]
        yield pa.record_batch(
            {"a": members[is_non_root], "b": members[roots[is_non_root]]}
        )
