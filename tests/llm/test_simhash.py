from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from balancete.llm import queries, simhash
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    bits = [
        f"{xxh64_intdigest(shingle.encode(), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def to_signed_int64(number: int) -> int:
    return number - 2**64 * (number >= 2**63)


def partition(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct = {value for _, value in fingerprints}
    groups = partition(distinct, find_near_duplicate_pairs(distinct))
    min_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_ids.setdefault(groups[value], doc_id)
    return [
        (doc_id, value, min_ids.get(groups[value])) for doc_id, value in fingerprints
    ]


def test_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample), expected)


def test_handles_edge_case_rows_and_many_near_duplicates(spark, as_if_large):
    rows = make_edge_case_documents() + [
        (n, f"{generate_random_text('common', 300)} {generate_random_text(n, n % 12)}")
        for n in range(200)
    ]
    expected = [
        (doc_id, to_signed_int64(value), min_id)
        for doc_id, value, min_id in reference_groups(rows)
    ]
    assert_same_rows(
        simhash.find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("bucket_size", [40, 1024])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_size):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), 2 + n % 5))
        for n in range(600)
    )
    values = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = simhash.find_spanning_edges(fingerprints, bucket_size=bucket_size).collect()
    expected = partition(values, find_near_duplicate_pairs(values))
    assert 2 < len(set(expected.values())) < len(values)
    assert partition(values, edges) == expected


def test_keeps_exactly_one_row_per_group(spark):
    rows = make_edge_case_documents()
    empty_or_duplicate_indices = {1, 2, 4, 6}
    expected = [
        row for i, row in enumerate(rows) if i not in empty_or_duplicate_indices
    ]
    assert_same_rows(
        simhash.drop_near_duplicates(make_documents_df(spark, rows)), expected
    )
