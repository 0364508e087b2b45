from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import avg

from balancete.llm import mixing, queries
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    """Allocate targets by weight, capping sources at their limit and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name, w in weights.items()
            if scale * w > 3 * sizes[name]
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_near_targets(plan: list, most_equal_rows: int = 1) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes)
    for row in plan:
        assert 0 <= row.copies <= 3 and row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= most_equal_rows * max_doc_sizes[row.source] / 2
        )


def test_sample_sources_are_within_half_a_document_of_targets(spark, sample):
    assert_near_targets(queries.source_mix(spark, sample).collect())


def test_caps_small_sources_and_reallocates_to_dominant_source(spark, as_if_large):
    sources = ["hot" if n % 3 else f"s{n**0.3:.0f}" for n in range(900)]
    rows = [
        (n, generate_random_text(n, 5 + n % 40), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = make_documents_df(spark, rows)
    plan = mixing.build_mixing_plan(docs).collect()
    assert_near_targets(plan)
    assert any(row.target == 3 * row.source_size for row in plan)
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert_same_rows(mixing.mix_corpus(docs.repartition(7)).select("doc_id"), expected)


def test_handles_edge_case_rows(spark):
    plan = mixing.build_mixing_plan(
        make_documents_df(spark, make_edge_case_documents())
    ).collect()
    sizes = [(row[0], len(split_words(row[1]))) for row in make_edge_case_documents()]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    assert_near_targets(plan, most_equal_rows=2)


def test_sampling_rate_is_proportional_to_priority(spark):
    sources = ["a"] * 8000 + ["left out"] * 400
    rows = [
        (n, "w " * (1 + 2 * (n % 2)), "en", source) for n, source in enumerate(sources)
    ]
    config = mixing.MixConfig(
        mixing.weights_by_name({"a": 1}), share=8000 / 16800, priority=lambda size: size
    )
    plan = mixing.build_mixing_plan(make_documents_df(spark, rows), config)
    rates = (
        plan.groupBy("source", "size")
        .agg(avg("copies"))
        .sort("source", "size")
        .collect()
    )
    assert [row[2] for row in rates] == pytest.approx([0.2, 0.6, 0, 0], abs=0.02)
