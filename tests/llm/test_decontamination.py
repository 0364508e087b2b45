from __future__ import annotations

import random
import re

import numpy as np
import pytest

from balancete.llm import queries
from balancete.llm.decontamination import MatchConfig, find_leaks, filter_uncontaminated
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def plain(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower())


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of the text, using the full DP matrix."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for char in passage:
        row = np.r_[row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1)]
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def batch_substring_edit_distances(passages: set[str], text: str) -> list[int]:
    """Compute `substring_edit_distance` for a batch of equal-length passages."""
    chars = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    rows = np.zeros((len(passages), len(offsets)), int)
    for column in np.array([list(map(ord, passage)) for passage in passages]).T:
        rows[:, 1:] = np.minimum(
            rows[:, :-1] + (chars != column[:, None]), rows[:, 1:] + 1
        )
        rows[:, 0] += 1
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
    return rows.min(axis=1).tolist()


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    ops = rng.choice(["i", "d", "s", "ids"])
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        op = rng.choice(ops)
        text = text[:pos] + "x" * (op != "d") + text[pos + (op != "i") :]
    return text


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(q=4, passages_per_index=3)]
)
def test_filter_has_no_false_negatives_or_false_positives(spark, matching):
    rng = random.Random(3)
    passages = [
        generate_random_text(n, 30, "abc")[:length].strip()
        for n, length in enumerate((33, 47, 80, 100))
    ]
    # Copies are deliberately corrupted, with edit counts both within and over the budget.
    texts = [
        generate_random_text(n, n % 7, "abc")
        + apply_random_edits(passages[n % 4], n % 15, rng)
        + generate_random_text(-n, n % 3, "abc")
        for n in range(600)
    ]
    distances = (
        (
            doc_id,
            item_id,
            substring_edit_distance(passage, plain(text)),
            matching.edit_budget(len(passage)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(passages)
    )
    expected = [(*ids, edits) for *ids, edits, budget in distances if edits <= budget]
    docs = make_documents_df(spark, list(enumerate(texts)))
    benchmark = items(spark, enumerate(passages))
    leaks = find_leaks(docs, benchmark, matching).select(
        "doc_id", "item_id", "min_edits"
    )
    assert 200 < len(expected) < 500
    assert_same_rows(leaks, expected)


def test_finds_excerpt_at_every_item_offset(spark):
    item = generate_random_text("item", 60)
    docs = [(n, f"12345{item[n : n + 100]}67890") for n in range(len(item) - 99)]
    leaks = find_leaks(make_documents_df(spark, docs), items(spark, [(7, item)]))
    assert_same_rows(leaks.select("doc_id", "min_edits"), [(n, 0) for n, _ in docs])


def test_edited_excerpts_match_brute_force(spark):
    rng = random.Random(4)
    item = generate_random_text("item", 40)[:205].strip()
    passages = {item[n : n + 100] for n in range(len(item) - 99)}
    # Excerpts are synthetic and deliberately corrupted, some beyond the edit budget.
    excerpts = (
        apply_random_edits(item[n : n + 90 + n % 5 * 6], n % 12, rng)
        for n in range(110)
    )
    docs = [
        (n, generate_random_text(n, n % 3) + text + generate_random_text(-n, n % 4))
        for n, text in enumerate(excerpts)
    ]
    expected = []
    for doc_id, text in docs:
        distances = batch_substring_edit_distances(passages, plain(text))
        if min(distances) <= 10:
            expected.append(
                (doc_id, sum(edits <= 10 for edits in distances), min(distances))
            )
    leaks = find_leaks(make_documents_df(spark, docs), items(spark, [(7, item)]))
    assert 40 < len(expected) < 100
    assert_same_rows(leaks.select("doc_id", "n_passages", "min_edits"), expected)


def test_finds_partial_items_ignoring_case_and_punctuation(spark):
    item = generate_random_text("item", 80)
    half = item[: len(item) // 2]
    docs = [(1, "😀 " + item.upper().replace(" ", ",\n ")), (2, half), (3, item[:50])]
    leaks = find_leaks(make_documents_df(spark, docs), items(spark, [(7, item)]))
    end_offsets = dict(leaks.select("doc_id", "end").collect())
    assert set(end_offsets) == {1, 2} and end_offsets[1] == len(docs[0][1])


def test_does_not_match_across_document_boundaries(spark):
    item = generate_random_text("item", 30)[:100]
    docs = (
        make_documents_df(spark, [(1, item[:50]), (2, item[50:])])
        .coalesce(1)
        .sort("doc_id")
    )
    assert find_leaks(docs, items(spark, [(1, item)])).isEmpty()


def test_searches_long_and_repetitive_texts_in_full(spark):
    passages = [generate_random_text(n, 20)[:90].strip() for n in range(4000)]
    docs = make_documents_df(spark, [(1, " ".join(passages)), (2, "a" * 30_000)])
    leaks = find_leaks(docs, items(spark, [*enumerate(passages), (-1, "a" * 100)]))
    expected = [(1, item_id, 0) for item_id in range(4000)] + [(2, -1, 0)]
    assert_same_rows(leaks.select("doc_id", "item_id", "min_edits"), expected)


def test_edge_case_rows_are_filtered_by_their_own_text(spark, as_if_large):
    leaked_texts = [
        generate_random_text("no id", 40),
        generate_random_text("twice", 40),
        generate_random_text("one id", 30),
    ]
    benchmark = items(
        spark, [(1, None), (2, ""), (3, "one two"), *zip((None, 4, 4), leaked_texts)]
    )
    docs = make_documents_df(spark, make_edge_case_documents())
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id")
    assert_same_rows(leaks, [(None, None), (9004, 4), (9005, 4)])
    clean_rows = [
        row for row in make_edge_case_documents() if row[1] not in leaked_texts
    ]
    assert_same_rows(filter_uncontaminated(docs, benchmark), clean_rows)
    assert filter_uncontaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_finds_leaks_in_sample(spark, sample):
    item_texts = {
        row["item_id"]: plain(row["text"]).strip()
        for row in read_rows(sample, "benchmark")
    }
    docs = {row["doc_id"]: plain(row["text"]) for row in read_rows(sample, "documents")}
    exact_matches = {
        (doc, item)
        for doc in docs
        for item in item_texts
        if item_texts[item] in docs[doc]
    }
    actual = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, sample).collect()
    }
    assert exact_matches <= actual and len(actual) <= 1.1 * len(exact_matches)
