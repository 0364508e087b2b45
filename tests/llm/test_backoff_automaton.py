from __future__ import annotations

from collections import Counter
from math import log10
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from balancete.llm import queries
from balancete.llm.backoff_automaton import PRIOR, score_documents
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    ascii_lower,
    generate_markov_text,
    make_documents_df,
    make_edge_case_documents,
    split_words,
)


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram of up to ``order`` tokens ending at each token; ``None`` marks start and end."""
    tokens = [None, *split_words(ascii_lower(text)), None]
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def reference_scores(
    rows: list[tuple], is_held_out, order: int = 3, prior: float = PRIOR
) -> list:
    """Compute expected scores by applying the smoothing formula per token, without an automaton."""
    train_ngrams = [
        g
        for row in rows
        if not is_held_out(row[0])
        for g in extract_ngrams(row[1], order)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    n_tokens = len(train_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (n_tokens + vocab_size + 1)
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score_document(doc_id, ngrams):
        n_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(log10(probability(ngram[-n:])) for ngram in ngrams) for n in (1, order)
        )
        return doc_id, is_held_out(doc_id), len(ngrams), n_in_vocab, n_tokens, *scores

    return [score_document(row[0], extract_ngrams(row[1], order)) for row in rows]


def test_sample_scores_match_reference(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = reference_scores(
        rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(
        queries.language_model_scores(spark, sample).drop("n_backoffs"), expected
    )


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_scores_match_reference_with_small_blocks(spark, order):
    rows = make_edge_case_documents() + [
        (n, generate_markov_text(n, n % 60)) for n in range(200)
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") % 3 == 0, order, 2.0, 30_000
    )
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order, 2.0
    )
    assert_same_rows(scores_df.drop("n_backoffs"), expected)


def test_held_out_text_scores_above_unigram_baseline_unless_reversed(spark):
    text = generate_markov_text("held out", 300)
    rows = [(n, generate_markov_text(n, 300)) for n in range(200)]
    rows += [(-1, text), (-2, " ".join(text.split()[::-1]))]
    scores_df = score_documents(make_documents_df(spark, rows), col("doc_id") < 0)
    reversed_row, original_row = scores_df.where("held_out").sort("doc_id").collect()
    assert reversed_row.score < original_row.base_score < original_row.score
    assert reversed_row.n_backoffs > original_row.n_backoffs > 0


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_large):
    rows = [(None, "the same again")] * 5000
    scores_df = score_documents(
        make_documents_df(spark, rows), lit(False), block_bytes=2000
    )
    partition_counts = (
        scores_df.groupBy(spark_partition_id(), "train_tokens").count().collect()
    )
    assert {row.train_tokens for row in partition_counts} == {20_000}
    assert max(row["count"] for row in partition_counts) < len(rows) / 3


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), lit(True))
    assert_same_rows(scores_df.drop("n_backoffs"), [(1, True, 3, 0, 0, 0.0, 0.0)])
