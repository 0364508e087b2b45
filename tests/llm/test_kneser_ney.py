from __future__ import annotations

from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql.functions import avg, col

from balancete.llm import queries
from balancete.llm.documents import row_key
from balancete.llm.kneser_ney import PerplexityFilterConfig, classify_by_perplexity
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    generate_markov_text,
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def extract_trigrams(text: str) -> list[tuple]:
    tokens = ["<start>", *split_words(ascii_lower(text)), "<end>"]
    return [tuple(tokens[max(end - 3, 0) : end]) for end in range(2, len(tokens) + 1)]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of textbook interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str]):
        counts = Counter(ngram for text in texts for ngram in extract_trigrams(text))
        for order in (3, 2):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == order])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for order in (1, 2, 3):
            n = Counter(count for ngram, count in counts.items() if len(ngram) == order)
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [0] + [
                k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
            ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return self.chance(ngram[1:])
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        discounted = count - discounts[min(count, 3)]
        return (discounted + backoff_mass * self.chance(ngram[1:])) / sum(
            counts.values()
        )

    def perplexity(self, text: str) -> float:
        return 10 ** -(
            sum(map(log10, map(self.chance, extract_trigrams(text))))
            / len(extract_trigrams(text))
        )


@pytest.mark.parametrize("slot_bits", [2, 14])
def test_perplexities_match_reference_model_trained_on_other_fold(spark, slot_bits):
    rows = [
        (n, generate_markov_text(n, n % 70, "ab"[n % 2]), "ab"[n % 2])
        for n in range(1, 300)
    ]
    docs = make_documents_df(spark, rows)
    folds = dict(docs.select("doc_id", row_key("lang", "text").bitwiseAND(1)).collect())
    training_texts = defaultdict(set)
    for doc_id, text, language in rows[:199]:
        training_texts[language, folds[doc_id]] |= {text} - {""}
    models = {
        key: ReferenceKneserNeyModel(list(texts))
        for key, texts in training_texts.items()
    }

    model = models["a", 0]
    history = next(context for context in model.followers if len(context) == 2)
    vocabulary = [*model.followers[()], "<unknown>"]
    assert sum(model.chance((*history, word)) for word in vocabulary) == pytest.approx(
        1
    )

    scored = classify_by_perplexity(
        docs, docs.where("doc_id < 200"), PerplexityFilterConfig(slot_bits=slot_bits)
    )
    expected = {
        n: models[lang, 1 - folds[n]].perplexity(text) for n, text, lang in rows
    }
    assert dict(scored.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected
    )


def test_uses_per_language_thresholds_and_classifies_edge_case_rows(spark, as_if_large):
    markov_rows = [(n, generate_markov_text(n, 150), "en") for n in range(100)]
    noisy_rows = [
        (n, f"{generate_markov_text(n, 75)} {generate_random_text(n, 75)}", None)
        for n in range(100, 200)
    ]
    docs = make_documents_df(
        spark,
        [
            *markov_rows,
            *noisy_rows,
            (200, noisy_rows[0][1], "en"),
            *make_edge_case_documents(),
        ],
    )
    trusted = docs.where("doc_id BETWEEN 0 AND 199")
    scored = classify_by_perplexity(
        docs, trusted, PerplexityFilterConfig(sample_docs=30)
    )
    rows = {row.doc_id: row for row in scored.collect()}
    assert all(rows[n].kept for n in range(200)) and not rows[200].kept
    assert {rows[n].quartile for n in range(100)} == {1, 2, 3, 4}
    assert not any(rows[n].kept for n in (9001, 9002, 9003))
    assert rows[9006].perplexity is None and rows[9006].kept
    n_tokens = [
        (row[0], len(split_words(row[1])) + 1) for row in make_edge_case_documents()
    ]
    edge_cases = scored.where("NOT coalesce(doc_id BETWEEN 0 AND 200, false)")
    assert_same_rows(edge_cases.select("doc_id", "n_tokens"), n_tokens)


def test_many_duplicates_do_not_cause_false_rejections(spark):
    rows = [(n, generate_markov_text(min(n, 100), 300), "en") for n in range(600)]
    docs = make_documents_df(spark, rows)
    assert classify_by_perplexity(docs, docs).where("kept").count() == len(rows)


def test_accuracy_on_held_out_labels(spark, large_sample):
    docs, labels = (
        queries.read_table(spark, large_sample, n) for n in ("documents", "labels")
    )
    scored = classify_by_perplexity(
        docs, labels.where("doc_id % 2 = 0 AND quality = 1")
    )
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.3
