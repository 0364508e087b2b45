from __future__ import annotations

from itertools import pairwise

from balancete.llm.documents import text_or_empty
from balancete.llm.winnowing import anchor_word_count, select_anchors
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def test_every_passage_contains_an_anchor_and_hashes_do_not_collide(spark):
    rows = (
        make_edge_case_documents()
        + [(n, generate_random_text(n % 9, 40 + n)) for n in range(60)]
        + [(60, "la " * 500)]
    )
    rows += [
        (61, f"{'x' * size}{suffix}\t" * 50)
        for size in (7, 8, 15, 16, 30)
        for suffix in "ab\0"
    ]
    anchor_length = anchor_word_count(50)
    hashed_ngrams = set()
    for text, anchors in (
        make_documents_df(spark, rows)
        .select("text", select_anchors(text_or_empty(), 50))
        .collect()
    ):
        words, positions = split_words(text), [anchor.place for anchor in anchors]
        assert bool(positions) == (len(words) >= 50)
        boundaries = (
            [-1, *positions, len(words) - anchor_length + 1] if positions else []
        )
        assert all(
            0 < end - start <= 51 - anchor_length for start, end in pairwise(boundaries)
        )
        hashed_ngrams.update(
            (value, tuple(words[pos : pos + anchor_length])) for value, pos in anchors
        )
    assert (
        len(hashed_ngrams)
        == len({value for value, _ in hashed_ngrams})
        == len({ngram for _, ngram in hashed_ngrams})
    )
