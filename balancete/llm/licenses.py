"""Detect licenses by aligning a text's words with known templates using patience diff."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from balancete.llm.documents import batched_udf, text_or_empty
from balancete.llm.license_templates import CATEGORIES, TEMPLATES, Template
from balancete.llm.patience import IndexPair, align

MIN_COVERAGE = 0.8

# Lets even the shortest notice match despite an insertion such as "terms and conditions of the".
_MIN_MARGIN = 6

_WORD = re.compile(r"[^\W_]+")
_MATCHES_SCHEMA = """
    array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>
"""


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each document's ``doc_id``, its ``matches`` in text order, and the ``strictest`` one.

    Each match has a ``license``, a ``category``, a ``coverage`` (the fraction of template words
    aligned), and ``start`` and ``end`` offsets in code points. Matching ignores case, punctuation
    and line breaks, and tolerates inserted words up to half the template length or six, whichever
    is greater. When matches share a word, the highest score is kept (matched words minus missing
    words minus half the inserted words), with ties going to the earlier template. Null or empty
    text has no matches and a null ``strictest``.
    """
    tokenized_templates = [
        _TokenizedTemplate.of(template, min_coverage) for template in templates
    ]
    all_cues = frozenset().union(*(tokenized.cues for tokenized in tokenized_templates))
    matches_udf = batched_udf(
        partial(_find_matches, wordings=tokenized_templates, all_cues=all_cues),
        _MATCHES_SCHEMA,
    )

    def rank_by_strictness(match: Column) -> Column:
        strictness = array_position(lit(list(CATEGORIES)), match.category)
        return struct(strictness, match.alias("match"))

    scanned_df = docs_df.select("doc_id", matches_udf(text_or_empty()).alias("matches"))
    return scanned_df.withColumn(
        "strictest", array_max(transform("matches", rank_by_strictness))["match"]
    )


class _TokenizedTemplate(NamedTuple):
    """A tokenized template. Every match must contain at least one of the anchor words in ``cues``."""

    template: Template
    words: list[str]
    required: frozenset[str]
    min_found: int
    cues: dict[str, list[int]]

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> _TokenizedTemplate:
        words = _tokenize(template.text)
        required = _tokenize(template.required)
        min_found = math.ceil(round(min_coverage * len(words), 9))
        longest_words = sorted(words, key=len, reverse=True)[
            : len(words) - min_found + 1
        ]
        cues = [max(required, key=len)] if required else longest_words
        cue_positions = {
            cue: [i for i, word in enumerate(words) if word == cue] for cue in cues
        }
        return cls(template, words, frozenset(required), min_found, cue_positions)

    def may_occur_in(self, vocabulary: set[str]) -> bool:
        if not self.required <= vocabulary:
            return False
        return sum(word in vocabulary for word in self.words) >= self.min_found


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(_lower(text))


def _lower(text: str) -> str:
    # U+0130 is the only letter whose lowercase form is longer, which would shift later offsets.
    return text.replace("İ", "i").lower()


def _find_matches(
    text: str, wordings: list[_TokenizedTemplate], all_cues: frozenset[str]
) -> list[tuple]:
    words = _tokenize(text)
    if all_cues.isdisjoint(words):
        return []
    vocabulary = set(words)
    candidates = [
        (tokenized, pairs)
        for tokenized in wordings
        if tokenized.may_occur_in(vocabulary)
        for pairs in _find_alignments(words, tokenized)
    ]
    candidates.sort(key=lambda candidate: -_score_alignment(*candidate))

    spans = [word.span() for word in _WORD.finditer(_lower(text))] if candidates else []
    matches, matched_positions = [], set()
    for tokenized, pairs in candidates:
        positions = [position for position, _ in pairs]
        if matched_positions.isdisjoint(positions):
            matched_positions.update(positions)
            start = spans[positions[0]][0]
            end = spans[positions[-1]][1]
            matches.append(
                (*tokenized.template[:2], len(pairs) / len(tokenized.words), start, end)
            )
    return sorted(matches, key=lambda match: match[-2])


def _score_alignment(tokenized: _TokenizedTemplate, pairs: list[IndexPair]) -> float:
    n_missing = len(tokenized.words) - len(pairs)
    n_inserted = pairs[-1][0] + 1 - pairs[0][0] - len(pairs)
    return len(pairs) - n_missing - n_inserted / 2


def _find_alignments(
    words: list[str], tokenized: _TokenizedTemplate
) -> Iterator[list[IndexPair]]:
    """Yield the alignments around each cue that have enough coverage and all required words.

    The first window is as long as the template, so it has unique words to align on even when a
    license is repeated back to back. Later windows add a margin for inserted words. For short
    notices the margin grows one word at a time, since the surrounding text soon repeats their words.
    """
    length = len(tokenized.words)
    margins = [0, *range(length // 2, max(length // 2, _MIN_MARGIN) + 1)]
    starts = {
        position - offset
        for position, word in enumerate(words)
        for offset in tokenized.cues.get(word, ())
    }
    for start in sorted(starts):
        for margin in margins:
            window_start = max(start - margin, 0)
            pairs = align(
                words[window_start : start + length + margin], tokenized.words
            )
            matched_words = {tokenized.words[j] for _, j in pairs}
            if (
                len(pairs) >= tokenized.min_found
                and tokenized.required <= matched_words
            ):
                yield [(window_start + i, j) for i, j in pairs]
