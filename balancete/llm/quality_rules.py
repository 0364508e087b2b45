"""Heuristic quality rules, recorded in a ledger of per-document metrics and failure bitmasks.

Metrics are computed once and a policy is just a bitmask, so a stored ledger can be used to evaluate
another policy or measure a rule's impact without rescanning the text.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    btrim,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from balancete.functions.columns import bind, with_computed_columns
from balancete.llm.documents import WORD_PATTERN, row_struct, text_or_empty

# Failure condition per rule. A rule's index is its bit in stored ledgers, so only append new rules.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols >= 3 AND 100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "short": "n_words < 50",
}

# Rules enforced by each policy version. Released versions must not be changed.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES)[:7],
    3: tuple(RULES)[:10],
}
BASE_POLICY = 1
DEFAULT_POLICY = 2

_REPEAT_WINDOW_WORDS = 5


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, its metrics and the ``failed_rules`` bitmask.

    Null or empty text scores zero on every metric and fails only the length rules.
    """
    return _with_rule_results(docs.select("doc_id", text_or_empty().alias("text")))


def passes_policy(policy: int = DEFAULT_POLICY) -> Column:
    """Return a predicate for ledger rows that pass every rule in the policy."""
    return col("failed_rules").bitwiseAND(policy_mask(policy)) == 0


def policy_mask(policy: int) -> int:
    return sum(map(_rule_bit, POLICIES[policy]))


def filter_by_policy(docs: DataFrame, policy: int = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle."""
    ledger = _with_rule_results(
        docs.select(row_struct(), text_or_empty().alias("text"))
    )
    return ledger.where(passes_policy(policy)).select("row.*")


def compute_ablations(ledger: DataFrame) -> DataFrame:
    """Compute the impact of each rule in each policy, omitting rules with no failures.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count
    the additional documents and words the policy would keep without it. ``ever_with`` and
    ``always_with`` are bitmasks of the rules failed by any and by all of the failing documents.
    """
    failure_counts = ledger.groupBy("failed_rules").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = (
        struct(*map(lit, (version, rule, _rule_bit(rule), policy_mask(version))))
        for version, rules in POLICIES.items()
        for rule in rules
    )
    failed_rules = col("failed_rules")
    is_only_failure = (failed_rules.bitwiseAND(col("mask")) == col("bit")).cast("long")
    return (
        failure_counts.select(
            "*", inline(array(*policy_rules)).alias("policy", "rule", "bit", "mask")
        )
        .where(failed_rules.bitwiseAND(col("bit")) != 0)
        .groupBy("policy", "rule")
        .agg(
            F.sum("n_docs").alias("n_failed"),
            F.sum(is_only_failure * col("n_docs")).alias("n_regained"),
            F.sum(is_only_failure * col("n_words")).alias("words_regained"),
            bit_or(failed_rules).alias("ever_with"),
            bit_and(failed_rules).alias("always_with"),
        )
    )


def _rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _with_rule_results(df: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = with_computed_columns(
        df,
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return bind(
            btrim(line, lit(" \t\r")), lambda s: s.endswith("...") | s.endswith("…")
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letters": count_chars(r"[\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    metrics_df = with_computed_columns(
        tokenized_df, **{name: n.cast("long") for name, n in counts.items()}
    )
    failure_bits = (
        expr(condition).cast("long") * _rule_bit(rule)
        for rule, condition in RULES.items()
    )
    return metrics_df.drop("text", "words", "lines").withColumn(
        "failed_rules", reduce(add, failure_bits)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(ngrams, index + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = transform(
            duplicate_starts,
            lambda start, i: least(
                lit(_REPEAT_WINDOW_WORDS), start - get(duplicate_starts, i - 1)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    sorted_ngrams = sort_array(transform(starts, build_ngram_struct))
    # Most texts have no repeats, and checking hashes is much cheaper than sorting the n-grams.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(size(words) <= _REPEAT_WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - _REPEAT_WINDOW_WORDS + 1, 0)
        .otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )
