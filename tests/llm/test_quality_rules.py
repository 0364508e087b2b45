from __future__ import annotations

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import avg, col

from balancete.llm import quality_rules, queries, queries_sql
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "ab\t", "# ", "\n", "😀 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(300)
    ] + make_edge_case_documents()
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_rules(make_documents_df(spark, rows)).select(
        columns
    )
    assert_same_rows(
        results, [(row[0], *compute_quality_metrics(row[1])) for row in rows]
    )


def test_each_rule_sets_distinct_bit_and_policies_select_rules(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    clean = generate_random_text(0, 60)
    lines = [generate_random_text(n, 8) for n in range(1, 9)]
    texts = {
        "repeated_words": f"{clean} {generate_random_text(1, 10)} {generate_random_text(1, 10)}",
        "symbols": clean.replace(" ", "| "),
        "repeated_lines": "\n".join([clean, "a", "b", "b", "a", "a", "b", "a", "b"]),
        "few_letters": clean.replace(" ", "12345 "),
        "capitals": clean.upper(),
        "word_length": clean.replace(" ", "abcdefghijklmno "),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
        "short": generate_random_text(0, 20),
    }
    docs = make_documents_df(
        spark, [(list(quality_rules.RULES).index(n), t) for n, t in texts.items()]
    )
    results = quality_rules.evaluate_rules(
        docs.union(make_documents_df(spark, [(63, clean)]))
    )
    bitmasks = dict(results.select("doc_id", "failed_rules").collect())
    assert bitmasks == {63: 0} | {bit: 1 << bit for bit in range(1, 10)}
    pass_counts = [
        results.where(quality_rules.passes_policy(policy)).count()
        for policy in (1, 2, 3)
    ]
    assert pass_counts == [9, 4, 1]


def test_ablations_report_retention_with_each_rule_disabled(spark):
    rows = [(0b0, 5), (0b100, 7), (0b100, 1), (0b110, 2), (0b1000000100, 3)]
    results = spark.createDataFrame(rows, "failed_rules long, n_words long")
    ablations = (
        quality_rules.compute_ablations(results).where("rule = 'symbols'").drop("rule")
    )
    assert_same_rows(
        ablations, [(2, 4, 3, 11, 0b1000000110, 4), (3, 4, 2, 8, 0b1000000110, 4)]
    )


def test_quality_ledger_matches_sql_without_python_udfs_or_shuffle(spark, sample):
    results = queries.quality_ledger(spark, sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_same_rows(results, connection.sql(queries_sql.QUALITY_LEDGER).fetchall())
    assert not any(
        operator in get_executed_plan(results)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_filter_decisions_match_labels(spark, sample):
    labelled = queries.quality_ledger(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    is_correct = col("kept") == (col("quality") == 1)
    assert labelled.agg(avg(is_correct.cast("int"))).first()[0] > 0.95
