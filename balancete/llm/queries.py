"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from balancete.llm import (
    backoff_automaton,
    decontamination,
    kneser_ney,
    licenses,
    line_dedup,
    mixing,
    quality_rules,
    quotations,
    secret_scan,
    simhash,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents to the benchmark items whose passages they contain."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and default policy results."""
    ledger = quality_rules.evaluate_rules(read_table(spark, folder, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *leading_cols,
        (~quality_rules.passes_policy(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes_policy().alias("kept"),
        *(name for name in ledger.columns if name not in leading_cols),
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents rejected per policy and rule, both in total and by that rule alone."""
    return quality_rules.compute_ablations(quality_ledger(spark, folder))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation in reply order, with quoted text removed."""
    return quotations.build_transcripts(read_table(spark, folder, "conversations"))


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify documents by perplexity, using those labelled good and non-toxic as the trusted set."""
    labels = read_table(spark, folder, "labels")
    trusted = labels.where((col("quality") == 1) & (col("toxic") == 0))
    return kneser_ney.classify_by_perplexity(
        read_table(spark, folder, "documents"), trusted
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    cleaned = line_dedup.remove_duplicate_blocks(read_table(spark, folder, "documents"))
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most restrictive license and all licenses it mentions."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    all_licenses = array_join(array_distinct("matches.license"), ",").alias(
        "all_licenses"
    )
    return scanned.select("doc_id", "strictest.*", all_licenses)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = mixing.build_mixing_plan(read_table(spark, folder, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return backoff_automaton.score_documents(
        read_table(spark, folder, "documents"), is_held_out
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong findings.

    A strong finding is reported as its full match, so an assignment starts at the variable name.
    """
    strong_kinds = [
        name
        for name, pattern in secret_scan.SECRET_PATTERNS.items()
        if not pattern.is_weak
    ]

    def to_sortable_span(span: Column) -> Column:
        start = when(span.kind.isin(strong_kinds), span.match_start).otherwise(
            span.start
        )
        rank = array_position(lit(list(secret_scan.SECRET_PATTERNS)), span.kind)
        fields = {"start": start, "rank": rank, "kind": span.kind, "end": span.end}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    findings = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return findings.withColumn(
        "spans", sort_array(transform("spans", to_sortable_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
