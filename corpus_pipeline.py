"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes the Spark session, the previous stage's output and the dataset directory, and
preserves all input columns, including any extra ones. The first stage drops null and empty texts,
and the third drops duplicate rows. Rows with a null ID, language or source are retained. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from balancete.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from balancete.llm.queries import read_table
from balancete.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_rules.filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text blocks that appear in an earlier document, and drop documents left empty."""
    deduplicated_df = line_dedup.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark table."""
    return decontamination.filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    return mixing.mix_corpus(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
