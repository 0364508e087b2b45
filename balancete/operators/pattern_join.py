"""Match many search terms against many rows without a cross join.

A text can only match a term if it contains all the term's literal characters. Each term
therefore uses its rarest literal n-gram (up to three characters) as an anchor, and is tested
only against the candidate rows that contain that n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from balancete.functions.columns import any_of, with_computed_columns
from balancete.functions.text import (
    extract_literal_segments,
    matches_like,
    like_to_regex,
)
from balancete.operators.hierarchy import explode_prefixes
from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

_NGRAM_LENGTH = 3


def count_matches(
    terms: DataFrame, df: DataFrame, text_cols: Sequence[str]
) -> DataFrame:
    """Count, for each term, the rows where any of ``text_cols`` matches ``LIKE '%term%'``.

    ``terms`` must have a unique, non-null ``term`` column, and ``df`` must have an ``id``. The
    empty term matches every row, even one whose text columns are null. The result has ``term``,
    ``n_matches`` and ``first_id``; terms without a match are omitted.
    """
    terms = stage(
        terms.select("term", extract_literal_segments(col("term")).alias("runs"))
    )
    has_literals = size("runs") > 0
    ngram_matches = _count_by_ngram(terms.where(has_literals), df, text_cols)
    return ngram_matches.unionByName(
        _count_by_length(terms.where(~has_literals), df, text_cols)
    )


def _count_by_ngram(
    terms: DataFrame, df: DataFrame, text_cols: Sequence[str]
) -> DataFrame:
    max_segment_length = array_max(transform("runs", lambda segment: length(segment)))
    anchor_length = least(max_segment_length, lit(_NGRAM_LENGTH)).alias("width")
    candidates = (
        _explode_ngrams(
            terms.select("term", anchor_length, explode("runs").alias("run")), "run"
        )
        .where(length("gram") == col("width"))
        .withColumnRenamed("gram", "anchor")
    )
    postings = _explode_ngrams(
        with_computed_columns(df, all_text=concat_ws("\n", *text_cols)), "all_text"
    )

    # An anchor shorter than a full n-gram maps to every n-gram that has it as a prefix.
    anchors = explode_prefixes(
        stage(postings.groupBy("gram").count()), "gram", "anchor"
    )
    frequencies = LookupTable(
        anchors.groupBy("anchor").agg(F.sum("count").alias("count")), "anchor"
    )
    sort_key = struct(coalesce("count", lit(0)), "anchor", "run")
    rarest = (
        frequencies.attach(candidates)
        .groupBy("term")
        .agg(F.min(sort_key).alias("rarest"))
    )
    regex = like_to_regex(col("term")).alias("regex")
    anchored_terms = rarest.select("term", regex, "rarest.anchor", "rarest.run")
    terms_by_ngram = LookupTable(
        anchored_terms.join(anchors.drop("count"), "anchor"), "gram"
    )

    # Count each row once, at the anchor's first occurrence. Cheap filters precede the regex.
    is_first_occurrence = F.position("anchor", "all_text") == col("place")
    is_match = any_of(
        matches_like(col(c), col("term"), col("regex")) for c in text_cols
    )
    return (
        terms_by_ngram.attach(postings, "inner")
        .where(contains("all_text", "run") & is_first_occurrence & is_match)
        .groupBy("term")
        .agg(count("*").alias("n_matches"), F.min("id").alias("first_id"))
    )


def _count_by_length(
    terms: DataFrame, df: DataFrame, text_cols: Sequence[str]
) -> DataFrame:
    """A term of only wildcards matches any text with at least one character per ``_``."""
    null_length = lit(-1)
    max_length = greatest(null_length, *map(length, text_cols))
    length_counts = df.groupBy(max_length.alias("length")).agg(
        count("*").alias("n_matches"), F.min("id").alias("first_id")
    )
    cumulative = (
        length_counts.withColumn("needed", explode(sequence(null_length, "length")))
        .groupBy("needed")
        .agg(F.sum("n_matches").alias("n_matches"), F.min("first_id").alias("first_id"))
    )
    min_length = when(col("term") == "", null_length).otherwise(
        regexp_count("term", lit("_"))
    )
    return (
        terms.select("term", min_length.alias("needed"))
        .join(cumulative, "needed")
        .drop("needed")
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per n-gram (``gram``) and start position (``place``)."""
    position = explode(sequence(lit(1), length(text_col)))
    exploded = df.where(col(text_col) != "").withColumn("place", position)
    return exploded.withColumn("gram", substr(text_col, "place", lit(_NGRAM_LENGTH)))
