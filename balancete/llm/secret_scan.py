"""Detect credentials, including multi-part credentials identified by proximity.

Strong patterns are reported on their own. Weak matches, such as a username, short password or host,
are reported only if a complementary match occurs nearby in the same scope: a paragraph or a config
file section.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from balancete.functions.columns import any_of, with_computed_columns
from balancete.llm.documents import join_decisions, row_key, text_or_empty
from balancete.scratch import stage

MAX_GAP = 200


class SecretPattern(NamedTuple):
    """A regex whose ``group`` captures the value. The value must end where the match ends."""

    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_weak: bool = True


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"

# Findings with the same start offset are listed in this order.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        is_weak=False,
    ),
    "access": SecretPattern("identifier", "AKIA[A-Z0-9]{14,}", is_weak=False),
    "hex": SecretPattern("digest", "[0-9a-f]{16,}", is_weak=False),
    "identifier": SecretPattern(
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|app|key|account)_?s?id){_ASSIGNMENT_OPERATOR}"
        r"([\w.@-]{3,})",
        group=1,
    ),
    "password": SecretPattern(
        "secret",
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|_key){_ASSIGNMENT_OPERATOR}([^\s"',;]{{4,}})""",
        group=1,
    ),
    "key": SecretPattern(
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{24}})"
        + "".join(
            rf"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
        )
        + rf"{_BASE64}+={{0,2}}",
    ),
    "endpoint": SecretPattern(
        "endpoint",
        rf"(?i)(?:://(?:[^\s/@]+@)?|(?:host|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z+]+://))"
        r"([a-z0-9][a-z0-9.-]+[a-z0-9](?::[0-9]+)?)",
        group=1,
    ),
    "url_password": SecretPattern("secret", r"://[^\s/:@]*:([^\s/@]+)(?=@)", group=1),
}

# A blank line, dashed separator or section header starts a new scope.
_SECTION_BOUNDARY = SecretPattern(
    "border", r"\n[\x20\t\r]*+(?:---++|\[[^\]\n]*+\])?[\x20\t\r]*+(?=\n)"
)

# A bare hex string next to a URL is usually a checksum, so digest and endpoint are not paired.
_COMPLEMENTARY_ROLES = (
    ("secret", "identifier"),
    ("secret", "endpoint"),
    ("digest", "identifier"),
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, match_start: bigint>>"
)


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``).

    A span covers the value; ``match_start`` is the start of the full match, including the variable
    name. Offsets are in code points, zero-based and end-exclusive. A weak match is reported only if
    a complementary match is within ``max_gap`` characters in the same scope and no earlier kind has
    an identical span. Null or empty text has no spans.
    """
    key = row_key("doc_id", "text").alias("key")
    keyed_docs = docs.select("doc_id", key, text_or_empty().alias("text"))
    scanned = stage(_with_matches(keyed_docs))
    candidates = stage(_parts(scanned))
    span_keys = ["key", "start", "end"]
    strong_matches = candidates.where(~col("is_weak")).select(
        *span_keys, "kind", "match_start"
    )
    corroborated = (
        _find_corroborated_matches(candidates, max_gap)
        .groupBy(*span_keys)
        .agg(
            F.min("kind").alias("kind"),
            min_by("match_start", "kind").alias("match_start"),
        )
    )
    spans = strong_matches.unionByName(
        corroborated.join(strong_matches.hint("merge"), span_keys, "left_anti")
    )

    sorted_spans = sort_array(
        collect_list(struct("start", "kind", "end", "match_start"))
    )
    kind_names = lit(list(SECRET_PATTERNS))
    named_spans = transform(
        sorted_spans,
        lambda s: struct(kind_names[s.kind], s.start, s.end, s.match_start),
    )
    spans_by_doc = spans.groupBy("key").agg(
        named_spans.cast(_SPANS_SCHEMA).alias("spans")
    )
    all_docs = join_decisions(scanned.select("doc_id", "key"), spans_by_doc, "left")
    return all_docs.select(
        "doc_id", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def _with_matches(docs: DataFrame) -> DataFrame:
    """Compute ``matches`` per kind: match length, value length and ``step`` from the previous end."""
    value_cols = [f"values_{name}" for name in SECRET_PATTERNS]
    extracted = with_computed_columns(
        docs, **dict(zip(value_cols, map(_values, SECRET_PATTERNS.values())))
    )
    has_matches = any_of(size(name) > 0 for name in value_cols)
    matches = [
        _measure_matches(kind, col(name))
        for name, kind in zip(value_cols, SECRET_PATTERNS.values())
    ]
    matches.append(_measure_matches(_SECTION_BOUNDARY, _values(_SECTION_BOUNDARY)))
    return extracted.select(
        "doc_id", "key", when(has_matches, array(*matches)).alias("matches")
    )


def _values(kind: SecretPattern) -> Column:
    return regexp_extract_all("text", lit(kind.pattern), kind.group)


def _measure_matches(kind: SecretPattern, values: Column) -> Column:
    substrings = {
        "step": regexp_extract_all("text", lit(rf"\G(?s:.*?)(?:{kind.pattern})"), 0),
        "match_length": _values(kind._replace(group=0)) if kind.group else values,
        "length": values,
    }

    def compute_lengths(match: Column) -> Column:
        return struct(*(length(match[name]).alias(name) for name in substrings))

    matches = arrays_zip(*(column.alias(name) for name, column in substrings.items()))
    return when(size(values) > 0, transform(matches, compute_lengths))


def _parts(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate match in each distinct document, with offsets, role and scope."""

    def get_pattern_field(field: str) -> Column:
        return lit(
            [
                getattr(kind, field)
                for kind in (*SECRET_PATTERNS.values(), _SECTION_BOUNDARY)
            ]
        )[col("kind")]

    matches = (
        scanned.select("key", posexplode("matches").alias("kind", "of_kind"))
        .select("key", "kind", posexplode("of_kind").alias("number", "match"))
        .select("key", "kind", "number", "match.*")
        .distinct()
    )
    end = F.sum("step").over(Window.partitionBy("key", "kind").orderBy("number"))
    is_boundary = col("role") == _SECTION_BOUNDARY.role
    scope = count_if(is_boundary).over(Window.partitionBy("key").orderBy("start"))
    return (
        matches.repartition("key")
        .withColumns(
            {
                "end": end,
                "role": get_pattern_field("role"),
                "is_weak": get_pattern_field("is_weak"),
            }
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("scope", scope)
        .where(~is_boundary & (col("length") >= get_pattern_field("min_length")))
        .select(
            "key", "scope", "kind", "role", "is_weak", "start", "end", "match_start"
        )
    )


def _find_corroborated_matches(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return weak matches that have a complementary match nearby, using a binned range join.

    Bins are sized to the maximum gap, which bounds the comparisons per match for any text length.
    """

    def explode_bins(df: DataFrame, *offsets: Column) -> DataFrame:
        bins = array_distinct(
            array(*(floor(offset / (max_gap + 1)) for offset in offsets))
        )
        return df.withColumn("cell", explode(bins))

    start, end = col("start"), col("end")
    weak_matches = explode_bins(
        candidates.where("is_weak"), start - max_gap, start, end, end + max_gap
    ).alias("a")
    all_matches = explode_bins(candidates, start, end).alias("b")
    is_complementary = any_of(
        (col("a.role") == left_role) & (col("b.role") == right_role)
        for pair in _COMPLEMENTARY_ROLES
        for left_role, right_role in (pair, pair[::-1])
    )
    gap = greatest(col("a.start") - col("b.end"), col("b.start") - col("a.end"))
    same_bin = [
        col(f"a.{name}") == col(f"b.{name}") for name in ("key", "scope", "cell")
    ]
    join_conditions = [*same_bin, is_complementary, gap.between(0, max_gap)]
    # Force a sort-merge join: staged matches compress so well that the planner would underestimate
    # their size and broadcast them.
    return weak_matches.join(
        all_matches.hint("merge"), join_conditions, "left_semi"
    ).drop("cell")
